"""Turn documents into fill-in-the-middle examples, and turn these back into the documents.

A text is cut into prefix, middle and suffix between tokens, at places fixed by
a hash of its id. Marks are put in front of the three parts, and neighbouring
parts change places by rotation: reversing each and then both together. All of
this happens in one buffer per text, so a text of any length takes little more
memory than itself; rotating the other way gives the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SWAP_BYTES = 1 << 16
BATCH_DOCS = 500
EXAMPLE = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
           StructField("middle_chars", LongType()), StructField("output", StringType())]


def token_ends(text: bytes) -> np.ndarray:
    """Where each token of a UTF-8 text ends: a word with the white space before it, or white space at the end."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def _reverse(buffer: np.ndarray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place, swapping a block from either end at a time."""
    while (n := min(SWAP_BYTES, (end - start) // 2)) > 0:
        front = buffer[start:start + n].copy()
        buffer[start:start + n] = buffer[end - n:end][::-1]
        buffer[end - n:end] = front[::-1]
        start, end = start + n, end - n


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring segments ``[start:cut]`` and ``[cut:end]`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    _reverse(view, start, cut)
    _reverse(view, cut, end)
    _reverse(view, start, end)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """Mark the parts of ``text`` that the two cuts make, and put them in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):  # from behind, so that cuts stay valid
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(buffer, middle, suffix, len(buffer))
    if form == SPM:
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    buffer = bytearray(output)
    if form == PLAIN:
        return bytes(buffer)
    if form == SPM:
        rotate(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def _chars(text: memoryview) -> int:
    """Code points of a part of a UTF-8 text: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _example(doc_id: object, text: bytes, seed: int, percent: int, spm_percent: int) -> tuple:
    """The values of ``EXAMPLE`` for one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    ends = token_ends(text)
    n = len(ends)
    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= percent:
        return n, PLAIN, None, None, text
    first, second = (int(ends[units - 1]) if units else 0 for units in sorted((one % (n + 1), other % (n + 1))))
    form = SPM if order % 100 < spm_percent else PSM
    view = memoryview(text)
    return n, form, _chars(view[:first]), _chars(view[first:second]), rearrange(text, first, second, form)


def _with_columns(docs: DataFrame, added: list[StructField], inputs: list[str], make: Callable[..., tuple]) -> DataFrame:
    """Add columns made of the ``inputs`` of each row, strings as UTF-8, replacing columns of the same names."""
    docs = docs.drop(*(field.name for field in added))
    schema = StructType([*docs.schema.fields, *added])
    kinds = [pa.string() if field.dataType == StringType() else pa.int64() for field in added]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Some hundred documents at a time bound the memory that their copies take.
        for batch in (whole.slice(at, BATCH_DOCS) for whole in batches for at in range(0, len(whole), BATCH_DOCS)):
            read = [column.cast(pa.binary()) if pa.types.is_string(column.type) else column for column in map(batch.column, inputs)]
            made = zip(*(make(*(value.as_py() for value in row)) for row in zip(*read)))
            yield pa.record_batch([*batch.columns, *map(pa.array, made, kinds)], schema.names)

    return docs.mapInArrow(rows, schema)


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Add a fill-in-the-middle example for every row of ``docs``, replacing columns of the same names.

    ``n`` is the number of tokens, ``output`` the example and ``form`` its order:
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the text as it is. About ``percent`` in a hundred documents are rearranged,
    ``spm_percent`` of them as ``spm``. ``prefix_chars`` and ``middle_chars`` are code
    points, null for plain. Texts that are empty or hold a mark stay plain; a
    null text is empty. Rows that share an id are cut by the same draws, as are
    those without one.
    """
    shown = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    return _with_columns(shown, EXAMPLE, ["doc_id", "_text"],
                         lambda doc_id, text: _example(doc_id, text, seed, percent, spm_percent)).drop("_text")


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text that each ``output`` of a ``form`` was made from, replacing a column of that name."""
    return _with_columns(examples, [StructField("restored", StringType())], ["output", "form"],
                         lambda output, form: (restore(output, form.decode()),))
