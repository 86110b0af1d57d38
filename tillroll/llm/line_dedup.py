"""Drop lines that many documents repeat, such as menus, footers and licence notes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from tillroll.session import stage


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and ASCII case; None for a line that is too short."""
    line = line.strip().lower()  # on bytes: ASCII white space and A-Z only
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxh3_128_digest(line)


def _lines(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split(b"\n")


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The line keys to drop from each document: ``doc_id`` and ``keys``.

    A key counts once per document. Keys found in ``min_docs`` documents or
    more are dropped everywhere but in the largest ``doc_id`` that has them.
    """

    def keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [list({line_key(line, min_chars) for line in _lines(text)} - {None})
                     for text in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(pa.binary()))], ["doc_id", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(keys, f"doc_id {kind}, keys array<binary>")
    lines = stage(found.select("doc_id", F.explode("keys").alias("key")), "line-keys")
    common = (lines.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("key", "keeper"))
    # Read back from storage, the common keys are not dealt out by key yet, so Spark may split a line found everywhere.
    common = stage(common, "common-lines")
    # One document's keys only: at most as many as it has lines.
    return (lines.join(common, "key").where("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove repeated long lines from every document, leaving the others in place.

    Returns the rows and columns of ``docs`` with the shortened ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of
    those names. A null text counts as empty: one empty line. Rows without an id
    are not counted as documents and keep their lines; rows sharing an id count
    as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    drops = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias("_id"), F.col("keys").alias("_keys"))
    joined = docs.join(drops, docs.doc_id == drops._id, "left").drop("_id")
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    names = docs.columns

    def rebuild(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch.column("text").cast(pa.binary()), batch.column("_keys")):
                lines, keys = _lines(text), set(keys.as_py() or ())
                kept = [x for x in lines if line_key(x, min_chars) not in keys] if keys else lines
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if name == "text" else batch.column(name)
                       for name in names]
            yield pa.record_batch([*columns, pa.array(before), pa.array(dropped)], schema.names)

    return joined.mapInArrow(rebuild, schema)
