"""Pack tokenised documents into training sequences of a fixed length.

Each Spark partition tokenises its documents and places every piece at once:
it goes to the open sequence that it fills best. Only a fixed number of
sequences is open; when a new one is needed, the fullest closes. A partition
therefore remembers lengths alone, never tokens, and no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.tokens import encoder, read_ranks

BATCH_DOCS = 1000
PIECES = "doc_id {id}, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """At most ``limit`` unfinished sequences, found by free space through the bits of one integer."""

    def __init__(self, size: int, limit: int, first_id: int = 0):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free_bits, self.count = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece where the least space stays free; return its sequence and its offset there."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
            if self.count == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.count += 1
        return sequence, self.size - free


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of full size, but for the first, which takes the remainder."""
    first = length % size or size
    return [(0, min(first, length)), *((start, size) for start in range(first, length, size))]


def pack(docs: DataFrame, ranks_path: str | None = None, size: int = 2048, open_sequences: int = 4096,
         end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` and place them in sequences of at most ``size`` tokens.

    Each document ends with the token ``end_id``. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id``
    and ``offset`` (place in the sequence). Only documents longer than a sequence
    are cut. The string <|endoftext|> in a text is the vocabulary's token of that
    name. A null text is empty and gives the end token alone. Rows are packed one
    by one, so rows sharing an id, or without one, are packed separately.

    ``ranks_path`` is a rank file of a byte-level vocabulary on the machine that
    starts the job; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    end = np.array([end_id], "<u4").tobytes()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_to_numpy
        sequences = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 40)
        # Some hundred documents at a time bound the memory that their tokens take.
        for batch in (whole.slice(at, BATCH_DOCS) for whole in rows for at in range(0, len(whole), BATCH_DOCS)):
            tokens = [encode(t.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end for t in batch.column("text")]
            pieces = [(len_, doc, i, start) for doc, ids in enumerate(tokens)
                      for i, (start, len_) in enumerate(cut(len(ids) // 4, size))]
            pieces.sort(reverse=True)  # within a batch the long ones go first, and short ones fill the gaps
            lengths, docs_at, numbers, starts = zip(*pieces) if pieces else ((),) * 4
            places = [sequences.place(n) for n in lengths]
            ids = [tokens[d][4 * s:4 * (s + n)] for n, d, _, s in pieces]
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(docs_at, pa.int64())), pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                pa.array([s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64()),
            ], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select("doc_id", "text").mapInArrow(batches, schema)
