"""Exact top-k search by integer inner product over a bit-sliced index.

Rows are dealt into blocks. In a block every attribute is stored as bitmaps,
one for each binary digit, with one bit for each row. A query's scores for all
rows of a block are the sum of these bitmaps, each counted at the place of its
digit plus that of the weight's digit; full adders made of AND, OR and XOR add
them 64 rows at a time. The result is again one bitmap per digit, and reading
it from the highest digit down leaves the best rows. Rows tied at the last
place are settled by their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import matrix, usable, width

RESULT = "query_id long, vec_id long, score long"


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps given by binary place; return one bitmap for each place of the sums.

    ``columns`` maps a place to stacks of bitmaps, shaped (bitmaps, words).
    """
    digits, place, words = [], 0, next((s[0].shape[1] for s in columns.values() if s), 0)
    while place <= max(columns, default=-1):
        stack = np.concatenate(columns[place]) if columns.get(place) else np.zeros((0, words), np.uint64)
        carries = columns.setdefault(place + 1, []) if len(stack) > 1 else []
        while len(stack) > 2:
            n = len(stack) // 3
            a, b, c, rest = stack[:n], stack[n:2 * n], stack[2 * n:3 * n], stack[3 * n:]
            half = a ^ b
            carries.append((a & b) | (half & c))
            stack = np.concatenate([half ^ c, rest])
        if len(stack) == 2:
            carries.append(stack[:1] & stack[1:])
            stack = stack[:1] ^ stack[1:]
        digits.append(stack[0] if len(stack) else np.zeros(words, np.uint64))
        place += 1
    return digits


class BitSlicedBlock:
    """The bitmaps of one block of rows, sorted by id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = values.min(axis=0)
        values = values - self.low
        self.digits = int(values.max(initial=0)).bit_length()
        self.words = -(-len(ids) // 64)
        bits = np.zeros((max(self.digits, 1), 2, values.shape[1], self.words * 64), np.uint8)
        for i in range(self.digits):
            bits[i, 0, :, :len(ids)] = (values.T >> i) & 1
        bits[:, 1] = 1 - bits[:, 0]
        # slices[i, 0, d] has digit i of attribute d; slices[i, 1, d] its complement, for negative weights.
        self.slices = np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)
        self.rows = np.packbits(np.arange(self.words * 64) < len(ids), bitorder="little").view(np.uint64)

    def scores(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The digits of every row's score, and the constant to add to them."""
        size, negative = np.abs(weights), (weights < 0).astype(int)
        columns: dict[int, list[np.ndarray]] = {}
        for j in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero((size >> j) & 1)
            for i in range(self.digits):
                columns.setdefault(i + j, []).append(self.slices[i, negative[used], used])
        full = (1 << self.digits) - 1  # w * v = |w| * (full - v) - |w| * full for a negative w
        return add_bitmaps(columns), int(weights @ self.low) - int(size[weights < 0].sum()) * full

    def top(self, weights: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, list[int]]:
        """Positions and scores of the k best rows other than the query's own."""
        digits, constant = self.scores(weights)
        tied, sure = self.rows.copy(), np.zeros_like(self.rows)
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            tied[own >> 6] &= ~np.uint64(1 << (own & 63))
        for digit in reversed(digits):
            better = sure | (tied & digit)
            if int(np.bitwise_count(better).sum()) >= k:
                tied &= digit
            else:
                sure, tied = better, tied & ~digit
        first = _positions(sure)
        chosen = np.concatenate([first, _positions(tied)[:k - len(first)]])
        scores = [constant + sum(int(d[r >> 6] >> np.uint64(r & 63) & np.uint64(1)) << p for p, d in enumerate(digits))
                  for r in chosen.tolist()]
        return chosen, scores


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[int, int, int]] = []
    if len(rows) and len(queries):
        columns = width(rows["vector"], queries["vector"])
        block = BitSlicedBlock(rows["vec_id"].to_numpy(), matrix(rows["vector"], columns, np.int64))
        for query_id, weights in zip(queries["vec_id"].to_pylist(), matrix(queries["vector"], columns, np.int64)):
            at, scores = block.top(weights, query_id, k)
            found += zip([query_id] * len(at), block.ids[at].tolist(), scores)
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 16384,
                block_queries: int = 2048) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for every row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``. Components count as
    floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``. A query never finds
    rows with its own id. Rows with a null id, and vectors that are null or hold
    null or non-finite components, take no part; a shorter vector counts as
    ending in zeros. Repeated rows count once: of rows with one id, the smallest
    vector. Other columns are passed over. Scores are exact while they fit in 64 bits.

    Every block of rows meets every block of queries once, and each meeting is
    a task's unit of work with at most ``block_rows`` and ``block_queries`` rows
    on average, whatever the size of the tables.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))

    def dealt(table: DataFrame, per_block: int) -> tuple[DataFrame, int]:
        good = table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        blocks = -(-good.count() // per_block) or 1
        once = good.groupBy("vec_id").agg(F.min(whole).alias("vector"))
        return once.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), blocks

    rows, row_blocks = dealt(vectors, block_rows)
    asked, query_blocks = dealt(queries, block_queries)
    left = rows.withColumnRenamed("own", "row_block").withColumn("query_block", _each_of(query_blocks))
    right = asked.withColumnRenamed("own", "query_block").withColumn("row_block", _each_of(row_blocks))
    keys = ["row_block", "query_block"]
    best = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(lambda a, b: _search(a, b, k), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
