"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves space again and again by the direction between two random
centres. A query walks down all trees at once: one priority queue holds the
branches not taken in any of them, and the one with the smallest sum of squared
distances to the borders crossed is opened next, until enough rows are in the
leaves reached. The rows of these leaves are then compared with the query on
their original vectors. How many rows are enough is measured on a sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import matrix, usable, width
from tillroll.session import stage

INDEXED = "tree int, leaf int, vec_id long, vector array<double>"
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Inner nodes by number; a child below zero is the leaf ``-1 - child``."""

    normals: np.ndarray
    borders: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), int) if len(self.borders) else np.full(len(rows), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            above = np.einsum("ij,ij->i", rows[inner], self.normals[node]) > self.borders[node]
            at[inner] = self.children[node, above.astype(int)]
        return -1 - at


def grow_tree(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Tree:
    """Split the sample until each leaf has at most ``leaf_rows`` rows or only equal ones."""
    normals, borders, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), -1, 0)]
    while todo:
        rows, parent, side = todo.pop()
        split = _border(sample[rows], rng) if len(rows) > leaf_rows else None
        if split is None:
            leaves, name = leaves + 1, -1 - leaves
        else:
            normal, border, above = split
            name = len(borders)
            normals.append(normal)
            borders.append(border)
            children.append([0, 0])
            todo += [(rows[~above], name, 0), (rows[above], name, 1)]
        if parent >= 0:
            children[parent][side] = name
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(borders), np.array(children, int).reshape(-1, 2), leaves)


def _border(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float, np.ndarray] | None:
    for _ in range(3):
        a, b = rows[rng.choice(len(rows), 2, replace=False)]
        for _ in range(4):  # move the two centres to the means of their halves
            along = rows @ (a - b)
            above = along > np.median(along)
            if not above.any():
                break
            a, b = rows[above].mean(axis=0), rows[~above].mean(axis=0)
        else:
            length = np.linalg.norm(a - b)
            if length > 0:
                along = rows @ ((a - b) / length)
                border = float(np.median(along))
                if (along > border).any():
                    return (a - b) / length, border, along > border
    return None


def leaves_to_search(forest: list[Tree], query: np.ndarray, filled: list[np.ndarray], wanted: float) -> list[tuple[int, int]]:
    """(tree, leaf) in the order of the shared queue until their rows add up to ``wanted``."""
    sides = [tree.normals @ query - tree.borders for tree in forest]
    queue = [(0.0, t, 0 if len(tree.borders) else -1) for t, tree in enumerate(forest)]
    reached, rows = [], 0
    while queue and rows < wanted:
        distance, t, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[t][node]
            near, far = forest[t].children[node][::-1 if side > 0 else 1]
            heapq.heappush(queue, (distance + float(side) ** 2, t, int(far)))
            node = near
        reached.append((t, -1 - int(node)))
        rows += filled[t][-1 - node]
    return reached


def share_to_open(forest: list[Tree], points: np.ndarray, k: int, recall: float, queries: int = 100) -> float:
    """The rows that a query must open to find ``recall`` of its ``k`` nearest, as a share of the table.

    Measured by searching ``points`` for their first ``queries`` rows. Rows count once for each tree.
    """
    scores = points[:queries] @ points.T
    np.fill_diagonal(scores, -np.inf)
    leaf = [tree.leaf_of(points) for tree in forest]
    filled = [np.bincount(at, minlength=tree.leaves) for at, tree in zip(leaf, forest)]
    needed = []
    for query, near in zip(points, np.argsort(-scores, axis=1)[:, :k]):
        opened, rows = {}, 0
        for t, at in leaves_to_search(forest, query, filled, math.inf):
            rows += filled[t][at]
            opened[t, at] = rows
        needed += [min(opened[t, int(at[row])] for t, at in enumerate(leaf)) for row in near]
    return float(np.quantile(needed, recall, method="higher")) / len(points)


def _nearest(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best rows of one part of a leaf for each query, scored in double precision."""
    found_q, found_v, found_s = [], [], []
    if len(rows) and len(queries):
        columns = width(rows["vector"], queries["vector"])
        ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        vectors, wanted = matrix(rows["vector"], columns, np.float64), matrix(queries["vector"], columns, np.float64)
        rough = wanted @ vectors.T
        rough[asked[:, None] == ids] = -np.inf
        last = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for n, query in enumerate(wanted):
            # A product of matrices may round equal rows differently, so rows at the border are all scored again.
            near = np.flatnonzero((rough[n] >= last[n] - 1e-9 * (1 + abs(last[n]))) & (rough[n] > -np.inf))
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            found_q.append(np.full(len(best), asked[n]))
            found_v.append(ids[near[best]])
            found_s.append(scores[best])
    columns = [np.concatenate([np.array([], kind), *parts]) for kind, parts in
               (("i8", found_q), ("i8", found_v), ("f8", found_s))]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _each_of(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, recall: float = 0.95,
                       sample_rows: int = 20_000, leaves: int = 128, part_rows: int = 8192) -> DataFrame:
    """Find about the ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the inner product in double precision;
    equal scores go to the smaller ``vec_id``. A query never finds rows with its
    own id. Rows with a null id, and vectors that are null, zero or hold null or
    non-finite components, take no part; shorter vectors count as ending in zeros.
    Repeated rows count once: of rows with one id, the smallest vector. Other
    columns are passed over.

    Each tree has about ``leaves`` leaves, fewer for small tables. The trees are
    fitted on at most ``sample_rows`` rows with the lowest hashes; all rows are in
    the index. A query opens leaves until they hold the share of the table that
    finds ``recall`` of the nearest rows within the sample: little where vectors
    form clusters, and more than half where they don't. Of rows with equal vectors
    only the ``k + 1`` with the smallest ids can be among the nearest, so only
    these are indexed.
    """
    def good(table: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: x.cast("double")).alias("vector")
        fit = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
        return table.where(fit).select("vec_id", whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = stage(good(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    columns = width(sample["vector"])
    points, rng = matrix(sample["vector"], columns, np.float64), np.random.default_rng(0)
    in_sample = max(16, len(points) // leaves)
    forest = [grow_tree(points, in_sample, rng) for _ in range(trees)] if len(points) else []
    # the k nearest in the table are about this many in the sample
    sampled_k = math.ceil(k * len(points) / max(total, 1))
    share = share_to_open(forest, points, sampled_k, recall) if forest else 0.0
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = matrix(batch.column("vector"), columns, np.float64)
            for t, tree in enumerate(shared.value):
                yield pa.record_batch([pa.array(np.full(len(at), t), pa.int32()), pa.array(tree.leaf_of(at), pa.int32()),
                                       *batch.columns], ["tree", "leaf", "vec_id", "vector"])

    index = stage(rows.mapInArrow(indexed, INDEXED), "vector-index")
    filled = [np.zeros(tree.leaves, int) for tree in forest]
    for tree, leaf, n in index.groupBy("tree", "leaf").count().collect():  # leaves are bounded by the sample
        filled[tree][leaf] = n
    # a row may be in the leaves of all trees, so fewer could leave a query without k rows
    wanted = max(share * total, trees * (k + 1))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [leaves_to_search(shared.value, query, filled, wanted)
                       for query in matrix(batch.column("vector"), columns, np.float64)]
            row = np.repeat(np.arange(len(reached)), [len(r) for r in reached])
            places = np.array([(t, leaf, -(-filled[t][leaf] // part_rows)) for r in reached for t, leaf in r], np.int32)
            tree, leaf, parts_of_leaf = map(pa.array, places.reshape(-1, 3).T)
            yield pa.record_batch([tree, leaf, *batch.take(pa.array(row)).columns, parts_of_leaf],
                                  ["tree", "leaf", "vec_id", "vector", "row_parts"])

    # Full leaves and long lists of queries are dealt into parts; each part of a leaf meets each part of its queries.
    asked = good(queries)
    query_parts = -(-asked.count() // part_rows) or 1
    parts = F.broadcast(index.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / part_rows).alias("row_parts")))
    place = F.xxhash64("vec_id")
    left = (index.join(parts, ["tree", "leaf"]).withColumn("row_part", F.pmod(place, "row_parts"))
            .withColumn("query_part", _each_of(F.lit(query_parts))))
    right = (asked.mapInArrow(routed, f"{INDEXED}, row_parts int").withColumn("row_part", _each_of(F.col("row_parts")))
             .withColumn("query_part", F.pmod(place, F.lit(query_parts))))
    keys = ["tree", "leaf", "row_part", "query_part"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(lambda a, b: _nearest(a, b, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
