"""Neighbours in a sorted sequence, found without sorting one key's rows in a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reconcile import with_position


def with_next(df: DataFrame, key: str, order: str, into: str) -> DataFrame:
    """Add ``into``: the ``order`` value of the next row with the same ``key``, null for the last one.

    The whole table is sorted by key and order in ranges and numbered, and each
    row meets its successor by number. A key that holds a large share of the
    rows is thus spread over many tasks. Nulls of ``order`` come first.
    """
    placed = with_position(df.orderBy(key, order))
    following = placed.select((F.col("position") - 1).alias("position"), F.col(key).alias("_key"),
                              F.col(order).alias("_order"))
    return (placed.join(following, "position", "left")
            .withColumn(into, F.when(F.col("_key") == F.col(key), F.col("_order")))
            .select(*df.columns, into))


def with_run(df: DataFrame, order: list[str], starts: Callable[[Callable[[str], Column]], Column], into: str,
             chunk_rows: int = 1_000_000) -> DataFrame:
    """Number the runs of a sequence: add ``into``, which rises by one at every row that starts a new run.

    ``starts`` tells whether a row starts one; it is given a function that
    returns a column's value in the row before, null in the first. The rows are
    sorted in ranges and numbered, then counted in chunks of ``chunk_rows``, to
    which the counts of the chunks before are added. A run or key may thus be
    longer than any task can hold. The first row must start a run.
    """
    placed = with_position(df.orderBy(*order)).withColumn("_chunk", F.floor(F.col("position") / chunk_rows))
    ends = (placed.where((F.col("position") + 1) % chunk_rows == 0)
            .select((F.col("_chunk") + 1).alias("_chunk"), F.struct(*df.columns).alias("_end")))
    rows = Window.partitionBy("_chunk").orderBy("position")
    before = F.coalesce(F.lag(F.struct(*df.columns)).over(rows), F.col("_end"))
    flagged = (placed.join(ends, "_chunk", "left").withColumn("_before", before)
               .withColumn("_starts", starts(lambda column: F.col("_before")[column]).cast("long"))
               .withColumn("_run", F.sum("_starts").over(rows)))
    so_far = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row for each chunk
    counts = flagged.groupBy("_chunk").agg(F.max("_run").alias("_runs"))
    offsets = counts.select("_chunk", F.coalesce(F.sum("_runs").over(so_far), F.lit(0)).alias("_earlier"))
    return flagged.join(offsets, "_chunk").select(*df.columns, (F.col("_run") + F.col("_earlier")).alias(into))
