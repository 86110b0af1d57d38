"""Compare two tables: their shape, and their rows as multisets.

Row comparison tags each side with +1 or -1 and sums per distinct row in one
aggregation: nulls group together (null equals null), a hot row is combined
map-side before the shuffle, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.session import stage


def compare_shape(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``left_rows``, ``right_rows``, ``same_names`` and ``same_types``.

    Names are compared in order and case-sensitively; types position by
    position, including decimal precision and scale (nullability is ignored).
    The two counts are evaluated in one job, the right one as a scalar nested query.
    """
    same_names = [f.name for f in left.schema.fields] == [f.name for f in right.schema.fields]
    same_types = [f.dataType for f in left.schema.fields] == [f.dataType for f in right.schema.fields]
    right_rows = right.select(F.count(F.lit(1))).scalar()
    return left.agg(F.count(F.lit(1)).alias("left_rows")).select(
        "left_rows", right_rows.alias("right_rows"), F.lit(same_names).alias("same_names"),
        F.lit(same_types).alias("same_types"))


def compare_rows(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None,
                 left_label: str = "left", right_label: str = "right") -> DataFrame:
    """Rows that one side holds more often than the other.

    One output row per distinct row and side with a surplus: the compared
    columns, ``side`` (``left_label`` or ``right_label``) and ``surplus``, the
    difference in copies. Both inputs must have the compared columns with
    compatible types.
    """
    columns = list(columns or left.columns)
    tagged = (left.select(*columns, F.lit(1).alias("_d"))
              .unionByName(right.select(*columns, F.lit(-1).alias("_d"))))
    diff = tagged.groupBy(*columns).agg(F.sum("_d").alias("_diff")).where(F.col("_diff") != 0)
    return diff.select(*columns,
                       F.when(F.col("_diff") > 0, F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
                       F.abs(F.col("_diff")).cast("bigint").alias("surplus"))


def with_position(df: DataFrame) -> DataFrame:
    """Add ``position``, the 0-based index of each row in ``df``'s current order.

    Works like a distributed zip-with-index: rows are counted per partition
    (one small row per partition, a bounded broadcast), offsets are summed
    over partitions, and each row adds its index within its partition, taken
    from the low bits of ``monotonically_increasing_id``. The tagged rows are
    stored once so that the ids stay fixed if a stage is recomputed.
    """
    tagged = stage(df.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id()),
                   "positioned")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    low_bits = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn("position", F.col("_offset") + low_bits)
            .drop("_pid", "_rid", "_offset"))
