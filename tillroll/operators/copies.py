"""Keep a large stored copy of a table equal to its source by rewriting only what differs.

A copy is stored in ranges of its key. To repair it, both sides are summed up to
one checksum per range; only ranges whose checksums differ are compared row by
row and written anew. New ranges go to a new version beside the old files, and
a list names the version in which each range is current: a stopped repair
leaves the copy as it was, and nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.session import committed, stage
from tillroll.sources.tables import write_new

PLACE = [StructField("version", StringType()), StructField("part", LongType())]


@dataclass(frozen=True)
class RangedCopy:
    """A stored copy of a table with the columns of ``schema``, in ranges of ``keys_per_part`` values of ``key``.

    The four values must stay the same for as long as the copy is used.
    """

    folder: str
    schema: StructType
    key: str
    keys_per_part: int = 1_000_000

    def _parted(self, rows: DataFrame) -> DataFrame:
        """The rows with the number of their range; rows without a key share range 0."""
        return rows.select(*self.schema.names, F.coalesce(F.expr(f"`{self.key}` div {self.keys_per_part}"), F.lit(0)).alias("part"))

    def _store(self, rows: DataFrame, parts: DataFrame | None = None) -> None:
        """Make ``rows`` the content of ``parts``, of which some may be empty; if not given, of the ranges that have rows."""
        spark = rows.sparkSession
        version = f"{len(committed(spark, f'{self.folder}/parts')):06}-{uuid.uuid4().hex[:12]}"
        # rebalance: one file per range as far as possible, and several for a range that holds far more rows
        # Sorted, rows of one key lie side by side and take less room.
        written = f"{self.folder}/rows/version={version}"
        rows.hint("rebalance", "part").sortWithinPartitions("part", self.key).write.partitionBy("part").parquet(written, compression="zstd")
        if parts is None:  # the folders tell, so the rows need not be computed again
            parts = spark.read.schema(rows.schema).parquet(written).select("part").distinct()
        write_new(parts.select("part"), f"{self.folder}/parts/version={version}")  # from here on the version counts

    def store(self, rows: DataFrame) -> None:
        """Write a first copy of ``rows``."""
        if committed(rows.sparkSession, f"{self.folder}/parts"):
            raise FileExistsError(f"{self.folder} holds a copy already")
        self._store(self._parted(rows))

    def read(self, spark: SparkSession) -> DataFrame:
        """The copy's rows; files of replaced ranges are not read."""
        versions = committed(spark, f"{self.folder}/parts")
        if not versions:
            raise FileNotFoundError(f"{self.folder} holds no copy")
        parts = spark.read.schema(StructType([PLACE[1], PLACE[0]])).option("basePath", f"{self.folder}/parts").parquet(
            *(f"{self.folder}/parts/{version}" for version in versions))
        current = parts.groupBy("part").agg(F.max("version").alias("version"))
        rows = spark.read.schema(StructType([*self.schema.fields, *PLACE])).parquet(f"{self.folder}/rows")
        return rows.join(F.broadcast(current), ["version", "part"]).select(*self.schema.names)

    def repair(self, source: DataFrame) -> DataFrame:
        """Make the copy equal to ``source`` as a multiset of rows, and report the keys that differed.

        Returns the key, ``source_lines`` and ``copy_lines``, the rows that either side
        held for it before. The numbers may be equal, as values can differ. ``source`` is
        read three times: store it first if it takes joins to build.
        """
        copy = self._parted(self.read(source.sparkSession))
        source = self._parted(source)
        parts = stage(differing_parts(source, copy), "differing-parts")
        source, copy = (side.join(F.broadcast(parts), "part", "left_semi") for side in (source, copy))
        report = stage(differing_keys(source.drop("part"), copy.drop("part"), self.key), "differing-keys")
        if not parts.isEmpty():
            self._store(source, parts)
        return report


def _checksum(columns: list[str], seed: int) -> Column:
    # a hash passes over nulls, so (1, null) and (null, 1) need a note of where the null is
    return F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")


def differing_parts(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ``part`` values whose rows differ between two tables, by their number and two 64-bit checksums.

    Checksums are sums over the rows: order does not matter, repeated rows count
    each time, and every task adds up its own before anything is shuffled.
    """
    columns = [c for c in left.columns if c != "part"]
    values = [F.lit(1).cast("decimal(38,0)"), _checksum(columns, 1), _checksum(columns, 2)]
    sides = [side.select("part", *((value * sign).cast("decimal(38,0)").alias(f"sum{n}") for n, value in enumerate(values)))
             for side, sign in ((left, 1), (right, -1))]
    sums = [F.sum(f"sum{n}").alias(f"sum{n}") for n in range(3)]
    return sides[0].unionAll(sides[1]).groupBy("part").agg(*sums).where("sum0 <> 0 OR sum1 <> 0 OR sum2 <> 0").select("part")


def differing_keys(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """The keys whose rows differ as multisets, null equal to null: ``source_lines`` and ``copy_lines`` each side holds."""
    both = source.withColumn("_of_source", F.lit(True)).unionByName(copy.withColumn("_of_source", F.lit(False)))
    # Dealt out by key, the rows are in place for both sums: those of equal rows and those of a key.
    rows = both.repartition(key).groupBy(*source.columns).agg(F.count_if("_of_source").alias("_source"),
                                                              F.count_if(~F.col("_of_source")).alias("_copy"))
    keys = rows.groupBy(key).agg(F.sum("_source").alias("source_lines"), F.sum("_copy").alias("copy_lines"),
                                 F.max(F.col("_source") != F.col("_copy")).alias("_differ"))
    return keys.where("_differ").drop("_differ")
