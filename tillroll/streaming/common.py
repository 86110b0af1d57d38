"""Stream sources and an exactly-once micro-batch sink.

A table is streamed from its Parquet files: a glob naming the table lets the
file source watch the table-set folder for that table's files. Results are
written by ``foreachBatch`` into ``<sink>/batch_id=<n>``; a micro-batch that
is replayed after a failure overwrites its own folder, so together with the
query's checkpoint every batch lands exactly once. Update-mode results are
read back as the latest value per key, from the newest snapshot plus the
batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.schema import TABLES
from tillroll.session import committed, new_folder


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None,
                 source_glob: str | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files, under its declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_glob or f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


def batch_writer(sink_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own, overwritable folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if transform is None else transform(batch)
        out.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
    return write


def run_until_caught_up(df: DataFrame, checkpoint_dir: str, output_mode: str,
                        foreach_batch: Callable[[DataFrame, int], None], query_name: str | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Start the query with an available-now trigger: process everything that has arrived, then stop.

    Run it again with the same checkpoint to pick up files that arrived
    since; a query stopped midway resumes from its last committed batch.
    """
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(foreach_batch).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    """Everything an append-mode sink holds (rows of ``schema``), with its ``batch_id``."""
    with_batch = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    return spark.read.schema(with_batch).parquet(sink_dir)


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For update-mode output: each key's values from the last micro-batch that updated it."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def _numbered(spark: SparkSession, folder: str) -> dict[int, str]:
    """Completed sub-folders ``<label>=<n>`` or ``<label>=<n>.<attempt>`` of ``folder`` by their number."""
    return {int(name.split("=", 1)[1].split(".")[0]): name for name in committed(spark, folder) if "=" in name}


def read_latest(spark: SparkSession, state_dir: str, keys: Sequence[str], values: Sequence[str],
                schema: StructType, compact: bool = True) -> DataFrame:
    """Latest value per key of an update-mode sink, reading a bounded amount of it.

    The sink is ``<state_dir>/updates/batch_id=<n>``. Each call starts from
    the newest snapshot ``<state_dir>/snapshots/upto=<m>`` (the latest values
    of every key as of batch ``m``) and reads only the batches after it, which
    partition pruning on ``batch_id`` keeps to the folders needed. With
    ``compact`` it then writes the merged result as the next snapshot, so the
    following call reads that snapshot instead of the whole history.
    """
    updates_dir, snapshots_dir = f"{state_dir}/updates", f"{state_dir}/snapshots"
    snapshots = _numbered(spark, snapshots_dir)
    upto = max(snapshots, default=-1)
    newer = sorted(b for b in _numbered(spark, updates_dir) if b > upto)
    columns = [*keys, *values]
    snapshot_schema = StructType([schema[c] for c in columns])
    parts = []
    if snapshots:
        parts.append(spark.read.schema(snapshot_schema).parquet(f"{snapshots_dir}/{snapshots[upto]}")
                     .withColumn("batch_id", F.lit(upto)))
    if newer:
        with_batch = StructType([*snapshot_schema.fields, StructField("batch_id", IntegerType())])
        parts.append(spark.read.schema(with_batch).parquet(updates_dir)
                     .where(F.col("batch_id").between(upto + 1, newer[-1])))
    if not parts:
        return spark.createDataFrame([], snapshot_schema)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = latest_per_key(merged, keys, values)
    if compact and newer:
        # A new name each time: a snapshot that a stopped run left half written stays out of the way.
        path = new_folder(spark, f"{snapshots_dir}/upto={newer[-1]}.attempt")
        latest.write.mode("errorifexists").parquet(path)
        return spark.read.schema(latest.schema).parquet(path)
    return latest
