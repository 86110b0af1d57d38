"""Jobs over the markets' receipt-line exports.

Exports arrive as rows ``(file_name, line_no, line)`` in the typed text layout.
Parsing is per line and needs no other line; whether a file is accepted (its
two header lines) and whether it is a re-delivery (same line texts as a file
with a smaller name) are decided by small per-file aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reconcile import compare_rows, compare_shape as shape_of
from tillroll.schema import TABLES
from tillroll.session import committed, new_folder, stage
from tillroll.sources.tables import read_table, write_new
from tillroll.sources.typed_csv import (
    REJECT_COLUMNS,
    file_fingerprints,
    header_verdicts,
    incomplete,
    parse_exports,
    read_typed_text,
    redelivered_files,
    same_fingerprint,
    verified_copies,
    write_typed_text,
)

DETAIL_COLUMNS = [f.name for f in TABLES["order_details"].fields]

REGISTRY_SCHEMA = ("file_name string, n bigint, h1 decimal(38,0), h2 decimal(38,0), outcome string, "
                   "version string, committed_at timestamp")
"""One row per export file seen by ``ingest_order_exports``."""


def _with_double_price(records: DataFrame) -> DataFrame:
    return records.withColumn("price_with_discount", F.col("price_with_discount").cast("double"))


def parsed_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once and store records and quarantined lines side by side.

    Returns ``(records, quarantine)`` read back from ``out_dir``; the parse
    runs once and both outputs come from the stored version.
    """
    records, rejects = parse_exports(lines)
    both = (records.withColumn("line", F.lit(None).cast("string")).withColumn("reason", F.lit(None).cast("string"))
            .withColumn("kind", F.lit("record"))
            .unionByName(rejects.withColumn("kind", F.lit("quarantine")), allowMissingColumns=True))
    both.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)
    stored = spark.read.schema(both.schema).parquet(out_dir)
    return (stored.where(F.col("kind") == "record").select(*records.columns),
            stored.where(F.col("kind") == "quarantine").select(*REJECT_COLUMNS))


def read_typed_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of the exports, each with its file and line; malformed lines are quarantined."""
    lines = read_table(spark, tables_dir, "export_line")
    records, _ = parsed_exports(spark, lines, out_dir or new_folder(spark, "exports-parsed"))
    return _with_double_price(records)


def write_typed_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the product table in the typed layout and return it as read back by the layout's rules."""
    product = read_table(spark, tables_dir, "product")
    path = out_dir or new_folder(spark, "product-typed")
    write_typed_text(product, path)
    records, _ = read_typed_text(spark, path)
    return records


def compare_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the receipt lines against the shape of the parsed export records."""
    details, lines = (read_table(spark, tables_dir, n) for n in ("order_details", "export_line"))
    records, _ = parse_exports(lines)
    return shape_of(details, _with_double_price(records).drop("file_name", "line_no"))


def reconcile_exports_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the first deliveries of the exports and the stored receipt lines hold a different number of times."""
    details, lines = (read_table(spark, tables_dir, n) for n in ("order_details", "export_line"))
    records, _ = parse_exports(lines)
    export_side = stage(records.join(redelivered_files(lines), "file_name", "left_anti").select(*DETAIL_COLUMNS),
                        "first-deliveries")
    receipts = export_side.select("customer_order_id").where(F.col("customer_order_id").isNotNull()).distinct()
    table_side = details.join(receipts, "customer_order_id", "left_semi").select(*DETAIL_COLUMNS)
    return compare_rows(export_side, table_side, DETAIL_COLUMNS, "export_only", "table_only")


def ingest_order_exports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append the well-formed, complete records of new export files to the receipt lines.

    ``state_dir`` holds the history of runs: ``registry/`` lists every file
    seen with its fingerprint, its outcome (``ingested``, ``redelivered`` or
    ``rejected``) and the version folder of the run that saw it;
    ``versions/`` holds the versions of the receipt-lines table. A run starts
    from the latest version named in the registry (the table itself at
    first), parses only the lines of files not yet in the registry, skips
    re-deliveries, writes the new version and the quarantine, and only then
    commits its files to the registry. A run stopped before its commit leaves
    an unreferenced version and is simply run again; no file is ever
    appended twice.

    On the first run a re-delivery is a file with the same lines as a file
    with a smaller name. On later runs a new file whose lines equal those of
    a file already in the registry is also a re-delivery, whatever the names,
    because that content has already been taken in.
    """
    state_dir = state_dir or new_folder(spark, "ingest")
    run_id = new_folder(spark, "run").rsplit("/", 1)[1]
    registry = _read_registry(spark, f"{state_dir}/registry")
    base = read_table(spark, tables_dir, "order_details")
    if registry is not None:
        latest_version = registry.agg(F.max_by("version", "committed_at")).first()[0]
    if registry is not None and latest_version:  # runs that found no files name no version
        base = spark.read.schema(TABLES["order_details"]).parquet(latest_version)
    lines = read_table(spark, tables_dir, "export_line")
    new_lines = lines if registry is None else lines.join(registry.select("file_name"), "file_name", "left_anti")
    new_lines = write_new(new_lines, f"{state_dir}/new-lines/{run_id}")
    fingerprints = write_new(file_fingerprints(new_lines), f"{state_dir}/fingerprints/{run_id}")
    redelivered = write_new(_redeliveries(lines, new_lines, fingerprints, registry),
                            f"{state_dir}/redelivered/{run_id}")
    records, quarantine = parsed_exports(spark, new_lines, f"{state_dir}/parsed/{run_id}")
    fresh = records.join(redelivered, "file_name", "left_anti")
    accepted = fresh.where(~incomplete(fresh)).select(*DETAIL_COLUMNS)
    version = f"{state_dir}/versions/{run_id}"
    stored = write_new(base.unionByName(accepted), version)
    set_aside = quarantine.unionByName(
        fresh.where(incomplete(fresh)).select("file_name", "line_no", F.lit(None).cast("string").alias("line"),
                                              F.lit("incomplete record").alias("reason")))
    set_aside.write.mode("errorifexists").parquet(f"{state_dir}/quarantine/{run_id}")
    outcome = (F.when(F.col("redelivered"), "redelivered").when(F.col("accepted"), "ingested")
               .otherwise("rejected"))
    (fingerprints.join(header_verdicts(new_lines), "file_name", "left")
     .join(redelivered.select("file_name", F.lit(True).alias("redelivered")), "file_name", "left")
     .select("file_name", "n", "h1", "h2", outcome.alias("outcome"), F.lit(version).alias("version"),
             F.current_timestamp().alias("committed_at"))
     .write.mode("errorifexists").parquet(f"{state_dir}/registry/{run_id}"))
    return stored


def _redeliveries(lines: DataFrame, new_lines: DataFrame, fingerprints: DataFrame,
                  registry: DataFrame | None) -> DataFrame:
    """New files whose lines equal those of a smaller-named new file or of a registered file.

    Candidates share a fingerprint with their original and are verified line
    by line against it, so only candidates' lines are compared.
    """
    candidates = same_fingerprint(fingerprints)
    if registry is not None:
        key = ["n", "h1", "h2"]
        known = registry.groupBy(*key).agg(F.min("file_name").alias("original"))
        candidates = candidates.unionByName(fingerprints.join(known, key).select("file_name", "original", "n"))
    return verified_copies(new_lines, candidates, lines).select("file_name").distinct()


def _read_registry(spark: SparkSession, path: str) -> DataFrame | None:
    """The files of every run that was committed; a run that stopped while writing its files does not count."""
    runs = committed(spark, path)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(*[f"{path}/{run}" for run in runs]) if runs else None
