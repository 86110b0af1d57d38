"""Streaming jobs: running spend, hourly receipts, the catalogue change feed and export ingestion.

Each job runs its stream until it has caught up with the files present, using
a checkpoint under ``state_dir`` (a fresh folder under the shared folder when
not given), and returns the final result assembled from the sink. Calling a
job again with the same ``state_dir`` continues from the checkpoint: files
already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_spend
from tillroll.operators.merge import apply_latest
from tillroll.schema import MONEY_SUM
from tillroll.session import committed, new_folder
from tillroll.sources.tables import read_table, write_new
from tillroll.sources.typed_csv import (
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    classify_records,
    file_fingerprints,
    header_verdicts,
    incomplete,
    redelivered_files,
)
from tillroll.streaming.common import (
    batch_writer,
    read_batches,
    read_latest,
    run_until_caught_up,
    stream_table,
)


def _state(spark: SparkSession, state_dir: str | None, label: str) -> str:
    return state_dir or new_folder(spark, label)


def order_spend_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None, source_glob: str | None = None) -> DataFrame:
    """Running exact spend per identified customer, with receipt lines read as a stream.

    Lines are joined to the (static) receipts table to find their customer;
    lines of missing or anonymous receipts drop out. The running totals live
    in the query's state store, checkpointed with its progress.
    """
    state = _state(spark, state_dir, "order-spend")
    lines = stream_table(spark, tables_dir, "order_details", max_files_per_trigger, source_glob)
    receipts = (read_table(spark, tables_dir, "customer_order").where(F.col("customer_id").isNotNull())
                .select(F.col("id").alias("customer_order_id"), "customer_id"))
    totals = (lines.join(receipts, "customer_order_id")
              .groupBy("customer_id").agg(F.sum(line_spend()).cast(MONEY_SUM).alias("total_expenses")))
    run_until_caught_up(totals, f"{state}/checkpoint", "update", batch_writer(f"{state}/updates"))
    return read_latest(spark, state, ["customer_id"], ["total_expenses"], totals.schema)


def market_revenue_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None, receipts_glob: str | None = None,
                          lines_glob: str | None = None) -> DataFrame:
    """Live revenue per market and day of sale, with receipts and their lines read as two streams.

    Both streams meet in one aggregation by receipt, whose state keeps the market,
    the day and the sum of the lines so far: one row per receipt, where a join of
    the streams would keep every line for as long as its receipt might come. So a
    line may arrive any time before or after its receipt, and those still
    waiting for their counterpart are in the checkpoint like all others.
    """
    state = _state(spark, state_dir, "market-revenue")
    receipts = stream_table(spark, tables_dir, "customer_order", max_files_per_trigger, receipts_glob)
    lines = stream_table(spark, tables_dir, "order_details", max_files_per_trigger, lines_glob)
    arrived = (receipts.select(F.col("id").alias("order_id"), "market_id", F.col("operation_time").cast("date").alias("sale_date"))
               .unionByName(lines.select(F.col("customer_order_id").alias("order_id"), line_spend().alias("spend")),
                            allowMissingColumns=True))
    values = ["market_id", "sale_date", "spend"]
    per_receipt = arrived.groupBy("order_id").agg(F.max("market_id").alias("market_id"), F.max("sale_date").alias("sale_date"),
                                                  F.sum("spend").cast(MONEY_SUM).alias("spend"))
    run_until_caught_up(per_receipt, f"{state}/checkpoint", "update", batch_writer(f"{state}/updates"))
    known = read_latest(spark, state, ["order_id"], values, per_receipt.schema)
    # a receipt without lines has no spend yet, and lines without a receipt have no day
    return (known.where("sale_date IS NOT NULL AND spend IS NOT NULL").groupBy("market_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("spend").cast(MONEY_SUM).alias("revenue")))


def market_hourly_receipts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                  max_delay_hours: int = 24, max_files_per_trigger: int | None = None,
                                  source_glob: str | None = None) -> DataFrame:
    """Receipts per market and clock hour of sale, with late receipts counted apart and set aside.

    A receipt is late when it was loaded more than ``max_delay_hours`` after
    its sale. Window counts are kept in the state store (one row per market
    and hour); late receipts are also appended to ``<state_dir>/late`` by a
    second query with its own checkpoint.
    """
    state = _state(spark, state_dir, "hourly-receipts")
    receipts = stream_table(spark, tables_dir, "customer_order", max_files_per_trigger, source_glob)
    delay_us = F.expr("timestampdiff(MICROSECOND, operation_time, loaded_at)")
    flagged = receipts.withColumn("is_late", delay_us > F.lit(max_delay_hours * 3_600_000_000))
    hourly = (flagged.groupBy("market_id", F.window("operation_time", "1 hour").alias("w"))
              .agg(F.count_if(~F.col("is_late")).alias("receipts"), F.count_if("is_late").alias("late"))
              .select("market_id", F.col("w.start").alias("window_start"), "receipts", "late"))
    run_until_caught_up(hourly, f"{state}/checkpoint", "update", batch_writer(f"{state}/updates"))
    late_rows = flagged.where("is_late").drop("is_late")
    run_until_caught_up(late_rows, f"{state}/late-checkpoint", "append", batch_writer(f"{state}/late"))
    return read_latest(spark, state, ["market_id", "window_start"], ["receipts", "late"], hourly.schema)


def product_change_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None, source_glob: str | None = None) -> DataFrame:
    """The current catalogue: the product table with the change feed, read as a stream, applied.

    The state store keeps each product's effective change, the largest
    ``(changed_at, change_id)`` seen so far, so a late change that arrives
    after a newer one does not win and a re-delivered change changes nothing.
    The merged catalogue is written to a new folder and returned.
    """
    state = _state(spark, state_dir, "catalogue")
    feed = stream_table(spark, tables_dir, "product_change", max_files_per_trigger, source_glob)
    latest = (feed.groupBy("product_id")
              .agg(F.max(F.struct("changed_at", "change_id", F.lower("op").alias("op"), "product_title_id",
                                  "price")).alias("latest"))
              .select("product_id", "latest.changed_at", "latest.change_id", "latest.op",
                      "latest.product_title_id", "latest.price"))
    run_until_caught_up(latest, f"{state}/checkpoint", "update", batch_writer(f"{state}/updates"))
    effective = read_latest(spark, state, ["product_id"], ["op", "product_title_id", "price"], latest.schema)
    product = read_table(spark, tables_dir, "product")
    return write_new(apply_latest(product, effective), new_folder(spark, "catalogue-version"))


def _store_export_batch(sink_dir: str):
    """Write a micro-batch's raw lines, parsed records, header lines and per-file fingerprint parts.

    Fingerprints are sums, so the parts of a file that arrived over several
    micro-batches add up to the file's fingerprint without reading its lines
    again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{sink_dir}/lines/batch_id={batch_id}")
            classify_records(batch).write.mode("overwrite").parquet(f"{sink_dir}/records/batch_id={batch_id}")
            batch.where(F.col("line_no") <= 2).write.mode("overwrite").parquet(
                f"{sink_dir}/headers/batch_id={batch_id}")
            file_fingerprints(batch).write.mode("overwrite").parquet(f"{sink_dir}/fingerprints/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def export_stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None, source_glob: str | None = None) -> DataFrame:
    """Ingest receipt-line exports arriving as a stream; return the accepted records so far.

    Each micro-batch parses its record lines on its own and stores them with
    the raw lines, the header lines and per-file fingerprint parts. The
    file-level decisions (header lines, re-delivery of an earlier file's
    content) need whole files, so they are made when the result is
    assembled, from the headers and the summed fingerprints; only the lines
    of candidate copies are compared again, to verify them. Malformed and
    incomplete lines, and all lines of files whose two header lines have
    arrived and are wrong, are stored once under ``<state_dir>/quarantine``.
    """
    state = _state(spark, state_dir, "export-stream")
    lines = stream_table(spark, tables_dir, "export_line", max_files_per_trigger, source_glob)
    run_until_caught_up(lines, f"{state}/checkpoint", "append", _store_export_batch(f"{state}/store"))
    store = f"{state}/store"
    all_lines = read_batches(spark, f"{store}/lines", lines.schema).drop("batch_id")
    parsed = read_batches(spark, f"{store}/records", classify_records(lines).schema).drop("batch_id")
    headers = read_batches(spark, f"{store}/headers", lines.schema).drop("batch_id")
    parts = read_batches(spark, f"{store}/fingerprints", file_fingerprints(lines).schema)
    fingerprints = parts.groupBy("file_name").agg(
        F.sum("n").alias("n"), F.sum("h1").cast("decimal(38,0)").alias("h1"),
        F.sum("h2").cast("decimal(38,0)").alias("h2"))
    verdicts = header_verdicts(headers)
    judged = (parsed.join(verdicts, "file_name", "left")
              .join(redelivered_files(all_lines, fingerprints), "file_name", "left_anti"))
    good = judged.where(F.col("accepted") & F.col("reason").isNull())
    bad_lines = judged.where(F.col("accepted") & (F.col("reason").isNotNull() | incomplete(good))).select(
        "file_name", "line_no", "line", F.coalesce("reason", F.lit("incomplete record")).alias("reason"))
    complete = headers.groupBy("file_name").agg(F.count_distinct("line_no").alias("n")).where("n = 2")
    bad_files = verdicts.where(~F.col("accepted")).join(complete, "file_name", "left_semi")
    rejected = (all_lines.join(bad_files, "file_name", "left_semi")
                .withColumn("reason", F.lit("file rejected: wrong header lines")))
    _set_aside(spark, bad_lines.unionByName(rejected.select(*REJECT_COLUMNS)), f"{state}/quarantine")
    return (good.where(~incomplete(good)).select(*RECORD_COLUMNS)
            .withColumn("price_with_discount", F.col("price_with_discount").cast("double")))


def _set_aside(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Add the lines that no earlier call has stored to the quarantine, in a folder of their own."""
    runs = [f"{folder}/{run}" for run in committed(spark, folder)]
    if runs:
        stored = spark.read.schema(lines.schema).parquet(*runs)
        lines = lines.join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    lines.select(*REJECT_COLUMNS).write.mode("errorifexists").parquet(new_folder(spark, f"{folder}/run"))
