"""The chain's typed text layout: receipt-line exports and stored results.

Layout of a file: line 1 holds the column names, line 2 the type names, and
each later line one record; fields are comma-separated and an empty field is
null. Exports from the markets arrive as rows ``(file_name, line_no, line)``;
results that we store ourselves are written as text part files, each a
complete file with its own two header lines, so they are written in parallel.

Nothing here collects data to the driver: files are validated with small
per-file aggregates joined back to their lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructField, StructType

from tillroll.functions.typed_text import (
    BYTE_ORDER_MARK,
    READ_TYPES,
    empty_to_null,
    integer_field,
    price_field,
    render,
    restore_line_breaks,
    type_name,
)
from tillroll.schema import EXPORT_COLUMNS, EXPORT_TYPES, MONEY
from tillroll.session import stage

NAMES_LINE = ",".join(EXPORT_COLUMNS)
TYPES_LINE = ",".join(EXPORT_TYPES)

PARTITION_ROW_BITS = 33
"""``monotonically_increasing_id`` keeps the row number within a partition in its low 33 bits."""

RECORD_COLUMNS = ["file_name", "line_no", "customer_order_id", "product_id", "price_with_discount",
                  "product_amount"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


# ---------------------------------------------------------------- exports

def header_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: ``file_name`` and ``accepted``, true when lines 1 and 2 are the expected headers.

    A leading byte-order mark is removed from line 1 before comparing. Only
    the first two lines of each file are aggregated, so the shuffle is two
    rows per file.
    """
    first = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    return (lines.where(F.col("line_no") <= 2)
            .groupBy("file_name")
            .agg(F.max(F.when(F.col("line_no") == 1, first)).alias("names"),
                 F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("types"))
            .select("file_name",
                    F.coalesce((F.col("names") == NAMES_LINE) & (F.col("types") == TYPES_LINE),
                               F.lit(False)).alias("accepted")))


def classify_records(lines: DataFrame) -> DataFrame:
    """Parse every record line (line 3 on, non-empty) on its own.

    Adds the typed fields and ``reason``: null for a well-formed record,
    otherwise why it is malformed. Fields are trimmed of spaces, and an empty
    field is null. This step needs no other line, so it also runs on each
    micro-batch of a stream.
    """
    parts = F.split(F.col("line"), ",", -1)
    field = [empty_to_null(F.trim(parts.getItem(i))) for i in range(4)]
    order_id, order_ok = integer_field(field[0])
    product_id, product_ok = integer_field(field[1])
    price, price_ok = price_field(field[2], MONEY.simpleString())
    amount, amount_ok = integer_field(field[3], "int")
    four = F.size(parts) == 4
    reason = (F.when(~four, F.lit("expected 4 fields"))
              .when(~order_ok, F.lit("bad customer_order_id"))
              .when(~product_ok, F.lit("bad product_id"))
              .when(~price_ok, F.lit("bad price_with_discount"))
              .when(~amount_ok, F.lit("bad product_amount")))
    return (lines.where((F.col("line_no") > 2) & (F.col("line") != ""))
            .select("file_name", "line_no", "line",
                    F.when(four, order_id).alias("customer_order_id"),
                    F.when(four, product_id).alias("product_id"),
                    F.when(four, price).alias("price_with_discount"),
                    F.when(four, amount).alias("product_amount"),
                    reason.alias("reason")))


def parse_exports(lines: DataFrame, classified: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split export lines into typed records and quarantined lines.

    Returns ``(records, rejects)``. ``records`` has one row per well-formed
    record of an accepted file, with ``file_name`` and ``line_no`` and the
    price as ``decimal(18,4)``. ``rejects`` has ``file_name``, ``line_no``,
    ``line`` and ``reason`` for malformed records and for every line of a file
    whose header lines are wrong.
    """
    verdicts = header_verdicts(lines)
    classified = classify_records(lines) if classified is None else classified
    judged = classified.join(verdicts, "file_name", "left")
    records = judged.where(F.col("accepted") & F.col("reason").isNull()).select(*RECORD_COLUMNS)
    bad_lines = judged.where(F.col("accepted") & F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    bad_files = (lines.join(verdicts.where(~F.col("accepted")), "file_name", "left_semi")
                 .select("file_name", "line_no", "line", F.lit("file rejected: wrong header lines").alias("reason")))
    return records, bad_lines.unionByName(bad_files)


def incomplete(records: DataFrame) -> Column:
    """A record missing its receipt, price or quantity, which cannot become a receipt line."""
    return (F.col("customer_order_id").isNull() | F.col("price_with_discount").isNull()
            | F.col("product_amount").isNull())


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent 64-bit hash sums of ``(line_no, line)``.

    Sums are exact decimals, so the fingerprint does not depend on the order
    in which lines are added and can be combined across micro-batches.
    """
    def hash_sum(seed: str) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20,0)")).cast("decimal(38,0)")

    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), hash_sum("first").alias("h1"),
                                           hash_sum("second").alias("h2"))


def same_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Files sharing their fingerprint with a smaller-named file: ``file_name``, that ``original`` and ``n`` lines."""
    key = ["n", "h1", "h2"]
    originals = fingerprints.groupBy(*key).agg(F.min("file_name").alias("original"))
    return (fingerprints.join(originals, key).where(F.col("file_name") != F.col("original"))
            .select("file_name", "original", "n"))


def verified_copies(lines: DataFrame, candidates: DataFrame, original_lines: DataFrame) -> DataFrame:
    """Candidates of which every line equals that of their original; only lines of these files are moved."""
    wanted = candidates.select(F.col("original").alias("file_name")).distinct()
    originals = (original_lines.join(wanted, "file_name", "left_semi")
                 .select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("original_line")))
    compared = (lines.join(candidates, "file_name")
                .join(originals, ["original", "line_no"], "left")
                .groupBy("file_name", "original", "n")
                .agg(F.count(F.when(F.col("line") == F.col("original_line"), 1)).alias("equal")))
    return compared.where(F.col("equal") == F.col("n")).select("file_name", "original")


def redelivered_files(lines: DataFrame, fingerprints: DataFrame | None = None) -> DataFrame:
    """Files whose line texts equal, line by line and in count, those of a file with a smaller name.

    Files with equal fingerprints are candidates; each is then compared with
    the smallest-named file of its fingerprint, so the answer is exact and no
    pairs of files are formed. Returns ``file_name`` and ``original``.
    """
    fingerprints = file_fingerprints(lines) if fingerprints is None else fingerprints
    return verified_copies(lines, same_fingerprint(fingerprints), lines)


# ---------------------------------------------------------------- our own files

def write_typed_text(df: DataFrame, path: str) -> None:
    """Write ``df`` in the typed layout to a new folder, in parallel.

    Every part file starts with the names line and the types line and keeps
    the rows of its partition in order, so a sorted DataFrame is stored in
    sort order across part files ordered by name. An empty DataFrame is stored
    as one file holding only the two header lines.
    """
    names = ",".join(f.name for f in df.schema.fields)
    types = ",".join(type_name(f.dataType) for f in df.schema.fields)
    header = names + "\n" + types + "\n"
    body = F.concat_ws(",", *[F.coalesce(render(f.name, f.dataType), F.lit("")) for f in df.schema.fields])
    first_in_partition = (F.monotonically_increasing_id() % F.lit(1 << PARTITION_ROW_BITS)) == 0
    text = df.select(F.when(first_in_partition, F.concat(F.lit(header), body)).otherwise(body).alias("value"))
    text.write.mode("errorifexists").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        header_only = df.sparkSession.createDataFrame([(header.rstrip("\n"),)], "value string")
        header_only.write.mode("append").text(path)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers per file.

    Each file split is read by one task in order, so a line's position within
    its split is its row id minus the split's first row id; splits of one file
    are then offset by the line counts of the splits before them (one small
    row per split). The row ids are fixed by storing the raw read once.
    """
    raw = stage(spark.read.text(path)
                .select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row_id"),
                        F.col("value").alias("line")), "numbered-lines")
    splits = raw.groupBy("file_name", "block").agg(F.min("row_id").alias("first_id"),
                                                   F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    return (raw.join(splits, ["file_name", "block"])
            .select("file_name", (F.col("row_id") - F.col("first_id") + F.col("offset") + 1).cast("int")
                    .alias("line_no"), "line"))


def read_typed_text(spark: SparkSession, path: str, with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read files of the typed layout by their own names and types lines.

    All files under ``path`` must share one layout. Returns ``(records,
    rejects)``: records carry the declared names and types (``INTEGER`` as
    bigint, ``DOUBLE`` and ``REAL`` as double, ``CHAR`` as string), plus
    ``file_name`` and ``line_no`` when ``with_position`` is set; rejects hold
    lines that do not parse, with a reason.
    """
    lines = number_lines(spark, path)
    first = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    headers = (lines.where(F.col("line_no") <= 2)
               .groupBy("file_name")
               .agg(F.max(F.when(F.col("line_no") == 1, first)).alias("names"),
                    F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("types")))
    layouts = headers.select("names", "types").distinct().take(2)
    if len(layouts) != 1:
        raise ValueError(f"{path}: expected one typed layout, found {len(layouts)}")
    names, types = layouts[0]["names"].split(","), layouts[0]["types"].split(",")
    if len(names) != len(types) or len(set(names)) != len(names):
        raise ValueError(f"{path}: names line and types line do not describe one column each")
    schema = StructType([StructField(n, READ_TYPES[t.strip().upper()], True) for n, t in zip(names, types)])
    as_text = ", ".join(f"`{n}` string" for n in names)
    raw_fields = F.split("line", ",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)", -1)
    # in a layout of one column an empty line is a record: a null
    is_record = F.lit(len(names) == 1) | (F.col("line") != "")
    parsed = (lines.where((F.col("line_no") > 2) & is_record)
              .withColumn("fields", F.from_csv("line", as_text, {"mode": "PERMISSIVE", "escape": "\""}))
              .withColumn("raw", raw_fields))

    def value(i: int, name: str, dtype) -> Column:
        text = F.col("fields")[name]
        if dtype == READ_TYPES["CHAR"]:
            # a quoted empty field is an empty string; an unquoted empty field is null
            text = F.when(F.col("raw")[i] == '""', F.lit("")).otherwise(restore_line_breaks(text))
        return text

    typed = [value(i, n, f.dataType).try_cast(f.dataType).alias(n)
             for i, (n, f) in enumerate(zip(names, schema.fields))]
    failed = reduce(lambda a, b: a | b, [F.col("fields")[n].isNotNull() & F.col("fields")[n].try_cast(
        f.dataType).isNull() for n, f in zip(names, schema.fields)])
    bad = failed | (F.size("raw") != len(names))
    keep = (["file_name", "line_no"] if with_position else [])
    records = parsed.where(~bad).select(*keep, *typed)
    rejects = parsed.where(bad).select("file_name", "line_no", "line",
                                       F.lit("does not match the declared layout").alias("reason"))
    return records, rejects
