"""Open, validate, register, scan, count and copy the table set.

Each table is one Parquet dataset named ``<name>.parquet`` under a table-set
folder. Reading checks the file's own schema against the declaration in
``tillroll.schema`` (names, order and types; nullability is not compared), so a
job never runs on a table that silently changed shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schema import TABLES


class SchemaMismatch(ValueError):
    """A table does not have its declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` naming the table unless the shapes agree."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got == want:
        return
    missing = [n for n, _ in want if n not in dict(got)]
    extra = [n for n, _ in got if n not in dict(want)]
    wrong = [f"{n}: {dict(got)[n].simpleString()} instead of {t.simpleString()}"
             for n, t in want if n in dict(got) and dict(got)[n] != t]
    detail = "; ".join(filter(None, [
        missing and f"missing {missing}", extra and f"unexpected {extra}", wrong and f"types {wrong}",
        not (missing or extra or wrong) and "columns out of order"]))
    raise SchemaMismatch(f"table {name}: {detail}")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               declared: StructType | None = None) -> DataFrame:
    """Read one table and check it against its declared schema."""
    declared = declared if declared is not None else TABLES[name]
    path = table_path(tables_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # the message of a missing path differs between versions
        raise SchemaMismatch(f"table {name}: cannot read {path}: {exc}") from exc
    check_schema(name, df.schema, declared)
    return df


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def register(tables: Mapping[str, DataFrame]) -> None:
    """Make each table queryable by its name in SQL for the rest of the session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def load_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Open the table set under its declared schemas and register every table.

    Returns one row per table with its row count; a missing table, column or a
    type mismatch raises ``SchemaMismatch`` naming the table before any job runs.
    """
    tables = read_tables(spark, tables_dir, names or TABLES)
    register(tables)
    return row_counts(tables)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist and read it back.

    Reading the written version back cuts the lineage: later stages and task
    retries start from the stored files, not from the inputs. The schema is
    given when reading, so an empty result reads back too.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copy_tables(spark: SparkSession, tables_dir: str, target_dir: str,
                names: Iterable[str] | None = None) -> DataFrame:
    """Copy whole tables to a new table-set folder and continue on the copy.

    Every table is written unchanged (all rows, repeats kept) under
    ``target_dir``, which must not exist yet; the set is then reopened and
    registered from the copy. Returns ``table_name`` and ``rows_copied``, the
    count read back from the copy.
    """
    names = list(names or TABLES)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path):
        raise FileExistsError(f"copy target {target_dir} already exists")
    for name in names:
        read_table(spark, tables_dir, name).write.mode("errorifexists").parquet(table_path(target_dir, name))
    copies = read_tables(spark, target_dir, names)
    register(copies)
    return row_counts(copies).withColumnRenamed("row_count", "rows_copied")
