"""Run a batch of named SQL statements against the registered tables and keep their results.

Every statement runs to its full result, with all rows and selected values, so
a failure on a value counts as one just as an unreadable statement does. One
failure never stops the rest of the batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reconcile import with_position

RESULT_SCHEMA = "statement string, row_count bigint, column_names string, column_types string, error string"


def read_statement(path: str | Path) -> str:
    """Text of a SQL file; a leading byte-order mark and a trailing semicolon are removed."""
    text = Path(path).read_text(encoding="utf-8-sig").strip()
    return text[:-1].rstrip() if text.endswith(";") else text


def statements_from_folder(folder: str | Path) -> dict[str, str]:
    """Every ``*.sql`` file of a folder, keyed by file name without extension, in name order."""
    return {p.stem: read_statement(p) for p in sorted(Path(folder).glob("*.sql"))}


def _result_path(results_dir: str, statement: str) -> str:
    return f"{results_dir}/{quote(statement, safe='')}"


def store_result(result: DataFrame, path: str) -> int:
    """Store a result of any column names, repeated ones included, in its order; return its row count.

    Columns are stored by number. Their names, and whether they hold nothing
    but untyped nulls, which files cannot express, are kept with the schema.
    """
    plain = [F.col(f"c{i}").cast("string" if f.dataType.typeName() == "void" else f.dataType)
             .alias(f"c{i}", metadata={"name": f.name, "void": f.dataType.typeName() == "void"})
             for i, f in enumerate(result.schema.fields)]
    numbered = result.toDF(*[f"c{i}" for i in range(len(plain))]).select(*plain)
    with_position(numbered).write.mode("errorifexists").parquet(path)
    return result.sparkSession.read.parquet(path).count()


def stored_rows(spark: SparkSession, results_dir: str, statement: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """A stored result's numbered columns with each row's ``position``, and the columns' names and types."""
    stored = spark.read.parquet(_result_path(results_dir, statement))
    kinds = [(f.metadata["name"], "void" if f.metadata["void"] else f.dataType.simpleString())
             for f in stored.schema.fields if f.name != "position"]
    return stored, kinds


def read_result(spark: SparkSession, results_dir: str, statement: str) -> DataFrame:
    """A stored result with its names, types and rows in order."""
    stored = spark.read.parquet(_result_path(results_dir, statement)).orderBy("position")
    fields = [f for f in stored.schema.fields if f.name != "position"]
    return stored.select(*[(F.lit(None) if f.metadata["void"] else F.col(f.name)).alias(f.metadata["name"], metadata={})
                           for f in fields])


def run_sql(spark: SparkSession, statements: Mapping[str, str], results_dir: str) -> DataFrame:
    """Run every statement; one row per statement with its row count and columns, or its ``error``.

    Results are kept under ``results_dir``, from where ``read_result`` takes them.
    """
    outcomes = []
    for name, text in statements.items():
        try:
            result = spark.sql(text)
            rows = store_result(result, _result_path(results_dir, name))
            outcomes.append((name, rows, ",".join(result.columns), ",".join(kind for _, kind in result.dtypes), None))
        except Exception as exc:  # every failure is reported as that statement's result
            outcomes.append((name, None, None, None, f"{type(exc).__name__}: {exc}".splitlines()[0]))
    return spark.createDataFrame(outcomes, RESULT_SCHEMA)
