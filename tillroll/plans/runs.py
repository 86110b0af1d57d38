"""Running the reports as a batch, storing them, and grading stored results.

``market_reports_run`` loads the tables once, runs the three reports, stores
each result in the typed text layout in its own folder and reports one row
per report (a failing report gives its error and the others still run).
``grade_report_results`` compares freshly computed reports with stored
results that the same reports written as SQL gave: row count, column names,
types and every cell in order.
``run_sql`` runs the reports written as SQL against the registered tables.
"""

from __future__ import annotations

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reconcile import with_position
from tillroll.plans.reports import REPORTS
from tillroll.schema import TABLES
from tillroll.session import new_folder, passing_stages
from tillroll.sources import sql_batch
from tillroll.sources.tables import read_table, read_tables, register, write_new
from tillroll.sources.typed_csv import write_typed_text

SQL_DIR = Path(__file__).with_name("sql")

RUN_SCHEMA = "report string, row_count bigint, error string"
GRADE_SCHEMA = ("report string, expected_rows bigint, actual_rows bigint, same_names boolean, "
                "same_types boolean, different_rows bigint, passed boolean")

log = logging.getLogger(__name__)


class ReportTables:
    """The reports' tables, each opened once; a table that cannot be opened fails the reports that use it."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.opened: dict[str, DataFrame | Exception] = {}
        for name in sorted({t for inputs, _ in REPORTS.values() for t in inputs}):
            try:
                self.opened[name] = read_table(spark, tables_dir, name)
            except Exception as exc:  # raised again for each report that needs the table
                self.opened[name] = exc

    def __getitem__(self, name: str) -> DataFrame:
        table = self.opened[name]
        if isinstance(table, Exception):
            raise table
        return table


def _stored_row_count(spark: SparkSession, path: str) -> int:
    counts = spark.read.text(path).agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_distinct("_metadata.file_path").alias("files")).first()
    return counts["lines"] - 2 * counts["files"]


def market_reports_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run and store the three reports over one load of the tables; one row per report."""
    out_dir = out_dir or new_folder(spark, "reports")
    tables = ReportTables(spark, tables_dir)
    outcomes = []
    for name, (inputs, report) in REPORTS.items():
        try:
            path = f"{out_dir}/{name}"
            with passing_stages(spark):
                write_typed_text(report(*[tables[t] for t in inputs]), path)
            outcomes.append((name, _stored_row_count(spark, path), None))
        except Exception as exc:  # a failing report is recorded and the batch goes on
            outcomes.append((name, None, f"{type(exc).__name__}: {exc}".splitlines()[0]))
    return spark.createDataFrame(outcomes, RUN_SCHEMA)


def grade_report(spark: SparkSession, actual: DataFrame, expected_dir: str, name: str, differences_path: str) -> tuple:
    """(expected_rows, actual_rows, same_names, same_types, different_rows) of one report.

    The cells are compared by position, null equal to null. Both sides of
    every row that differs are kept under ``differences_path``.
    """
    expected, kinds = sql_batch.stored_rows(spark, expected_dir, name)
    same_names = actual.columns == [column for column, _ in kinds]
    same_types = [kind for _, kind in actual.dtypes] == [kind for _, kind in kinds]
    got = with_position(actual.toDF(*[f"c{i}" for i in range(len(actual.columns))]))

    def cells(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("position", F.struct(*[c for c in rows.columns if c != "position"]).alias(side))

    both = cells(expected, "expected").join(cells(got, "actual"), "position", "full")
    # rows of different types have no equal cells to look for
    differing = both.where(~F.col("expected").eqNullSafe(F.col("actual"))) if same_types else both
    different = write_new(differing, differences_path).count()
    return expected.count(), got.count(), same_names, same_types, different


def grade_report_results(spark: SparkSession, tables_dir: str, expected_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Compare each report, computed now, with its stored expected result.

    ``expected_dir`` holds results kept by ``run_sql``; without it, the reports
    written as SQL are run first and give the expectation. The rows that
    differ are kept under ``out_dir``, a folder for each report.
    """
    tables = ReportTables(spark, tables_dir)
    out_dir = out_dir or new_folder(spark, "report-differences")
    if expected_dir is None:
        expected_dir = new_folder(spark, "expected-reports")
        register({name: table for name, table in tables.opened.items() if isinstance(table, DataFrame)})
        sql_batch.run_sql(spark, report_statements(), expected_dir)
    outcomes = []
    for name, (inputs, report) in REPORTS.items():
        try:
            with passing_stages(spark):
                grade = grade_report(spark, report(*[tables[t] for t in inputs]), expected_dir, name, f"{out_dir}/{name}")
            expected_rows, actual_rows, same_names, same_types, different = grade
            passed = same_names and same_types and expected_rows == actual_rows and different == 0
            outcomes.append((name, *grade, passed))
        except Exception as exc:  # a report without a result on either side has failed; the others are still graded
            log.warning("report %s could not be graded: %s", name, exc)
            outcomes.append((name, None, None, None, None, None, False))
    return spark.createDataFrame(outcomes, GRADE_SCHEMA)


def report_statements() -> dict[str, str]:
    """The three reports written as SQL, by report name."""
    return {name: sql_batch.read_statement(SQL_DIR / f"{name}.sql") for name in REPORTS}


def run_sql(spark: SparkSession, tables_dir: str, statements: dict[str, str] | None = None,
            sql_dir: str | None = None, results_dir: str | None = None) -> DataFrame:
    """Register the table set and run a batch of named statements.

    The batch is ``statements``, else every ``*.sql`` file of ``sql_dir``
    (a leading byte-order mark and a trailing semicolon are allowed), else
    the three reports written as SQL. Each result is kept under
    ``results_dir`` and read back with ``sql_batch.read_result``.
    """
    register(read_tables(spark, tables_dir, TABLES))
    batch = statements or (sql_batch.statements_from_folder(sql_dir) if sql_dir else report_statements())
    return sql_batch.run_sql(spark, batch, results_dir or new_folder(spark, "sql-results"))
