"""Every job runs on a table set whose tables have their declared schemas and no rows."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from tests.test_oracles import CASES, ORDERED, job_for
from tillroll.plans import runs
from tillroll.schema import CATEGORY_TABLES, TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("empty")
    for name, schema in (TABLES | CATEGORY_TABLES).items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(target / f"{name}.parquet"))
    return str(target)


@pytest.mark.parametrize("sql_file", CASES, ids=[p.stem for p in CASES])
def test_stated_jobs_on_empty_tables(spark, empty_dir, sql_file):
    names, expected = duckdb_rows(empty_dir, sql_file.read_text())
    result = job_for(sql_file.stem)(spark, empty_dir)
    assert result.columns == names
    assert_same_rows([tuple(r) for r in result.collect()], expected, ordered=sql_file.stem in ORDERED)


def test_report_run_and_grading_on_empty_tables(spark, empty_dir, tmp_path):
    run = {r.report: r for r in runs.market_reports_run(spark, empty_dir, str(tmp_path / "reports")).collect()}
    assert all(r.row_count == 0 and r.error is None for r in run.values())
    graded = runs.grade_report_results(spark, empty_dir).collect()
    assert all(r.passed for r in graded), graded
