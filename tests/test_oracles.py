"""Every job with a stated result against the same result computed by DuckDB from SQL.

The SQL files live beside the jobs; they state what each job returns. The
jobs run on the small table set and on the odd one (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from tillroll.plans import exports, jobs, runs
from tillroll.streaming import jobs as streams

PLAN_SQL = Path(jobs.__file__).with_name("sql")
STREAM_SQL = Path(streams.__file__).with_name("sql")

ORDERED = {"products_above_min_multiple", "customers_above_avg_spend", "orders_above_avg_lines",
           "markets_above_avg_revenue", "products_above_avg_units", "customers_above_avg_basket",
           "markets_below_avg_card_share", "late_receipt_share_by_market"}


def job_for(name: str):
    for module in (jobs, exports, runs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


CASES = sorted([p for p in PLAN_SQL.glob("*.sql")] + [p for p in STREAM_SQL.glob("*.sql")], key=lambda p: p.stem)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", CASES, ids=[p.stem for p in CASES])
def test_job_matches_sql(spark, sql_file, which, small_dir, odd_dir):
    tables_dir = small_dir if which == "sf0.01" else odd_dir
    name = sql_file.stem
    names, expected = duckdb_rows(tables_dir, sql_file.read_text())
    result = job_for(name)(spark, tables_dir)
    assert result.columns == names
    assert_same_rows([tuple(r) for r in result.collect()], expected, ordered=name in ORDERED)
