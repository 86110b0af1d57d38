"""Value scores, forgotten customers and the demand forecast: edges and qualities that SQL does not state."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import duckdb_rows
from tillroll.operators import campaigns, forecasts
from tillroll.plans import jobs
from tillroll.schema import CATEGORY_TABLES, TABLES
from tillroll.sources.tables import read_table

START = dt.datetime(2022, 12, 5)


@pytest.mark.parametrize("values", [[7], [1, 2], [3, 3, 3], [5, 1, None, 2, 2, 9], list(range(11)), [0] * 8 + [1, 2, None]])
def test_scores_follow_the_share_of_lower_values(spark, values):
    table = spark.createDataFrame([(v,) for v in values], "v int")
    found = table.select("v", campaigns.quantile_score(table, "v", len(values)).alias("score")).collect()
    lower = {v: sum(w is not None and w < v for w in values) if v is not None else 0 for v in values}
    assert Counter((r.v, r.score) for r in found) == Counter((v, 1 + 5 * lower[v] // len(values)) for v in values)


def test_forgetting_leaves_no_trace_and_is_stable(spark, small_dir, tmp_path):
    first = str(tmp_path / "first")
    receipts = jobs.forget_inactive_customers(spark, small_dir, out_dir=first)
    before = read_table(spark, small_dir, "customer_order")
    old, new = (read_table(spark, folder, "customer_account") for folder in (small_dir, first))
    gone = old.join(new, "person_id", "left_anti").select("person_id")
    assert gone.count() > 0
    assert receipts.join(gone, F.col("customer_id") == F.col("person_id")).isEmpty()
    assert read_table(spark, first, "person").join(gone, F.col("id") == F.col("person_id")).isEmpty()
    per_market = [sorted(map(tuple, t.groupBy("market_id").count().collect())) for t in (before, receipts)]
    assert per_market[0] == per_market[1]
    again = jobs.forget_inactive_customers(spark, first, out_dir=str(tmp_path / "second"))
    assert again.exceptAll(receipts).isEmpty()
    for name in ("person", "customer_account"):
        assert read_table(spark, str(tmp_path / "second"), name).count() == read_table(spark, first, name).count()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, scale):
    folder = str(data_root() / scale)
    _, sold = duckdb_rows(folder, """
        SELECT o.market_id, k.category_id, CAST(FLOOR(date_diff('day', DATE '2022-12-05', CAST(o.operation_time AS DATE)) / 7) AS INT) + 1,
               SUM(d.product_amount), COALESCE(SUM(d.product_amount) FILTER (o.loaded_at < TIMESTAMP '2022-12-05'), 0)
        FROM order_details d JOIN customer_order o ON o.id = d.customer_order_id JOIN product_category k USING (product_id)
        WHERE o.operation_time >= TIMESTAMP '2022-11-28' AND o.operation_time < TIMESTAMP '2023-01-02' GROUP BY ALL""")
    actual = {(m, c, w): int(n) for m, c, w, n, _ in sold if w > 0}
    last_week = {(m, c): int(n) for m, c, w, _, n in sold if w == 0}
    found = jobs.weekly_demand_forecast(spark, folder).collect()
    markets, categories = (read_table(spark, folder, n, s).count() for n, s in
                           (("market", TABLES["market"]), ("category", CATEGORY_TABLES["category"])))
    assert len({(r.market_id, r.category_id, r.week_no) for r in found}) == len(found) == markets * categories * 4
    assert all(r.units >= 0 and r.week_start == START.date() + dt.timedelta(7 * (r.week_no - 1)) for r in found)
    wanted = [actual.get((r.market_id, r.category_id, r.week_no), 0) for r in found]
    error = sum((r.units - n) ** 2 for r, n in zip(found, wanted))
    naive = sum((last_week.get((r.market_id, r.category_id), 0) - n) ** 2 for r, n in zip(found, wanted))
    assert error < 0.8 * naive, (error, naive)


def test_forecast_knows_nothing_of_later_receipts(spark):
    def receipt(number: int, sold: dt.datetime, loaded: dt.datetime) -> tuple:
        return number, None, 1, sold, loaded

    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    known = [receipt(n, START - day * 7 * n, START - day * 7 * n + hour) for n in range(1, 9)]
    later = [receipt(20, START, START + hour), receipt(21, START - day, START), receipt(22, START - hour, START + day)]
    market = spark.createDataFrame([(1, "m", None, None), (2, "n", None, None)], TABLES["market"])
    category = spark.createDataFrame([(1, "food")], CATEGORY_TABLES["category"])
    kinds = spark.createDataFrame([(5, 1), (6, None), (7, 99)], CATEGORY_TABLES["product_category"])
    lines = spark.createDataFrame([(n, p, None, 3) for n in [*range(1, 9), 20, 21, 22] for p in (5, 6, 7, None)], TABLES["order_details"])
    results = []
    for receipts in (known, known + later):
        orders = spark.createDataFrame(receipts, TABLES["customer_order"])
        found = forecasts.weekly_demand_forecast(market, category, kinds, orders, lines, START)
        results.append(sorted((r.market_id, r.category_id, r.week_no, round(r.units, 9)) for r in found.collect()))
    assert results[0] == results[1]
    assert all(units == 0 for m, _, _, units in results[0] if m == 2) and all(units == 3 for m, _, _, units in results[0] if m == 1)
