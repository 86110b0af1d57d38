"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest

from tests.helpers import duckdb_rows
from tillroll.plans import jobs


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "sf0.01" else odd_dir
    _, exact = duckdb_rows(tables_dir, "SELECT market_id, COUNT(DISTINCT customer_id) FROM customer_order GROUP BY 1")
    got = {r.market_id: r.approx_customers for r in jobs.approx_distinct_customers_by_market(spark, tables_dir).collect()}
    assert set(got) == {m for m, _ in exact}
    for market, n in exact:
        assert abs(got[market] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_receipt_total_quantiles_have_the_right_rank(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "sf0.01" else odd_dir
    _, totals = duckdb_rows(tables_dir, """
        SELECT o.market_id, SUM(d.price_with_discount * d.product_amount) AS total
        FROM order_details d JOIN customer_order o ON o.id = d.customer_order_id
        GROUP BY o.market_id, o.id""")
    by_market: dict[int, list[float]] = {}
    for market, total in totals:
        by_market.setdefault(market, []).append(float(total))
    got = {r.market_id: r for r in jobs.approx_receipt_total_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(by_market)
    for market, values in by_market.items():
        n = len(values)
        for q, v in ((0.5, got[market].p50), (0.9, got[market].p90), (0.99, got[market].p99)):
            at_most = sum(1 for x in values if x <= v + 1e-9)
            below = sum(1 for x in values if x < v - 1e-9)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n
