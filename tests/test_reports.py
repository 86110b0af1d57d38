"""The three reports on the hand-made edge cases, with ordered assertions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import edge_tables
from tillroll.plans import reports


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_min_multiple_takes_minimum_over_untitled_products_and_sorts_by_bytes(t):
    result = reports.products_above_min_multiple(t["product"], t["product_title"])
    assert result.columns == ["id", "product", "price"]
    assert rows(result) == [(4, "Water", 10.0), (5, "Water", 10.0), (3, "carp", 10.0), (7, "Bread", 25.0)]


def test_min_multiple_keeps_factor_exact(t):
    result = reports.products_above_min_multiple(t["product"], t["product_title"], factor="1.998")
    assert [r[0] for r in rows(result)] == [2, 4, 5, 3, 7]


@pytest.mark.parametrize("staged", [True, False])
def test_avg_spend_uses_unfiltered_card_holder_baseline(t, staged):
    result = reports.customers_above_avg_spend(t["person"], t["customer_account"], t["customer_order"],
                                               t["order_details"], staged=staged)
    assert result.columns == ["surname", "name", "total_expenses"]
    assert rows(result) == [("Lee", "Sam", 100.0), ("Lee", "Sam", 120.0)]


@pytest.mark.parametrize("staged", [True, False])
def test_avg_lines_keeps_whole_last_day(t, staged):
    result = reports.orders_above_avg_lines(t["customer_order"], t["order_details"], staged=staged)
    assert result.columns == ["order_id", "items_count"]
    assert rows(result) == [(1, 3), (2, 3)]


def test_avg_lines_honours_end_parameter(t):
    result = reports.orders_above_avg_lines(t["customer_order"], t["order_details"],
                                            end_exclusive=dt.datetime(2021, 12, 31))
    assert rows(result) == [(1, 3)]


def test_avg_lines_baseline_is_all_time(t):
    result = reports.orders_above_avg_lines(t["customer_order"], t["order_details"], dt.datetime(2022, 1, 1),
                                            dt.datetime(2023, 1, 1))
    assert rows(result) == [(4, 3)]


def test_all_years_variant(t):
    result = reports.orders_above_avg_lines_all_years(t["customer_order"], t["order_details"])
    assert sorted(rows(result)) == [(1, 2021, 3), (2, 2021, 3), (4, 2022, 3)]


def test_empty_tables_give_no_rows_with_full_schema(spark, t):
    empty = {k: v.limit(0) for k, v in t.items()}
    r1 = reports.products_above_min_multiple(empty["product"], empty["product_title"])
    r2 = reports.customers_above_avg_spend(empty["person"], empty["customer_account"], empty["customer_order"],
                                           empty["order_details"])
    r3 = reports.orders_above_avg_lines(empty["customer_order"], empty["order_details"])
    assert r1.collect() == [] and r2.collect() == [] and r3.collect() == []
    assert r1.schema.simpleString() == "struct<id:bigint,product:string,price:double>"
    assert r2.schema.simpleString() == "struct<surname:string,name:string,total_expenses:double>"
    assert r3.schema.simpleString() == "struct<order_id:bigint,items_count:bigint>"


def test_title_min_multiple(t):
    result = reports.products_above_title_min_multiple(t["product"])
    # title 3 has 9.99 and 25.00 (the null price is ignored); every other title has a single price level
    assert sorted(rows(result)) == [(7, 3, 25.0)]


def test_period_bounds_ignore_the_session_time_zone(spark, t):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            result = reports.orders_above_avg_lines(t["customer_order"], t["order_details"], staged=False)
            assert rows(result) == [(1, 3), (2, 3)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
