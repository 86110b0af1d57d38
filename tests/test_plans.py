"""Plan checks: the jobs stay in the JVM, never form all pairs, prune columns and push filters to the scan."""

from __future__ import annotations

import inspect

import pytest

from tillroll.operators import membership, sales
from tillroll.plans import jobs, reports
from tillroll.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

READ_ONLY_JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and "out_dir" not in inspect.signature(fn).parameters
                  and "target_dir" not in inspect.signature(fn).parameters
                  and "catalog_dir" not in inspect.signature(fn).parameters
                  and name not in ("load_tables", "orders_above_avg_lines_all_years")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_pairs(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(word in text for word in FORBIDDEN), text


def test_not_in_avoids_the_nested_loop_join(spark, small_dir):
    order = read_table(spark, small_dir, "customer_order")
    account = read_table(spark, small_dir, "customer_account")
    df = membership.not_in_set(order, "customer_id", account.where("card_number is null"), "person_id")
    assert "NestedLoop" not in plan_text(df)


def test_birth_filter_and_columns_reach_the_scan(spark, small_dir):
    t = {n: read_table(spark, small_dir, n) for n in ("person", "customer_account", "customer_order",
                                                      "order_details")}
    df = reports.customers_above_avg_spend(t["person"], t["customer_account"], t["customer_order"],
                                           t["order_details"], staged=False)
    text = plan_text(df)
    assert "GreaterThanOrEqual(birth_date,2000-01-01)" in text
    assert "ReadSchema: struct<customer_order_id:bigint,price_with_discount:decimal(18,4),product_amount:int>" in text


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    order, details = read_table(spark, small_dir, "customer_order"), read_table(spark, small_dir, "order_details")
    df = sales.top_products_per_market(order, details)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_lines_are_aggregated_before_meeting_receipts(spark, small_dir):
    order, details = read_table(spark, small_dir, "customer_order"), read_table(spark, small_dir, "order_details")
    text = plan_text(sales.market_monthly_sales(order, details))
    assert text.index("Join") < text.rindex("partial_sum")


def test_frequent_sets_are_read_from_storage(spark, small_dir):
    text = plan_text(jobs.frequent_product_sets(spark, small_dir))
    assert "Scan parquet" in text and "ExistingRDD" not in text


@pytest.mark.parametrize("name", ["products_bought_together", "category_sales_cube", "personal_offers"])
def test_tasks_grow_with_the_table(spark, small_dir, name):
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, small_dir))
    assert [sales.tasks_for(rows, 100) for rows in (0, 99, 1000)] == [1, 1, 11]


def test_titled_lines_are_not_sorted(spark, small_dir):
    text = plan_text(jobs.receipt_lines_with_titles(spark, small_dir))
    assert "ShuffledHashJoin" in text and "Sort" not in text
