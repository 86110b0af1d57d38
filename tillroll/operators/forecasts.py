"""Demand forecasts from the units sold in past weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import wall_clock
from tillroll.session import stage

HALF_LIVES = (1, 2, 4, 8, 16, 32)
"""Weeks after which a past week counts half as much: the choices of ``weekly_demand_forecast``."""


def weekly_units(customer_order: DataFrame, order_details: DataFrame, product_category: DataFrame, category: DataFrame,
                 start: object, weeks: int) -> DataFrame:
    """Units sold per market, category and ``age``, the number of whole weeks between the sale and ``start``.

    Only receipts sold and loaded before ``start`` count, and only the last ``weeks`` weeks.
    """
    begin = wall_clock(start, "timestamp_ntz")
    days_ago = F.timestamp_diff("DAY", F.col("operation_time"), begin - F.expr("INTERVAL 1 MICROSECOND"))
    receipts = (customer_order.where((F.col("operation_time") < begin) & (F.col("loaded_at") < begin))
                .select(F.col("id").alias("customer_order_id"), "market_id", F.floor(days_ago / 7).alias("age"))
                .where(F.col("age") < weeks))
    known = product_category.join(category.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    return (order_details.join(receipts, "customer_order_id").join(known, "product_id")
            .groupBy("market_id", "category_id", "age").agg(F.sum("product_amount").alias("units")))


def _smoothed(half_life: int, newest: int, oldest: int) -> Column:
    """Mean of the weekly units from age ``newest`` to ``oldest``, where a week counts half as much every ``half_life`` weeks."""
    total = sum(0.5 ** ((age - newest) / half_life) for age in range(newest, oldest + 1))
    weight = F.pow(F.lit(0.5), (F.col("age") - newest) / half_life)
    return F.coalesce(F.sum(F.when(F.col("age") >= newest, F.col("units") * weight)), F.lit(0.0)) / total


def weekly_demand_forecast(market: DataFrame, category: DataFrame, product_category: DataFrame, customer_order: DataFrame,
                           order_details: DataFrame, start: object, horizon: int = 4, history_weeks: int = 104) -> DataFrame:
    """Expected units per market, category and each of the ``horizon`` weeks from ``start``; 0 where nothing was ever sold.

    The forecast is the exponentially smoothed mean of past weeks. How fast old
    weeks fade is taken from the data: of ``HALF_LIVES``, the one that would have
    predicted the last ``horizon`` weeks best. So a small shop chain with few sales
    a week averages over long, and a large one follows its changes.
    """
    sold = stage(weekly_units(customer_order, order_details, product_category, category, start, history_weeks), "weekly-units")
    oldest = max(sold.agg(F.max("age")).first()[0] or 0, horizon)
    recent = F.coalesce(F.sum(F.when(F.col("age") < horizon, F.col("units"))), F.lit(0))
    trials = sold.groupBy("market_id", "category_id").agg(
        recent.alias("recent"), *[_smoothed(h, horizon, oldest).alias(f"after_{h}") for h in HALF_LIVES])
    # the squared error over the weeks of one cell, less the part that is the same for every half-life
    errors = trials.agg(*[F.sum(horizon * F.col(f"after_{h}") ** 2 - 2 * F.col(f"after_{h}") * F.col("recent")) for h in HALF_LIVES]).first()
    best = min(zip(errors, HALF_LIVES), key=lambda trial: trial[0] or 0.0)[1]
    expected = sold.groupBy("market_id", "category_id").agg(_smoothed(best, 0, oldest).alias("units"))
    categories = category.agg(F.collect_set("id")).scalar()
    weeks = F.sequence(F.lit(1), F.lit(horizon))
    cells = (market.select(F.col("id").alias("market_id")).distinct()
             .select("market_id", F.explode(categories).alias("category_id")))
    first_day = wall_clock(start, "timestamp_ntz").cast("date")
    return (cells.join(expected, ["market_id", "category_id"], "left")
            .select("market_id", "category_id", F.coalesce("units", F.lit(0.0)).alias("units"), F.explode(weeks).alias("week_no"))
            .select("market_id", "category_id", "week_no", F.date_add(first_day, (F.col("week_no") - 1) * 7).alias("week_start"), "units"))
