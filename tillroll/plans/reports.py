"""The three population-baseline reports and their variants.

* ``products_above_min_multiple``: products costing at least a factor times
  the cheapest product (the minimum covers every product, titled or not).
* ``customers_above_avg_spend``: card holders born in a period who spent more
  than the average card holder (the average ignores the birth filter).
* ``orders_above_avg_lines``: receipts of a period with more items than the
  average receipt of all time.

Each takes DataFrames and returns a lazy, ordered DataFrame. Baselines are
computed over their whole population before the report's own filter, which is
applied afterwards; all comparisons of money and means are exact.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import wall_clock
from tillroll.functions.money import exact_product
from tillroll.operators.baselines import (
    above_population_mean,
    at_least_multiple_of_group_min,
    at_least_multiple_of_min,
    between_half_open,
)
from tillroll.operators.sales import customer_spend, receipt_items, receipt_spend
from tillroll.schema import MONEY_SUM
from tillroll.session import stage

Factor = float | int | str | Decimal


def products_above_min_multiple(product: DataFrame, product_title: DataFrame, factor: Factor = 2) -> DataFrame:
    """Products priced at least ``factor`` times the cheapest product, with titles.

    Columns ``id``, ``product`` (the title as stored), ``price`` (double),
    ordered by price, title in binary order, then id. Products without a
    price or without a matching title give no row, but untitled products still
    count for the minimum.
    """
    keep = at_least_multiple_of_min(product, "price", factor).alias("p")
    titles = product_title.alias("t")
    return (keep.join(titles, F.col("p.product_title_id") == F.col("t.id"))
            .select(F.col("p.id").alias("id"), F.col("t.title").alias("product"), F.col("p.price").alias("price"))
            .orderBy("price", "product", "id")
            .select("id", "product", F.col("price").cast("double").alias("price")))


def products_above_title_min_multiple(product: DataFrame, factor: Factor = 2) -> DataFrame:
    """Products priced at least ``factor`` times the cheapest product of the same title."""
    return (at_least_multiple_of_group_min(product.where(F.col("price").isNotNull()), "product_title_id",
                                           "price", factor)
            .select("id", "product_title_id", F.col("price").cast("double").alias("price")))


def customers_above_avg_spend(person: DataFrame, customer_account: DataFrame, customer_order: DataFrame,
                              order_details: DataFrame, born_from: object = "2000-01-01",
                              born_to: object = "2010-12-31", keep_person_id: bool = False,
                              staged: bool = True) -> DataFrame:
    """Card holders born in ``[born_from, born_to]`` who spent more than the average card holder.

    A card holder is an account with a card number. The baseline is the mean
    spend of card holders having at least one line, with no birth filter.
    Columns ``surname``, ``name``, ``total_expenses`` (double), ordered by
    spend, surname, then person id; ``keep_person_id`` adds ``person_id``.
    With ``staged`` the per-card-holder totals are written once and both the
    baseline and the candidates read them, instead of aggregating every line
    twice.
    """
    holders = customer_account.where(F.col("card_number").isNotNull()).select(
        F.col("person_id").alias("customer_id"))
    spend = customer_spend(customer_order, order_details).join(holders, "customer_id", "left_semi")
    spend = stage(spend, "card-holder-spend") if staged else spend
    born = person.where(F.col("birth_date").between(wall_clock(born_from, "date"), wall_clock(born_to, "date")))
    return (above_population_mean(spend, "spend")
            .join(born, F.col("customer_id") == F.col("id"))
            .orderBy("spend", "surname", "id")
            .select("surname", "name", F.col("spend").cast("double").alias("total_expenses"),
                    *([F.col("id").alias("person_id")] if keep_person_id else [])))


def orders_above_avg_lines(customer_order: DataFrame, order_details: DataFrame,
                           start: object = dt.datetime(2021, 1, 1),
                           end_exclusive: object = dt.datetime(2022, 1, 1), staged: bool = True) -> DataFrame:
    """Receipts sold in ``[start, end_exclusive)`` with more items than the all-time mean.

    Columns ``order_id``, ``items_count``, ordered by items then id. With
    ``staged`` the per-receipt item counts are written once and read by both
    the baseline and the period filter.
    """
    items = receipt_items(customer_order, order_details)
    items = stage(items, "receipt-items") if staged else items
    period = items.where(between_half_open("operation_time", start, end_exclusive, "timestamp_ntz"))
    return (above_population_mean(period, "items_count", population=items)
            .select("order_id", "items_count")
            .orderBy("items_count", "order_id"))


def orders_above_avg_lines_all_years(customer_order: DataFrame, order_details: DataFrame,
                                     staged: bool = True) -> DataFrame:
    """Receipts of every year with more items than the all-time mean, with their year."""
    items = receipt_items(customer_order, order_details)
    items = stage(items, "receipt-items") if staged else items
    return (above_population_mean(items, "items_count")
            .select("order_id", F.year("operation_time").alias("year"), "items_count"))


def markets_above_avg_revenue(customer_order: DataFrame, order_details: DataFrame,
                              start: object = dt.datetime(2021, 1, 1),
                              end_exclusive: object = dt.datetime(2022, 1, 1)) -> DataFrame:
    """Markets whose exact revenue in ``[start, end_exclusive)`` beats the mean market revenue of the period.

    The population is every market with at least one receipt line sold in the
    period. Columns ``market_id``, ``revenue`` (decimal), ordered by revenue
    then market.
    """
    spend = receipt_spend(order_details).withColumnRenamed("customer_order_id", "id")
    period = customer_order.where(between_half_open("operation_time", start, end_exclusive, "timestamp_ntz"))
    revenue = (period.select("id", "market_id").join(spend, "id")
               .groupBy("market_id").agg(F.sum("spend").cast(MONEY_SUM).alias("revenue")))
    return above_population_mean(stage(revenue, "market-revenue"), "revenue").orderBy("revenue", "market_id")


def products_above_avg_units(order_details: DataFrame, product: DataFrame) -> DataFrame:
    """Catalogue products sold in more units than the average catalogue product (unsold ones count as 0).

    Columns ``product_id``, ``units``, ordered by units then product id.
    """
    units = (order_details.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.sum("product_amount").cast("bigint").alias("units")))
    catalogue = (product.select(F.col("id").alias("product_id")).join(units, "product_id", "left")
                 .select("product_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
    return above_population_mean(catalogue, "units").orderBy("units", "product_id")


def customers_above_avg_basket(customer_account: DataFrame, customer_order: DataFrame, order_details: DataFrame,
                               staged: bool = True) -> DataFrame:
    """Card holders whose mean receipt total beats the mean receipt total of all card holders.

    Only receipts with lines count. A card holder's mean is ``spend /
    receipts``; the baseline is the chain's card-holder spend over its
    card-holder receipts. Both are ratios, compared exactly by cross
    multiplication. Columns ``customer_id``, ``receipts``, ``avg_basket``
    (double), ordered by average basket then customer.
    """
    holders = customer_account.where(F.col("card_number").isNotNull()).select(
        F.col("person_id").alias("customer_id"))
    spend = customer_spend(customer_order, order_details).join(holders, "customer_id", "left_semi")
    spend = stage(spend, "card-holder-spend") if staged else spend
    totals = spend.agg(F.sum("receipts").alias("receipts"), F.sum("spend").alias("spend")).first()
    if not totals["receipts"]:
        return spend.where(F.lit(False)).select("customer_id", "receipts", F.lit(None).cast("double").alias("avg_basket"))
    beats = F.col("spend") * F.lit(totals["receipts"]) > F.col("receipts") * F.lit(totals["spend"])
    return (spend.where(beats)
            .select("customer_id", "receipts",
                    (F.col("spend").cast("double") / F.col("receipts")).alias("avg_basket"))
            .orderBy("avg_basket", "customer_id"))


def markets_below_avg_card_share(customer_account: DataFrame, customer_order: DataFrame) -> DataFrame:
    """Markets whose share of receipts made by card holders is below the chain-wide share.

    A receipt counts as a card receipt when its customer has an account with
    a card number. Columns ``market_id``, ``receipts``, ``card_receipts`` and
    ``card_share`` (double), ordered by share then market; shares are
    compared exactly by cross multiplication.
    """
    holders = customer_account.where(F.col("card_number").isNotNull()).select(
        F.col("person_id").alias("customer_id"), F.lit(1).alias("_card"))
    per_market = (customer_order.select("market_id", "customer_id").join(holders, "customer_id", "left")
                  .groupBy("market_id")
                  .agg(F.count(F.lit(1)).alias("receipts"), F.count("_card").alias("card_receipts")))
    chain = per_market.agg(F.sum("receipts").alias("receipts"), F.sum("card_receipts").alias("card")).first()
    if not chain["receipts"]:
        return per_market.withColumn("card_share", F.lit(None).cast("double")).where(F.lit(False))
    below = (exact_product(F.col("card_receipts"), F.lit(chain["receipts"]))
             < exact_product(F.col("receipts"), F.lit(chain["card"])))
    return (per_market.where(below)
            .withColumn("card_share", F.col("card_receipts") / F.col("receipts"))
            .orderBy("card_share", "market_id"))


def late_receipt_share_by_market(customer_order: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Markets whose share of receipts loaded more than ``max_delay_hours`` after the sale beats the chain's share.

    Columns ``market_id``, ``receipts``, ``late`` and ``late_share``
    (double), ordered by share then market; shares are compared exactly by
    cross multiplication.
    """
    delay_us = F.expr("timestampdiff(MICROSECOND, operation_time, loaded_at)")
    per_market = (customer_order.groupBy("market_id")
                  .agg(F.count(F.lit(1)).alias("receipts"),
                       F.count_if(delay_us > F.lit(max_delay_hours * 3_600_000_000)).alias("late")))
    chain = per_market.agg(F.sum("receipts").alias("receipts"), F.sum("late").alias("late")).first()
    if not chain["receipts"]:
        return per_market.withColumn("late_share", F.lit(None).cast("double")).where(F.lit(False))
    above = (exact_product(F.col("late"), F.lit(chain["receipts"]))
             > exact_product(F.col("receipts"), F.lit(chain["late"])))
    return (per_market.where(above)
            .withColumn("late_share", F.col("late") / F.col("receipts"))
            .orderBy("late_share", "market_id"))


def products_above_category_avg_price(product: DataFrame, product_category: DataFrame, category: DataFrame) -> DataFrame:
    """Products priced above the mean price of their category, compared exactly.

    Products without a known category, and null prices, count in no mean.
    Columns ``id``, ``category_id``, ``category``, ``price`` and
    ``category_avg_price`` (doubles).
    """
    known = product_category.join(category.select(F.col("id").alias("category_id"), F.col("name").alias("category")), "category_id")
    priced = (product.where(F.col("price").isNotNull()).select("id", "price")
              .join(known, F.col("id") == F.col("product_id")).drop("product_id"))
    means = priced.groupBy("category_id").agg(F.count("price").alias("n"), F.sum("price").alias("total"))
    above = priced.join(means, "category_id").where(F.col("price") * F.col("n") > F.col("total"))
    return above.select("id", "category_id", "category", F.col("price").cast("double").alias("price"),
                        (F.col("total").cast("double") / F.col("n")).alias("category_avg_price"))


REPORTS = {
    "products_above_min_multiple": (("product", "product_title"), products_above_min_multiple),
    "customers_above_avg_spend": (("person", "customer_account", "customer_order", "order_details"),
                                  customers_above_avg_spend),
    "orders_above_avg_lines": (("customer_order", "order_details"), orders_above_avg_lines),
}
"""The three reports with the tables each one reads, in argument order."""
