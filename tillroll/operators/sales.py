"""Sales summaries over receipts and receipt lines.

Lines are always aggregated to one row per receipt (or per receipt and
product) before they meet the receipts table, so joins move the small side of
the data and the line aggregate is already partitioned on the join key. Hot
keys (market 1, customer 1, the carrier bag) are handled by Spark's map-side
partial aggregation; top-k per market uses a window whose row limit Spark
applies before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_spend
from tillroll.schema import MONEY_SUM
from tillroll.session import stage


def receipt_spend(order_details: DataFrame) -> DataFrame:
    """Exact spend per receipt id, summed over every line (repeats count)."""
    return (order_details.groupBy("customer_order_id")
            .agg(F.sum(line_spend()).cast(MONEY_SUM).alias("spend")))


def customer_spend(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per identified customer: ``receipts`` with lines and exact ``spend``.

    Lines are summed per receipt before the join, so the join moves one row
    per receipt instead of one per line, and the receipt aggregate is already
    partitioned on the join key.
    """
    receipts = customer_order.where(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("customer_order_id"), "customer_id")
    return (receipt_spend(order_details).join(receipts, "customer_order_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("spend").cast(MONEY_SUM).alias("spend")))


def receipt_items(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per receipt present in ``customer_order`` with at least one line.

    Columns ``order_id``, ``operation_time`` and ``items_count``, the number
    of its lines with a product (a line without a product still makes the
    receipt count, with zero items). Lines of missing receipts are dropped.
    """
    items = (order_details.groupBy("customer_order_id")
             .agg(F.count("product_id").alias("items_count"))
             .withColumnRenamed("customer_order_id", "order_id"))
    receipts = customer_order.select(F.col("id").alias("order_id"), "operation_time")
    return items.join(receipts, "order_id")


def _receipt_ids(customer_order: DataFrame, *extra: str) -> DataFrame:
    return customer_order.select(F.col("id").alias("order_id"), *extra)


def receipt_totals(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per receipt with lines: ``lines``, ``items`` (lines with a product) and exact ``total``."""
    per = (order_details.groupBy(F.col("customer_order_id").alias("order_id"))
           .agg(F.count(F.lit(1)).alias("lines"), F.count("product_id").alias("items"),
                F.sum(line_spend()).cast(MONEY_SUM).alias("total")))
    return per.join(_receipt_ids(customer_order), "order_id", "left_semi")


def spend_by_customer(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per non-null customer id with lines: ``receipts`` with lines and exact ``total_expenses``."""
    return customer_spend(customer_order, order_details).select(
        "customer_id", "receipts", F.col("spend").alias("total_expenses"))


def product_sales_summary(product: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per product row: ``lines``, ``units`` and exact ``revenue``, zero when unsold."""
    sold = (order_details.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_amount").cast("bigint").alias("units"),
                 F.sum(line_spend()).cast(MONEY_SUM).alias("revenue")))
    return (product.select(F.col("id").alias("product_id")).join(sold, "product_id", "left")
            .select("product_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def unsold_products(product: DataFrame, order_details: DataFrame) -> DataFrame:
    """Product rows that appear on no receipt line.

    The sold ids are made distinct first, which collapses the carrier bag's
    millions of lines map-side before the anti join.
    """
    sold = order_details.select(F.col("product_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return product.join(sold, "id", "left_anti").select(*product.columns)


def idle_customers(customer_account: DataFrame, customer_order: DataFrame) -> DataFrame:
    """Card holders whose person id is the customer of no receipt."""
    buyers = (customer_order.select(F.col("customer_id").alias("person_id"))
              .where(F.col("person_id").isNotNull()).distinct())
    return (customer_account.where(F.col("card_number").isNotNull())
            .join(buyers, "person_id", "left_anti").select("person_id", "card_number"))


def market_monthly_sales(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per market and month of sale: ``receipts``, ``anonymous`` receipts and exact ``revenue``."""
    spend = (order_details.groupBy(F.col("customer_order_id").alias("order_id"))
             .agg(F.sum(line_spend()).alias("spend")))
    receipts = _receipt_ids(customer_order, "market_id", "customer_id",
                            F.trunc(F.col("operation_time").cast("date"), "month").alias("month"))
    return (receipts.join(spend, "order_id", "left")
            .groupBy("market_id", "month")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_if(F.col("customer_id").isNull()).alias("anonymous"),
                 F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def top_products_per_market(customer_order: DataFrame, order_details: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest exact revenue in each market, ties by smaller id.

    A product seldom repeats on a receipt, so lines meet their receipt as they
    are and are summed by market and product afterwards: they move once.
    """
    lines = order_details.where(F.col("product_id").isNotNull()).withColumnRenamed("customer_order_id", "order_id")
    revenue = (lines.join(_receipt_ids(customer_order, "market_id"), "order_id")
               .groupBy("market_id", "product_id").agg(F.sum(line_spend()).cast(MONEY_SUM).alias("revenue")))
    best = Window.partitionBy("market_id").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (revenue.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("market_id", F.col("rank").cast("int").alias("rank"), "product_id", "revenue"))


def basket_size_distribution(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """How many receipts (present, with lines) have each ``items_count``."""
    return (receipt_items(customer_order, order_details).groupBy("items_count")
            .agg(F.count(F.lit(1)).alias("receipts")))


def customer_order_span(customer_order: DataFrame) -> DataFrame:
    """Per identified customer: first and last purchase time and number of receipts."""
    return (customer_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min("operation_time").alias("first_purchase"), F.max("operation_time").alias("last_purchase"),
                 F.count(F.lit(1)).alias("receipts")))


def late_receipts_report(customer_order: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Per market and sale date: receipts loaded more than ``max_delay_hours`` after the sale.

    Delays are measured between the two local timestamps without a time
    zone, so no daylight-saving shift enters the arithmetic.
    """
    delay_us = F.expr("timestampdiff(MICROSECOND, operation_time, loaded_at)")
    late = customer_order.where(delay_us > F.lit(max_delay_hours * 3_600_000_000))
    return (late.groupBy("market_id", F.col("operation_time").cast("date").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("late"), (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def approx_distinct_customers_by_market(customer_order: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per market: HyperLogLog++ estimate of distinct identified customers (0 when all anonymous)."""
    return customer_order.groupBy("market_id").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("approx_customers"))


def approx_receipt_total_quantiles(customer_order: DataFrame, order_details: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per market: approximate 50th, 90th and 99th percentile of receipt totals.

    Uses Spark's mergeable quantile summaries, whose rank error is at most
    ``1 / accuracy`` of the market's receipts.
    """
    totals = (order_details.groupBy(F.col("customer_order_id").alias("order_id"))
              .agg(F.sum(line_spend()).alias("total"))
              .join(_receipt_ids(customer_order, "market_id"), "order_id"))
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("market_id").agg(q.alias("q")).select(
        "market_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def tasks_for(rows: int, rows_per_task: int = 250_000) -> int:
    """How many tasks share ``rows`` rows so that the memory of each stays the same, however large the table."""
    return rows // rows_per_task + 1


def _baskets(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """The different products of each known receipt: ``order_id`` and ``product_id``."""
    lines = order_details.where(F.col("product_id").isNotNull()).select(F.col("customer_order_id").alias("order_id"), "product_id")
    dealt = lines.repartition(tasks_for(order_details.count()), "order_id")
    return dealt.join(_receipt_ids(customer_order).hint("merge"), "order_id", "left_semi").distinct()


def category_sales_cube(customer_order: DataFrame, order_details: DataFrame, product_category: DataFrame,
                        category: DataFrame) -> DataFrame:
    """Receipts, units and revenue by market, category and year, with every subtotal and the grand total.

    Lines are first summed to one row per market, category and year; the
    subtotals are built from those few rows. A receipt counts once in each of
    its categories, and once where categories are taken together, for which
    one of its rows is marked.
    """
    known = product_category.join(category.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    receipts = _receipt_ids(customer_order, "market_id", F.year("operation_time").alias("year"))
    lines = order_details.withColumnRenamed("customer_order_id", "order_id").join(known, "product_id", "left")
    per_receipt = (lines.repartition(tasks_for(order_details.count()), "order_id").join(receipts.hint("merge"), "order_id")
                   .groupBy("order_id", "market_id", "year", "category_id")
                   .agg(F.sum("product_amount").alias("units"), F.sum(line_spend()).alias("revenue")))
    one_row = F.row_number().over(Window.partitionBy("order_id").orderBy("category_id")) == 1
    cells = (per_receipt.withColumn("counts", one_row).groupBy("market_id", "category_id", "year")
             .agg(F.count(F.lit(1)).alias("in_category"), F.count_if("counts").alias("overall"),
                  F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    return (cells.cube("market_id", "category_id", "year")
            .agg((F.grouping("market_id") == 1).alias("all_markets"),
                 (F.grouping("category_id") == 1).alias("all_categories"),
                 (F.grouping("year") == 1).alias("all_years"),
                 F.sum("in_category").alias("in_category"), F.sum("overall").alias("overall"),
                 F.sum("units").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .select("market_id", "category_id", "year", "all_markets", "all_categories", "all_years",
                    F.when(F.col("all_categories"), F.col("overall")).otherwise(F.col("in_category")).alias("receipts"),
                    "units", "revenue"))


def products_bought_together(customer_order: DataFrame, order_details: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the ``k`` others that share most receipts with it, with confidence and lift.

    Each pair of a receipt's products is formed once, smaller id first; the
    counts are then read from both sides. Most pairs are rare, so they are
    counted after the shuffle, by more tasks the more there are.
    """
    baskets = stage(_baskets(customer_order, order_details), "baskets")
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    tasks = tasks_for(baskets.count())
    dealt = baskets.repartition(tasks, "order_id")
    other = dealt.select("order_id", F.col("product_id").alias("companion_id")).hint("merge")
    pairs = (dealt.join(other, "order_id").where(F.col("product_id") < F.col("companion_id"))
             .select("product_id", "companion_id").repartition(tasks, "product_id", "companion_id")
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("baskets")))
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "companion_id", "baskets"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "baskets")))
        .alias("pair")).select("pair.*")
    best = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    companions = held.select(F.col("product_id").alias("companion_id"), F.col("held").alias("companion_held"))
    confidence = F.col("baskets") / F.col("held")
    return (top.join(held, "product_id").join(companions, "companion_id")
            .select("product_id", "rank", "companion_id", "baskets", confidence.alias("confidence"),
                    (confidence * F.lit(total) / F.col("companion_held")).alias("lift")))


def frequent_product_sets(customer_order: DataFrame, order_details: DataFrame, min_baskets: int = 20,
                          min_products: int = 3) -> DataFrame:
    """All sets of at least ``min_products`` products that ``min_baskets`` receipts or more hold completely.

    Returns ``products`` in ascending order and ``baskets``. Sets grow by one product at a
    time: two frequent sets on a receipt that differ in their last product only make
    a larger one. Every part of a frequent set is frequent, so none is missed, and
    nothing is formed from rare ones.
    """
    held = _baskets(customer_order, order_details)
    held = stage(held.select("order_id", F.array().cast("array<bigint>").alias("others"), F.col("product_id").alias("last")), "held-sets")
    found, size = [], 1
    while True:
        often = stage(held.groupBy("others", "last").agg(F.count(F.lit(1)).alias("baskets"))
                      .where(F.col("baskets") >= min_baskets), "frequent-sets")
        if size >= min_products:
            found.append(often)
        if often.isEmpty():
            break
        held = held.join(often.select("others", "last"), ["others", "last"], "left_semi")
        held = stage(held, "held-sets")
        held = held.repartition(tasks_for(held.count()), "order_id")
        longer = held.select("order_id", "others", F.col("last").alias("next")).hint("merge")
        held = (held.join(longer, ["order_id", "others"]).where(F.col("last") < F.col("next"))
                .select("order_id", F.array_append("others", F.col("last")).alias("others"), F.col("next").alias("last")))
        size += 1
    if not found:
        found = [often]  # empty, as no smaller set is frequent
    return reduce(DataFrame.unionAll, found).select(F.array_append("others", F.col("last")).alias("products"), "baskets")
