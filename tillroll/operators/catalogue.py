"""The catalogue over time: which title and price each product had when, sales above the price then in force, and what price changes did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import wall_clock
from tillroll.operators.sequences import with_next
from tillroll.session import stage


def price_history(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Per product and period ``[valid_from, valid_to)``: its title and price.

    The product row holds from the beginning (null ``valid_from``). Of several
    changes at one time the largest ``change_id`` counts. A delete ends a
    period and starts none.
    """
    effective = (changes.groupBy("product_id", F.col("changed_at").alias("valid_from"))
                 .agg(F.max(F.struct("change_id", F.lower("op").alias("op"), "product_title_id", "price")).alias("c"))
                 .select("product_id", "valid_from", "c.op", "c.product_title_id", "c.price"))
    listed = product.select(F.col("id").alias("product_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                            F.lit("insert").alias("op"), "product_title_id", "price")
    return (with_next(listed.unionByName(effective), "product_id", "valid_from", "valid_to")
            .where(F.col("op") != "delete")
            .select("product_id", "valid_from", "valid_to", "product_title_id", "price"))


def lines_above_list_price(history: DataFrame, customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Receipt lines charged above the list price in force at the sale, with that ``list_price``.

    Periods are listed once for each month of sales that they touch, so lines
    meet only the prices of their product and month, and a product on a large
    share of all lines is spread over its months.
    """
    sold = customer_order.agg(F.min("operation_time").alias("first_sale"), F.max("operation_time").alias("last_sale"))
    first_sale, last_sale = sold.first()
    starts = F.greatest(F.col("valid_from"), F.lit(first_sale).cast("timestamp_ntz"))
    ends = F.least(F.col("valid_to"), F.lit(last_sale).cast("timestamp_ntz"))
    months = F.sequence(F.trunc(starts.cast("date"), "month"), F.trunc(ends.cast("date"), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    prices = (history.where(F.col("price").isNotNull() & (starts <= ends))
              .select("product_id", "valid_from", "valid_to", F.col("price").alias("list_price"),
                      F.explode(months).alias("month")))
    receipts = customer_order.select(F.col("id").alias("customer_order_id"), "market_id", "operation_time",
                                     F.trunc(F.col("operation_time").cast("date"), "month").alias("month"))
    in_force = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("operation_time")))
                & (F.col("valid_to").isNull() | (F.col("operation_time") < F.col("valid_to"))))
    return (order_details.where(F.col("product_id").isNotNull()).join(receipts, "customer_order_id")
            .join(prices, ["product_id", "month"])
            .where(in_force & (F.col("price_with_discount") > F.col("list_price")))
            .select("market_id", *order_details.columns, "operation_time", "list_price"))


def price_changes(history: DataFrame) -> DataFrame:
    """Moments ``changed_at`` at which a product went from one known price to another, with both prices."""
    before = history.select("product_id", F.col("valid_to").alias("changed_at"), F.col("price").alias("old_price"))
    after = history.select("product_id", F.col("valid_from").alias("changed_at"), F.col("price").alias("new_price"))
    return (before.join(after, ["product_id", "changed_at"]).where("old_price <> new_price").distinct()
            .select("product_id", "changed_at", "old_price", "new_price"))


def price_change_effect(history: DataFrame, customer_order: DataFrame, order_details: DataFrame, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` days before and after every price change that has as many days of sales on both sides.

    Time is cut into periods of ``days`` days, and each change is listed in the two
    or three that it reaches. Lines meet only the changes of their product and
    period, so a product on a large share of all lines is spread over its periods.
    """
    span = F.make_dt_interval(days=F.lit(days))
    first_sale, last_sale = customer_order.agg(F.min("operation_time"), F.max("operation_time")).first()
    begin, end = F.col("changed_at") - span, F.col("changed_at") + span
    changes = stage(price_changes(history).where((begin >= wall_clock(first_sale, "timestamp_ntz"))
                                                 & (end <= wall_clock(last_sale, "timestamp_ntz"))), "price-changes")

    def period(time: Column) -> Column:
        return F.floor(F.unix_date(time.cast("date")) / days)

    near = changes.select("product_id", "changed_at", F.explode(F.sequence(period(begin), period(end))).alias("period"))
    receipts = customer_order.select(F.col("id").alias("customer_order_id"), "operation_time",
                                     period(F.col("operation_time")).alias("period"))
    earlier = F.col("operation_time") < F.col("changed_at")
    units = (order_details.join(receipts, "customer_order_id").join(near, ["product_id", "period"])
             .where((F.col("operation_time") >= begin) & (F.col("operation_time") < end))
             .groupBy("product_id", "changed_at")
             .agg(F.sum(F.when(earlier, F.col("product_amount"))).alias("before"),
                  F.sum(F.when(~earlier, F.col("product_amount"))).alias("after")))
    return (changes.join(units, ["product_id", "changed_at"], "left")
            .select(*changes.columns, F.coalesce("before", F.lit(0)).alias("units_before"),
                    F.coalesce("after", F.lit(0)).alias("units_after")))
