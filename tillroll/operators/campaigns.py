"""Whom to address and what to offer them: customer value scores and personal product offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reconcile import with_position
from tillroll.operators.sales import receipt_spend, tasks_for
from tillroll.schema import MONEY_SUM
from tillroll.session import stage


def quantile_score(table: DataFrame, value: str, rows: int, scores: int = 5) -> Column:
    """A score from 1 to ``scores`` by the share of the table's ``rows`` rows with a lower ``value``.

    If b rows are lower, it is 1 plus the whole part of ``scores`` * b / ``rows``. A
    value reaches a score exactly if it lies above one certain row of the sorted
    table, so only those few rows are looked up, by number in a distributed
    sort, and no task ranks the whole table. A null value scores 1.
    """
    placed = with_position(table.where(F.col(value).isNotNull()).select(value).orderBy(value))
    steps = [(s * rows + scores - 1) // scores - 1 for s in range(1, scores)]
    marks = placed.agg(F.array(*[F.min(F.when(F.col("position") == at, F.col(value))) for at in steps])).scalar()
    above = [F.when(F.col(value) > marks[i], 1).otherwise(0) for i in range(len(steps))]
    return sum(above, F.lit(1)).cast("int")


def customer_value_scores(customer_order: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per identified customer: last purchase, receipts and exact spend, each also as a score from 1 to 5.

    Receipts without lines count as receipts that cost nothing.
    """
    receipts = customer_order.where(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("customer_order_id"), "customer_id", "operation_time")
    values = stage(receipts.join(receipt_spend(order_details), "customer_order_id", "left").groupBy("customer_id")
                   .agg(F.max("operation_time").alias("last_purchase"), F.count(F.lit(1)).alias("receipts"),
                        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend")), "customer-values")
    customers = values.count()
    return values.select("*", quantile_score(values, "last_purchase", customers).alias("recency_score"),
                         quantile_score(values, "receipts", customers).alias("frequency_score"),
                         quantile_score(values, "spend", customers).alias("spend_score"))


def personal_offers(companions: DataFrame, product: DataFrame, customer_account: DataFrame, customer_order: DataFrame,
                    order_details: DataFrame, k: int = 5) -> DataFrame:
    """Per card holder, the ``k`` catalogue products that go best with what they buy and that they never bought.

    ``companions`` lists for each ``product_id`` some ``companion_id`` with their ``lift``; a
    product's score is the sum of lift over the card holder's products. Own products
    go through the same aggregation as the suggested ones, marked as owned,
    which saves a second join of the two. A card holder's rows all meet in one task,
    where they are summed up and ranked.
    """
    holders = customer_account.where(F.col("card_number").isNotNull()).select(F.col("person_id").alias("customer_id"))
    receipts = (customer_order.join(holders, "customer_id", "left_semi")
                .select(F.col("id").alias("customer_order_id"), F.col("customer_id").alias("person_id")))
    lines = order_details.where(F.col("product_id").isNotNull()).repartition(tasks_for(order_details.count()), "customer_order_id")
    bought = stage(lines.join(receipts.hint("merge"), "customer_order_id")
                   .select("person_id", "product_id").distinct(), "bought-products")
    offered = companions.join(product.select(F.col("id").alias("companion_id")), "companion_id", "left_semi")
    suggested = (bought.join(offered.select("product_id", "companion_id", "lift"), "product_id")
                 .select("person_id", F.col("companion_id").alias("product_id"), "lift", F.lit(False).alias("owned")))
    owned = bought.select("person_id", "product_id", F.lit(0.0).alias("lift"), F.lit(True).alias("owned"))
    tasks = tasks_for(6 * bought.count())  # a product has some five companions, and counts itself as owned
    scored = (suggested.unionByName(owned).repartition(tasks, "person_id").groupBy("person_id", "product_id")
              .agg(F.round(F.sum("lift"), 6).alias("score"), F.bool_or("owned").alias("owned")).where("NOT owned"))
    best = Window.partitionBy("person_id").orderBy(F.desc("score"), "product_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("person_id", "rank", "product_id", "score"))
