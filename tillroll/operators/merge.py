"""Merge a change feed into a table: upserts and deletes, latest change wins.

The effective change of each key is the largest ``(changed_at, change_id)``,
found with a ``max`` over a struct. That is an ordinary aggregate: it combines
map-side, so a product with a great many changes costs one row per task, and
it does not depend on arrival order. Changes delivered twice are identical
rows and do not change the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_COLUMNS = ["product_id", "op", "product_title_id", "price"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per ``product_id``: the effective change's ``op`` (lower case), ``product_title_id`` and ``price``."""
    latest = F.max(F.struct(F.col("changed_at"), F.col("change_id"), F.lower("op").alias("op"),
                            F.col("product_title_id"), F.col("price"))).alias("latest")
    return changes.groupBy("product_id").agg(latest).select("product_id", "latest.op",
                                                            "latest.product_title_id", "latest.price")


def apply_latest(table: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply effective changes to the product table.

    Products without a change are kept unchanged; a delete removes the
    product; an insert or update (of an existing product or not) sets its
    title id and price, nulls included.
    """
    untouched = table.join(latest.select(F.col("product_id").alias("id")), "id", "left_anti").select(*table.columns)
    upserts = latest.where(F.col("op") != "delete").select(
        F.col("product_id").alias("id"), "product_title_id", "price")
    return untouched.select("id", "product_title_id", "price").unionByName(upserts)


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``apply_latest(table, latest_changes(changes))``."""
    return apply_latest(table, latest_changes(changes))
