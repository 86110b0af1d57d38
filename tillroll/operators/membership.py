"""Filters by membership in another table, with SQL's null rules.

``IN`` and ``EXISTS`` become semi joins, ``NOT EXISTS`` an anti join. ``NOT
IN`` is different: one null in the nested query makes every test unknown, an empty
nested query makes every test true, and a null key is never ``NOT IN`` a non-empty
set. Spark plans ``NOT IN`` as a null-aware anti join that must broadcast the
nested query, and falls back to a nested loop when it cannot, so here it is an
ordinary (shuffled or broadcast, as the optimizer decides) anti join, chosen
after one small aggregation has checked the nested query for emptiness and nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(right: DataFrame, right_key: str, left_key: str) -> DataFrame:
    return right.select(F.col(right_key).alias(left_key))


def in_set(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is in ``right[right_key]``; null keys never qualify."""
    return left.join(_keys(right, right_key, key), key, "left_semi").select(*left.columns)


def exists_match(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` with at least one matching row in ``right``, each kept once."""
    return left.join(_keys(right, right_key, key), key, "left_semi").select(*left.columns)


def not_exists_match(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` with no matching row in ``right``; a null key matches nothing, so it stays."""
    return left.join(_keys(right, right_key, key), key, "left_anti").select(*left.columns)


def not_in_set(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` ``right[right_key]`` in the SQL sense.

    One small aggregation first tells whether the nested query is empty or holds
    a null; the plan is then the matching case: every row, no row, or an anti
    join on the non-null keys.
    """
    guard = right.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(right_key).isNull()).alias("nulls")).first()
    if guard["rows"] == 0:
        return left
    if guard["nulls"] > 0:
        return left.where(F.lit(False))
    return (left.where(F.col(key).isNotNull())
            .join(_keys(right, right_key, key), key, "left_anti").select(*left.columns))


def delete_in_set(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """``DELETE ... WHERE key IN (nested query)``: rows whose test is unknown (null key) stay."""
    return left.join(_keys(right, right_key, key), key, "left_anti").select(*left.columns)
