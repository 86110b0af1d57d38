"""Key audits: find the rows that break a declared key.

Keys are declared, not enforced, by Parquet tables, so these jobs return the
violations instead. Counting a foreign key's orphans first reduces the child
to one row per distinct reference (map-side partial aggregation), so a hot
reference such as the carrier bag on a tenth of all lines costs one row per
task before the join, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.changes import check_foreign_key
from tillroll.schema import ForeignKey


def _any_null(columns: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def primary_key_violations(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups (null equal to null) with more than one row or a null key column, with ``n`` rows."""
    return (table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) | _any_null(keys)))


def unique_violations(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Values of a unique key held by two or more rows; rows with a null key column never conflict."""
    return (table.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    parents = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti").select(*child.columns)


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Per distinct value (null included): ``n``, the number of non-null occurrences, so the null group reports 0."""
    return table.groupBy(column).agg(F.count(column).alias("n"))


def primary_key_violation_count(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``violations``, the rows whose key is null or occurs more than once."""
    groups = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when((F.col("n") > 1) | _any_null(keys), F.col("n"))),
                                 F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_violation_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: ``violations``, the child rows whose non-null reference matches no parent row."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_column).alias(column))
    return (refs.join(parents, column, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))


def integrity_report(tables: Mapping[str, DataFrame], primary_keys: Mapping[str, Sequence[str]],
                     foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """One row per declared key: ``constraint_name``, ``kind`` and ``violations``.

    The declaration rules are checked first (the parent exists, is declared
    before the child and its column has the child's type). All counts run as
    one Spark job.
    """
    order = list(tables)
    for fk in foreign_keys:
        check_foreign_key(tables, fk, order)
    parts = []
    for name, keys in primary_keys.items():
        label = f"{name}.{','.join(keys)}"
        parts.append(primary_key_violation_count(tables[name], keys)
                     .select(F.lit(label).alias("constraint_name"), F.lit("primary").alias("kind"), "violations"))
    for fk in foreign_keys:
        parts.append(foreign_key_violation_count(tables[fk.child], fk.column, tables[fk.parent], fk.parent_column)
                     .select(F.lit(fk.name).alias("constraint_name"), F.lit("foreign").alias("kind"), "violations"))
    return reduce(DataFrame.unionAll, parts)
