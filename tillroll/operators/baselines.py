"""Keep the rows or groups that beat a statistic of their whole population.

The statistic is computed by its own aggregation over the whole population
(partial aggregates per task, one row at the end) and reaches the filter as a
single value, so the population never has to sit in one partition, as a
global window would make it. A minimum is a scalar nested query inside the plan;
a mean needs two numbers (count and exact sum), which are fetched as one row
so that the population is aggregated once rather than once per number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import wall_clock
from tillroll.functions.money import above_mean, as_decimal_literal, population_mean


def at_least_multiple_of_min(df: DataFrame, value: str, factor: float | int | str | Decimal = 2,
                             population: DataFrame | None = None) -> DataFrame:
    """Rows whose ``value`` is at least ``factor`` times the population minimum.

    The minimum is taken over ``population`` (by default ``df`` itself) before
    any other filter or join, and nulls are ignored. The comparison is exact
    for decimal values and inclusive.
    """
    population = df if population is None else population
    lowest = population.select(F.min(value)).scalar()
    return df.where(F.col(value) >= as_decimal_literal(factor) * lowest)


def at_least_multiple_of_group_min(df: DataFrame, group: str, value: str,
                                   factor: float | int | str | Decimal = 2) -> DataFrame:
    """Rows whose ``value`` is at least ``factor`` times the minimum of their group.

    The group minimums are aggregated first (with map-side partial
    aggregation, so a hot group costs one row per task) and joined back on the
    group key; rows with a null group or value never qualify.
    """
    lows = (df.where(F.col(group).isNotNull())
            .groupBy(group).agg(F.min(value).alias("_group_min")))
    return (df.join(lows, group)
            .where(F.col(value) >= as_decimal_literal(factor) * F.col("_group_min"))
            .drop("_group_min"))


def above_population_mean(df: DataFrame, measure: str, population: DataFrame | None = None,
                          strict: bool = True) -> DataFrame:
    """Rows whose ``measure`` beats the exact mean of ``measure`` over ``population``.

    Runs the aggregation of the mean right away; the returned DataFrame is
    lazy. When ``df`` is derived from an expensive ``population``, stage the
    population first so that both read stored data.
    """
    population = df if population is None else population
    n, total = population_mean(population, measure)
    return df.where(above_mean(F.col(measure), n, total, strict))


def between_half_open(column: str, start: object, end_exclusive: object, dtype: str) -> Column:
    """``start <= column < end_exclusive`` with both bounds cast to ``dtype``.

    Comparing the bare column with literals keeps the predicate pushable to
    the Parquet scan.
    """
    return (F.col(column) >= wall_clock(start, dtype)) & (F.col(column) < wall_clock(end_exclusive, dtype))
