"""Exact money arithmetic.

Money is ``decimal(18,4)``. Spend is added as decimals, so a distributed sum
does not depend on how rows were split between tasks, and comparisons with a
mean are made without dividing: ``v > sum / n`` is evaluated as
``v * n > sum``, which keeps every digit (Spark rounds a decimal average).
The count and the sum come from one small aggregation and enter the filter as
constants.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_spend(price: str = "price_with_discount", amount: str = "product_amount") -> Column:
    """Paid unit price times quantity, exact."""
    return F.col(price) * F.col(amount)


def population_mean(population: DataFrame, measure: str) -> tuple[int, object]:
    """``(n, total)``: how many non-null values ``measure`` has in ``population`` and their exact sum.

    One small aggregation job whose single row comes back to the driver. The
    statistic then enters later filters as a constant, so the population is
    aggregated once however often the statistic is used.
    """
    row = population.agg(F.count(measure).alias("n"), F.sum(measure).alias("total")).first()
    return row["n"], row["total"]


def exact_product(count: Column, factor: Column) -> Column:
    """Product of two counts, as a decimal: that of two long integers would overflow from a few billion rows on."""
    return count.cast("decimal(38,0)") * factor


def above_mean(value: Column, n: int, total: object, strict: bool = True) -> Column:
    """Whether ``value`` beats the mean ``total / n``, compared exactly as ``value * n`` against ``total``.

    With no values (``n == 0``) nothing beats the mean.
    """
    if not n:
        return F.lit(False)
    scaled = exact_product(value, F.lit(n)) if isinstance(total, int) else value * F.lit(n)
    return scaled > F.lit(total) if strict else scaled >= F.lit(total)


def as_decimal_literal(value: float | int | str | Decimal) -> Column:
    """A literal that keeps a factor such as 2 or 1.5 exact in decimal arithmetic."""
    dec = Decimal(str(value))
    return F.lit(dec)
