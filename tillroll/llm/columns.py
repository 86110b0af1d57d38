"""Keep a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame

USED = ("doc_id", "text", "lang", "source")


def aside(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but those that operators read under a name that no operator adds."""
    return docs.toDF(*(name if name in USED else f"_own_{n}" for n, name in enumerate(docs.columns)))


def restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the ``result`` of an operator on ``aside(docs)``."""
    return result.select(aside(docs).columns).toDF(*docs.columns)
