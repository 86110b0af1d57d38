"""SQL ``LIKE`` patterns matched without an escape character, ignoring case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ilike_no_escape(column: str, pattern: str) -> Column:
    """``column ILIKE pattern`` where ``%`` is any run, ``_`` one character and backslash is literal.

    Spark treats a backslash in a pattern as an escape, so each one is doubled
    to stand for itself. The whole value is matched, spaces included.
    """
    return F.col(column).ilike(pattern.replace("\\", "\\\\"))
