"""Date and timestamp parameters as literals that do not depend on time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: object, dtype: str) -> Column:
    """``value`` as a literal of ``dtype`` (``date`` or ``timestamp_ntz``), meaning the same wall-clock value everywhere.

    A Python ``datetime`` literal would pass through the session's time zone
    before becoming a timestamp without zone, so dates and datetimes are
    handed to Spark as ISO text, which casts to these types unchanged.
    Strings are cast as they are.
    """
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(dtype)
