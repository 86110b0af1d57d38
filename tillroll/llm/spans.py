"""Places of regular-expression matches in texts, built from Spark's own functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,before:string,hit:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``merge``, such as a sum or maximum, over an array.

    Every pass doubles how far back each place has looked, so n values take n log n
    steps; a list that grows value by value would be copied n times.
    """
    reaches = F.filter(F.lit([1 << n for n in range(31)]), lambda reach: reach < F.size(values))
    return F.aggregate(reaches, values, lambda seen, reach: F.transform(
        seen, lambda x, i: F.coalesce(merge(x, F.get(seen, i - reach)), x)))


def find_matches(text: Column, form: str) -> Column:
    """All matches of ``form``, left to right and without overlap.

    Each is a struct of ``start`` and ``end`` in code points, end exclusive, the
    text ``before`` it back to the last match, and the ``hit`` itself.
    """
    # Splitting at the matches gives what lies between them; the lengths of both add up to positions.
    parts = F.arrays_zip(F.split(text, form, -1).alias("before"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("hit"))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.coalesce(F.length(p["hit"]), F.lit(0)))
        return F.zip_with(parts, _once(lengths, lambda n: running(n, lambda a, b: a + b)), lambda p, end: F.struct(
            (end - F.length(p["hit"])).alias("start"), end.alias("end"), p["before"].alias("before"), p["hit"].alias("hit")))

    found = F.filter(_once(parts, placed), lambda m: m["hit"].isNotNull())
    return F.coalesce(F.when(text.rlike(form), found), F.array().cast(MATCHES))


def outside(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap none of ``known``; both are arrays of one struct type with ``start`` and ``end``.

    The spans must not overlap each other. A span is free if nothing that begins
    before its end reaches past its start, which one sorted pass tells.
    """
    def event(is_known: bool, at: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s[at].alias("at"), F.lit(is_known).alias("known"), s.alias("span"))

    events = F.array_sort(F.concat(F.transform(spans, event(False, "end")), F.transform(known, event(True, "start"))))

    def free(events: Column) -> Column:
        ends = F.transform(events, lambda e: F.when(e["known"], e["span"]["end"]).otherwise(0))
        reached = _once(ends, lambda n: running(n, F.greatest))
        judged = F.zip_with(events, reached, lambda e, end: F.struct(
            (~e["known"] & (end <= e["span"]["start"])).alias("free"), e["span"].alias("span")))
        return F.transform(F.filter(judged, lambda j: j["free"]), lambda j: j["span"])

    return F.when((F.size(spans) > 0) & (F.size(known) > 0), _once(events, free)).otherwise(spans)
