"""Find personal data in texts: by its form, and by the words that stand before it.

E-mail addresses, IP addresses, card and phone numbers are known by their form.
The two words before them are patterns ("account number", "call me on"). A
pattern that mostly precedes known data makes the other identifiers after it
suspect, these lend trust to further patterns, and so on until none is added.
Identifiers after patterns that end up trusted are personal data too.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import find_matches, outside
from tillroll.session import stage

# Where a repeat cannot give characters back it is possessive (++), and a match starts at the start of a run or at
# the end of the last match: the matches stay the same, but long runs of letters or digits take linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<![\p{L}0-9-])(?=[\p{L}-]*+[0-9])[\p{L}0-9-]{6,}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 48


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(16, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(8, 15)
    if kind == "id":
        return F.length(_digits(hit)) >= 4
    return F.lit(True)


def _pattern(before: Column) -> Column:
    """The last two words before a match, in lower case and with every digit as 0."""
    words = F.regexp_extract(F.right(before, F.lit(_CONTEXT_CHARS)), r"(\S+\s+)?\S+\s*$", 0)
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(words), "[0-9]", "0"), r"\s+", " "))


def find_form(text: Column, kind: str, form: str) -> Column:
    """Valid matches of a form as structs of ``start``, ``end`` (code points), ``pattern`` and ``instance``."""
    valid = F.filter(find_matches(text, form), lambda m: _valid(kind, m["hit"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), _pattern(m["before"]).alias("pattern"),
        F.xxhash64(F.lower(m["hit"])).alias("instance")))


def trusted_patterns(sightings: DataFrame, min_trust: float = 0.5, min_known: int = 3) -> DataFrame:
    """Follow the graph of patterns and the identifiers they precede; return the ``pattern`` values to trust.

    ``sightings`` has ``pattern``, ``instance`` and ``known`` (found by its form).
    An instance is trusted if it is known or follows a trusted pattern. Patterns
    need ``min_known`` trusted instances, and a share of ``min_trust`` among their
    distinct ones. Trust only spreads, so the search ends when a round adds no pattern.
    """
    links = stage(sightings.where("pattern <> ''").groupBy("pattern", "instance").agg(F.max("known").alias("known")), "patterns")
    trust, before = links.groupBy("instance").agg(F.max("known").alias("trusted")), 0
    while True:
        scored = (links.select("pattern", "instance").join(trust, "instance").groupBy("pattern")
                  .agg(F.avg(F.col("trusted").cast("double")).alias("share"), F.count_if("trusted").alias("backing")))
        patterns = stage(scored.where((F.col("share") >= min_trust) & (F.col("backing") >= min_known)).select("pattern"), "trusted")
        found = patterns.count()
        if found == before:
            return patterns
        before = found
        lent = links.join(patterns.withColumn("lends", F.lit(True)), "pattern", "left")
        trust = lent.groupBy("instance").agg(F.max(F.col("known") | F.col("lends").isNotNull()).alias("trusted"))


def find_personal_data(docs: DataFrame, **graph_options) -> DataFrame:
    """Find personal data in every whole text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id`` and, for each kind of ``FORMS``
    and for ``id`` (identifiers known by the words before them), an array of
    ``start`` and ``end`` in code points, end exclusive, in order. Matches of one
    kind do not overlap; those of different kinds may, except that an ``id``
    never overlaps another kind. A null text is empty and has none.
    """
    text = F.coalesce("text", F.lit(""))
    hits = docs.select("doc_id", *(find_form(text, kind, form).alias(kind) for kind, form in (FORMS | {"id": IDENTIFIER}).items()))
    hits = hits.withColumn("row", F.monotonically_increasing_id()).withColumn("known", F.concat(*FORMS))
    hits = stage(hits.withColumn("id", outside(F.col("id"), F.col("known"))), "personal-data")

    def sightings(column: str) -> DataFrame:
        return hits.select("row", F.explode(column).alias("at"), F.lit(column == "known").alias("known")).select("row", "known", "at.*")

    patterns = trusted_patterns(sightings("known").unionByName(sightings("id")), **graph_options)
    learned = (sightings("id").join(patterns, "pattern").groupBy(F.col("row").alias("_row"))
               .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("learned")))
    places = [F.transform(kind, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias(kind) for kind in FORMS]
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = hits.join(learned, hits.row == learned._row, "left")
    return joined.select("doc_id", *places, F.coalesce("learned", none).alias("id"))


def span_list(kinds: list[str]) -> Column:
    """All spans of some kinds as text: kind:start:end, joined by commas."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")
