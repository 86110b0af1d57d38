"""Find secrets in texts: by their form, and by how random their characters are.

Passwords and tokens given by name, access keys and long hexadecimal strings are
known by their form. Other long strings are judged by two Markov models of
characters, one of random strings and one of ordinary identifiers: a string that
is far likelier under the first is a secret too. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.spans import find_matches, outside
from tillroll.session import stage

# Repeats are possessive (++): none of them could give a character back to what follows.
FORMS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+"
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1  # all characters of a long string


def _found(text: Column, kind: str, form: str) -> Column:
    """Valid matches of a form as structs of ``start``, ``end`` (code points) and ``value``, the secret part."""
    value = (lambda hit: F.regexp_extract(hit, form, 1)) if kind == "assign" else (lambda hit: hit)
    least = {"assign": 12, "access": 18}.get(kind, 0)
    spans = F.transform(find_matches(text, form), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), value(m["hit"]).alias("value")))
    return F.filter(spans, lambda m: F.length(m["value"]) >= least)


def learn(samples: DataFrame, trust: float = 0.8, half_trust_at: int = 50) -> list[float]:
    """Learn how much each pair of neighbouring characters speaks for a random string.

    ``samples`` has ``value`` and ``is_random``. Both models give the chance of a
    character after the one before it, counted over all distinct samples of
    their label, and mixed with its chance anywhere. After a frequent character
    the first counts for ``trust``, after one seen ``half_trust_at`` times for half
    of that, so neither a rare character nor an unseen pair decides alone.

    The result is the logarithm of the ratio of the models' chances, at ``CODES``
    times the first character plus the second. Other characters and nulls are
    passed over. Without samples of both labels nothing looks random.
    """
    pairs = (samples.where("value IS NOT NULL AND is_random IS NOT NULL").select("value", "is_random").distinct()
             .select("is_random", F.explode(_pairs(F.col("value"))).alias("pair")).where(F.col("pair").rlike("^[+-z]{2}$")))
    counts = {label: [[0] * CODES for _ in range(CODES)] for label in (True, False)}
    for pair, label, n in pairs.groupBy("pair", "is_random").count().collect():  # at most CODES ** 2 pairs for each label
        counts[label][ord(pair[0]) - FIRST_CODE][ord(pair[1]) - FIRST_CODE] = n
    if not all(any(map(any, table)) for table in counts.values()):
        return [0.0] * CODES ** 2
    random, ordinary = (_log_chances(counts[label], trust, half_trust_at) for label in (True, False))
    return [a - b for a, b in zip(random, ordinary)]


def _log_chances(counts: list[list[int]], trust: float, half_trust_at: int) -> list[float]:
    """Logarithms of the chance of each second character after each first one."""
    anywhere = [sum(column) + 1 for column in zip(*counts)]
    total = sum(anywhere)
    return [log(trust * n / (sum(row) + half_trust_at) + (1 - trust * sum(row) / (sum(row) + half_trust_at)) * seen / total)
            for row in counts for n, seen in zip(row, anywhere)]


def _pairs(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?=(..))"), F.lit(1))


def log_ratio(value: Column, weights: list[float]) -> Column:
    """Logarithm of how many times likelier a long string is as a random one than as an ordinary identifier."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")

    def place(pair: Column) -> Column:
        return (F.ascii(pair) - FIRST_CODE) * CODES + F.ascii(F.right(pair, F.lit(1))) - FIRST_CODE

    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, place(pair)))


def _hashes(spark: SparkSession, n: int) -> DataFrame:
    """Samples of random strings of letters and digits."""
    digest = F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256))
    return spark.range(n).select(F.translate(F.base64(digest), "+/=", "").alias("value"), F.lit(True).alias("is_random"))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, min_log_ratio: float = 20.0,
                 made_random: int = 2000) -> DataFrame:
    """Find secrets in every whole text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id`` and, for each kind of ``FORMS``
    and for ``random`` (long strings judged by their characters), an array of
    ``start``, ``end`` (code points, end exclusive) and ``value``, in order. Matches
    of one kind do not overlap; those of different kinds may, except that a
    ``random`` one never overlaps another kind. A null text is empty and has none.

    ``samples`` (``value``, ``is_random``) trains the models. Without them, what the
    forms find in ``docs`` counts as random, as do ``made_random`` strings made of
    hashes, since known secrets may all use one alphabet; all other long strings
    of ``docs`` count as ordinary.
    """
    text = F.coalesce("text", F.lit(""))
    hits = docs.select("doc_id", *(_found(text, kind, form).alias(kind) for kind, form in (FORMS | {"random": LONG_STRING}).items()))
    hits = stage(hits.withColumn("random", outside(F.col("random"), F.concat(*FORMS))), "secrets")
    if samples is None:
        known = hits.select(F.explode(F.concat(*FORMS)["value"]).alias("value"), F.lit(True).alias("is_random"))
        other = hits.select(F.explode("random.value").alias("value"), F.lit(False).alias("is_random"))
        samples = known.unionByName(_hashes(docs.sparkSession, made_random)).unionByName(other)
    weights = learn(samples)
    return hits.withColumn("random", F.filter("random", lambda m: log_ratio(m["value"], weights) >= min_log_ratio))


def span_list(kinds: list[str]) -> Column:
    """All spans of some kinds as text: kind:start:end, joined by commas, by start and then in the order of ``kinds``."""
    def named(n: int, kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    ordered = F.array_sort(F.concat(*(named(n, kind) for n, kind in enumerate(kinds))))
    return F.array_join(F.transform(ordered, lambda m: F.concat_ws(":", names[m["kind"]], m["start"], m["end"])), ",")
