"""Personal data and secrets against the plain patterns in Python's ``re``. All numbers, addresses and keys are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import time

from pyspark.sql import functions as F

from tillroll.llm import personal_data, secret_scan
from tillroll.llm.spans import outside, running

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
            "assign": lambda: len(m[2]) >= 12, "access": lambda: len(m[0]) >= 18, "hex": lambda: len(m[0]) >= 16}[kind]()


def expected(text, forms):
    return {kind: [m.span() for m in re.finditer(form, text or "") if valid(kind, m)] for kind, form in forms.items()}


def random_texts(pieces, n):
    rng = random.Random(3)
    return [None, "", *("".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(n))]


def spans_of(row, forms):
    return {kind: [(s["start"], s["end"]) for s in row[kind]] for kind in forms}


def test_personal_data_equals_the_plain_patterns(spark):
    pieces = ["4111111111111111", "4111 1111-1111 1111", "10.0.0.1", "999.1.2.3", ".7", "+49 30 1234567", "+", "1", "22", "-", " ", " ", "(", ")",
              "ann@mail.example.org", "@", "a.b", "é", "🙂", "x%", "\n", "5105105105105100", "0000"]
    docs = spark.createDataFrame(list(enumerate(random_texts(pieces, 3000))), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for doc_id, text in docs.collect():
        assert spans_of(found[doc_id], PERSONAL) == expected(text, PERSONAL), text


def test_secrets_equal_the_plain_patterns(spark):
    pieces = ["token", "Password", "api_key", "APIKEY", "secret", "=", ":", " ", " ", '"', "'", "abcdef012345", "deadbeef", "AKIA", "AKIAQ2W3E4R5T6Y7U8", "Zz+/_.",
              "é", "🙂", "\n", "-", "ff00"]
    docs = spark.createDataFrame(list(enumerate(random_texts(pieces, 3000))), "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    for doc_id, text in docs.collect():
        assert spans_of(found[doc_id], SECRET) == expected(text, SECRET), text


def test_time_grows_with_the_matches_not_with_their_square(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, "from 10.0.0.1 "* n)], "doc_id long, text string")
        started = time.monotonic()
        assert personal_data.find_personal_data(docs).select(F.size("ip")).first()[0] == n
        return time.monotonic() - started

    seconds(100)
    assert seconds(200_000) < 15 * max(seconds(20_000), 2)


def test_running_results_and_free_spans(spark):
    rng = random.Random(5)
    lists = [[rng.randrange(-9, 9) for _ in range(n)] for n in (0, 1, 2, 3, 7, 8, 9, 64, 100)]
    table = spark.createDataFrame([(x,) for x in lists], "x array<int>")
    for values, sums, highest in table.select("x", running(F.col("x"), lambda a, b: a + b), running(F.col("x"), F.greatest)).collect():
        assert sums == [sum(values[:i + 1]) for i in range(len(values))]
        assert highest == [max(values[:i + 1]) for i in range(len(values))]

    rows = []
    for _ in range(300):
        cuts = sorted(rng.sample(range(40), 2 * rng.randrange(0, 5)))
        rows.append((list(zip(cuts[::2], cuts[1::2])), [(a, a + rng.randrange(1, 12)) for a in rng.choices(range(40), k=rng.randrange(0, 4))]))
    kind = "array<struct<start:int,end:int>>"
    for spans, known, free in (spark.createDataFrame(rows, f"spans {kind}, known {kind}")
                               .withColumn("free", outside(F.col("spans"), F.col("known"))).collect()):
        assert free == [s for s in spans if not any(k.start < s.end and s.start < k.end for k in known)]


PARTS = "get set user account order total report customer index value cache stream default config page number service table row name".split()


def random_string(rng, characters, n=24):
    return "".join(rng.choices(characters, k=n))


def identifier_from(rng):
    words = rng.choices(PARTS, k=4)
    return rng.choice(["_".join(words), "-".join(words), "".join(w.title() for w in words), "/".join(words)])


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(7)
    letters = string.ascii_letters + string.digits
    samples = [(random_string(rng, letters), True) for _ in range(500)] + [(identifier_from(rng), False) for _ in range(500)]
    weights = secret_scan.learn(spark.createDataFrame([*samples, (None, True), ("é ü", False)], "value string, is_random boolean"))
    held_out = [(random_string(rng, letters), True) for _ in range(500)] + [(identifier_from(rng), False) for _ in range(500)]
    judged = (spark.createDataFrame(held_out, "value string, is_random boolean")
              .withColumn("found", secret_scan.log_ratio(F.col("value"), weights) >= 10).groupBy("is_random", "found").count().collect())
    right = sum(r["count"] for r in judged if r.is_random == r.found)
    assert right >= 990


def test_unnamed_secret_is_found_beside_ordinary_words(spark):
    rng = random.Random(9)
    named = [f"token = {random_string(rng, string.ascii_letters + string.digits)} end" for _ in range(60)]
    hidden = random_string(rng, string.ascii_letters + string.digits)
    texts = [*named, f"responsibilities of administration {hidden} notwithstanding", " ".join(identifier_from(rng) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, random string")
    rows = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    assert [s.value for s in rows[60].random] == [hidden]
    assert all(not r.random for i, r in rows.items() if i != 60)
    listed = secret_scan.find_secrets(docs).select("doc_id", secret_scan.span_list([*SECRET, "random"]).alias("spans"))
    start = texts[60].index(hidden)
    assert {r.doc_id: r.spans for r in listed.collect()}[60] == f"random:{start}:{start + 24}"


def test_no_samples_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "q8Zk2LmX0pVb7TnR4sWd"), (None, None)], "doc_id long, text string")
    samples = spark.createDataFrame([], "value string, is_random boolean")
    assert all(not r.random for r in secret_scan.find_secrets(docs, samples).collect())
    assert len(secret_scan.find_secrets(docs).collect()) == 2
    assert secret_scan.find_secrets(docs.limit(0)).collect() == []
