"""Spelling variants against comparing every word with every other. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import spelling


def differ_by_one(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def by_comparing_all(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if differ_by_one(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = [n, len(near), form, counts.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return found


def check(spark, words):
    table = spark.createDataFrame([(w,) for w in words], "word string")
    rows = spelling.spelling_variants(table).collect()
    assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in rows} == by_comparing_all([w for w in words if w])
    assert len(rows) == len({r.word for r in rows})


def test_random_words_equal_comparing_all(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(6000)]
    check(spark, [*words, *words[:500] * 3, None, ""])


def test_long_chains_long_words_and_repeated_letters(spark):
    chain = [word for n in range(9) for word in ["b" * n + "a" * (12 - n)] * (3 << n)]
    check(spark, [*chain, *["a" * 5000] * 3, *["a" * 5001] * 9, *["x" + "a" * 5000] * 20, *["äöüßé"] * 4, *["äöüße"] * 4])


def test_a_crowded_tile_is_split_without_losing_links(spark):
    rng = random.Random(2)
    words = sorted({"common" + "".join(rng.choices("abcde", k=6)) for _ in range(1500)})
    counts = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    found = {(r.word, r.near) for r in spelling.near_links(counts, tile_words=100).collect()}
    assert found == {(a, b) for a in words for b in words if differ_by_one(a, b)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ünder-Water  it's ÉTÉ x2y", "a"), (2, None, "a"), (3, "", "a")], "doc_id long, text string, word string")
    assert [r.word for r in spelling.words_in(docs).collect()] == ["Ünder", "water", "it", "s", "ÉtÉ", "x", "y"]


@pytest.mark.parametrize("words", [[], ["abcd"] * 9, ["abcde"] * 2, [None]])
def test_nothing_to_group(spark, words):
    table = spark.createDataFrame([(w,) for w in words], "word string")
    assert spelling.spelling_variants(table).collect() == []


def test_hot_word_and_other_columns(spark):
    table = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hotel").otherwise(F.concat(F.lit("hote"), F.char(97 + F.col("id") % 26))).alias("word"),
                                       F.lit(1).alias("n"), F.lit("x").alias("root"))
    rows = spelling.spelling_variants(table).collect()
    assert len(rows) == 26 and {r.root for r in rows} == {"hotel"} and {r.n_near for r in rows} == {25}
