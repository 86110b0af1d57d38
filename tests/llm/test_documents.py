"""Operators on documents against brute-force versions, round trips and SQL. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.helpers import assert_same_rows
from tillroll.llm import language, line_dedup, mixing, packing, personal_data, queries, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def docs(spark, texts, **columns):
    """Documents numbered from 0 unless a row gives its own id."""
    rows = [(t if isinstance(t, tuple) else (i, t)) for i, t in enumerate(texts)]
    lang, source = columns.get("lang", [None] * len(rows)), columns.get("source", [None] * len(rows))
    return spark.createDataFrame([(i, t, la, so, len(t or "")) for (i, t), la, so in zip(rows, lang, source)], DOCS)


ODD_TEXTS = [None, "", " \n\t", "one", "one", "naïve ßtraße 日本語 🙂", "A" * 50_000, "word " * 30_000, "\n" * 2000, "ok\r\n<|end|>"]


# Near duplicates

def test_fingerprint_sets_bits_that_most_shingles_have():
    text = "The quick\tbrown fox JUMPS over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_close_pairs_are_all_pairs_within_the_distance(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    seeds = rng.integers(-2**63, 2**63, 12)
    marks = {int(s) ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False)) for s in seeds for n in range(7)} | {0, -1}
    found = simhash.close_pairs(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), max_bits)
    expected = [(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_search_keys_are_not_broadcast(spark):
    marks = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.close_pairs(marks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_group_names_are_not_broadcast(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_follow_long_chains_and_hubs(spark):
    from tillroll.llm.components import connected_components
    chain = [(i, i + 1) for i in range(100, 180)]
    hub = [(5, i) for i in range(1000, 1200)] + [(1100, 3)]
    links = spark.createDataFrame([*chain, *hub, (7, 7), (None, 4)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 100 for i in range(100, 181)} | {i: 3 for i in (3, 5, *range(1000, 1200))}


def test_near_duplicates_keep_one_of_each_group(spark):
    table = docs(spark, [(9, "Same text here today"), (4, "same TEXT here  today"), (6, "something else entirely"),
                         (6, "something else entirely"), (2, None), (8, ""), (None, "no id")])
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(table).collect()}
    assert groups == {(9, 4), (4, 4), (6, 6), (2, 2), (8, 2), (None, None)}
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([4, 6, 2, None])


def test_texts_sharing_an_id_do_not_remove_each_other(spark):
    first, second = "the first text of all", "quite another text here"
    table = docs(spark, [(1, first), (2, first), (2, second), (4, second), (6, "sixth text once"), (6, "and a different one")])
    kept = simhash.drop_near_duplicates(table).collect()
    assert_same_rows([(r.doc_id, r.text) for r in kept], [(1, first), (2, second), (6, "sixth text once"), (6, "and a different one")])


# Repeated lines

@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_repeated_lines_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    sql = Path(line_dedup.__file__).with_name("sql").joinpath("drop_repeated_lines.sql").read_text()
    assert_same_rows([tuple(r) for r in queries.repeated_line_removal(spark, folder).collect()], con.execute(sql).fetchall())


def test_repeated_lines_stay_in_the_last_document(spark):
    footer = "All rights reserved by the makers of this page"
    table = docs(spark, [f"first {i}\n  {footer.upper() if i % 2 else footer}\t\nlast\n{footer}" for i in range(5)] + [None])
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(table).collect()}
    assert kept[0] == ("first 0\nlast", 4, 2) and kept[4][2] == 0 and kept[5] == ("", 1, 0)


# Mixing

def test_targets_share_all_words_and_respect_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 40), ("d", 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a (weight 5) and null (2) reach three times their size; b (2) and c (1) share the rest; d (5) is empty.
    rest = 1550 - 30 - 120
    assert targets == pytest.approx({"a": 30, None: 120, "d": 0, "b": rest * 2 / 3, "c": rest / 3})


def test_mix_meets_targets_within_half_a_document(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(0, 60, 600)]
    table = docs(spark, texts, source=[["big", "mid", "low", None][min(3, int(n))] for n in rng.exponential(0.8, 600)])
    mixed = mixing.mix(table).collect()
    assert len(mixed) == 600 and all(0 <= r.copies <= 3 for r in mixed)
    taken, targets = defaultdict(int), {}
    for r in mixed:
        assert r["size"] == len(r.text.split())
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)
    assert sorted(r.copies for r in mixing.mix(table).collect()) == sorted(r.copies for r in mixed)
    assert mixing.take_mix(table).count() == sum(r.copies for r in mixed)


# Packing

def test_packed_pieces_give_the_tokens_back(spark):
    marked = ["<|endoftext|>", "one  <|endoftext|>  two\n<|endoftext|><|endoftext|>\n\n<|endoftext|", "a<|ENDOFTEXT|>b<|endoftext|>c"]
    texts = [*ODD_TEXTS, *marked, "it's we'll I'D 123 4 \n\n  x ", *(" ".join(WORDS[:n % 12 + 1] * (n * 7)) for n in range(60))]
    size, rows = 256, defaultdict(list)
    for r in packing.pack(docs(spark, texts), size=size).collect():
        rows[r.doc_id].append(r)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    filled = defaultdict(list)
    for i, text in enumerate(texts):
        pieces = sorted(rows[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces)])[:-1])
        assert all(r.length == size for r in pieces[1:]) and all(len(r.ids) == 4 * r.length for r in pieces)
        for r in pieces:
            filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= size and [o for o, _ in sorted(places)] == [0, *ends[:-1]]
    total = sum(n for p in filled.values() for _, n in p)
    assert len(filled) <= total / size * 1.05 + spark.sparkContext.defaultParallelism


def test_a_new_sequence_closes_the_fullest():
    open_ = packing.OpenSequences(10, limit=2)
    # The third opens when two are open already, so the one holding 7 closes, and the last finds no room.
    assert [open_.place(n) for n in (7, 6, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (1, 6), (3, 0)]


# Languages, toxicity

def sentences(rng, words, n):
    return [" ".join(rng.choice(words, 12)) for _ in range(n)]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = {"en": ["the", "house", "which", "would", "through", "thing", "water", "bought", "their", "night"],
             "de": ["der", "zeichnung", "schloss", "zwischen", "nicht", "wurde", "kirche", "sprache", "einfach", "heute"]}
    texts = [(lang, t) for lang in words for t in sentences(rng, words[lang], 60)]
    learned = language.learn_samples(docs(spark, [t for _, t in texts], lang=[la for la, _ in texts]))
    assert set(learned) == set(words)
    new = [(lang, t) for lang in words for t in sentences(rng, words[lang], 30)]
    found = language.identify(docs(spark, [t for _, t in new] + [None, "12 + 3!", ""]), learned).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:60]] == [lang for lang, _ in new]
    assert [(r.lang_pred, r.score, r.rejected) for r in found[60:]] == [("und", 0.0, True)] * 3
    assert language.identify(docs(spark, ["text"]), {}).first().lang_pred == "und"


def test_long_texts_of_clear_language_are_accepted(spark):
    rng = np.random.default_rng(4)
    syllables = {"a": ["ka", "lo", "mi", "ten", "su", "ra", "vel", "no"], "b": ["sch", "ei", "gru", "nd", "ach", "wo", "pf", "ut"]}
    words = {lang: ["".join(rng.choice(s, 4)) for _ in range(2000)] for lang, s in syllables.items()}
    texts = [(lang, " ".join(rng.choice(words[lang], 60))) for lang in words for _ in range(400)]
    learned = language.learn_samples(docs(spark, [t for _, t in texts], lang=[la for la, _ in texts]))
    long = {lang: " ".join(rng.choice(words[lang], 400_000)) for lang in words}
    assert min(map(len, long.values())) > 3_000_000
    found = language.identify(docs(spark, list(long.values())), learned).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.rejected) for r in found] == [("a", False), ("b", False)]


def test_pairs_of_harmless_terms_raise_the_score(spark):
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(1500):  # "alpha" or "omega" alone is harmless; both together are labelled
        a, b = rng.integers(0, 2, 2)
        texts.append(" ".join([*rng.choice(WORDS, 6), *["alpha"] * a, *["omega"] * b]))
        labels.append(int(a and b))
    labelled = spark.createDataFrame([*enumerate([*labels, None, 0]), (None, 1)], "doc_id long, label int")
    model = toxicity.learn(docs(spark, [*texts, "x", None]), labelled)
    scores = [r.score for r in toxicity.score(docs(spark, ["alpha one", "two omega", "alpha two omega", None]), model)
              .orderBy("doc_id").collect()]
    assert scores[2] > 0.5 > max(scores[0], scores[1], scores[3])


def test_a_term_that_is_harmless_on_average_counts_beside_another(spark):
    rng = np.random.default_rng(5)
    texts, labels = [], []
    for _ in range(2000):  # "rude" is toxic only beside "group", which mostly stands alone and is no more toxic than other words
        group = rng.random() < 0.3
        rude = rng.random() < 0.1
        texts.append(" ".join([*rng.choice(WORDS, 6), *["group"] * group, *["rude"] * rude]))
        labels.append(int(group and rude) if rude or group else int(rng.random() < 0.1))
    model = toxicity.learn(docs(spark, texts), spark.createDataFrame([*enumerate(labels)], "doc_id long, label int"))
    beside, alone = [r.score for r in toxicity.score(docs(spark, ["one rude group", "one rude two"]), model).orderBy("doc_id").collect()]
    assert beside > 0.7 and alone < 0.3


def test_short_texts_need_a_lead_of_two_bytes():
    assert [language.decide({"a": 40, "b": second}, 0.002, 2)[2] for second in (40, 41, 42)] == [True, True, False]
    assert language.decide({"a": 5000, "b": 5009}, 0.002, 2)[2] and not language.decide({"a": 40}, 0.002, 2)[2]


# Personal data

def found_spans(spark, texts, **options):
    rows = personal_data.find_personal_data(docs(spark, texts), **options).orderBy("doc_id").collect()
    return [{k: [tuple(s) for s in r[k]] for k in (*personal_data.FORMS, "id") if r[k]} for r in rows]


def test_forms_are_found_where_they_stand(spark):
    # Invented addresses and numbers.
    assert found_spans(spark, ["é 🙂 a.b@x.org, _c@y.z.w!", "1.2.3.4.5.6.7.256 999.1.1.1", "4111 1111-1111 1111", "4111111111111112",
                               "+1 (555) 010-9999 +12", None, "1" * 60_000, "a." * 40_000 + "@", "1 " * 40_000]) == [
        {"email": [(4, 13), (15, 23)]}, {"ip": [(0, 7)]}, {"card": [(0, 19)]}, {}, {"phone": [(0, 17)]}, {}, {}, {}, {}]


def test_words_before_known_data_reveal_unknown_identifiers(spark):
    # Invented numbers: most follow "call me", some of them in a form that no rule knows.
    known = [f"text {i} please call me +1 (555) 010-{1000 + i} now" for i in range(8)]
    found = found_spans(spark, [*known, "please call me 555-0100-77 now", "order code 555-0100-78 now"])
    assert found[8] == {"id": [(15, 26)]} and found[9] == {}


def test_trust_spreads_along_long_chains_of_patterns(spark):
    # Invented numbers: "one code" precedes known ones, and each further pattern shares four with the pattern before it.
    known = [f"one code +1 (555) 010-{1000 + i} now" for i in range(8)]
    chain = [f"{word} code KX-{k}{i}0077 now" for k in range(7) for i in range(4) for word in WORDS[k:k + 2]]
    found = found_spans(spark, [*known, *chain, "eight code ZZ-99999 now", "nine code ZZ-99998 now"])
    assert found[-2:] == [{"id": [(11, 19)]}, {}]


# Shared edge cases

OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "kept documents": simhash.drop_near_duplicates,
    "repeated lines": line_dedup.drop_repeated_lines,
    "mix": mixing.mix,
    "packing": packing.pack,
    "personal data": personal_data.find_personal_data,
    "languages": lambda d: language.identify(d, language.learn_samples(d)),
    "toxicity": lambda d: toxicity.score(d, toxicity.learn(d, d.select("doc_id", F.lit(None).cast("int").alias("label")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_texts_and_clashing_columns(spark, name):
    names = ("size", "score", "keys", "fingerprint", "copies", "n_lines", "row", "component_id", "target", "last")
    table = docs(spark, [*ODD_TEXTS, (None, "x"), (3, "one"), (3, "one")]).withColumns({n: F.lit("clash") for n in names})
    rows = OPERATORS[name](table).collect()
    assert {r.doc_id for r in rows} >= ({None, 3} | set(range(10)) if name != "kept documents" else {None, 3})
    if name not in ("packing", "kept documents"):
        assert len(rows) == table.count()
    assert OPERATORS[name](table.limit(0)).collect() == []


def test_fold_is_the_crc_of_the_id(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", queries._fold(4).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 4 for r in rows)
