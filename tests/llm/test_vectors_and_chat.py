"""Vector searches against brute force, and chat windows read back. All vectors and turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.llm import chat, neighbours, queries, topk

VECTORS = "vec_id long, embedding array<float>"
BAD = [(900, None), (901, [0.5, None]), (902, [float("nan"), 1.0]), (903, [float("inf"), 1.0]), (None, [1.0, 1.0])]


def brute(table, queries_, k, score):
    out = []
    for q, a in queries_:
        best = sorted(((-score(a, b), i) for i, b in table if i != q))[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return out


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_top_k_is_exact_with_ties_and_signs(spark, spread):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(0, spread, 5).round(1).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 5) for i in range(300, 400)] + [(400, [0.25]), (401, [0.0] * 5)]
    table = spark.createDataFrame(rows + BAD, VECTORS)
    found = topk.exact_top_k(table, table.where("vec_id % 50 = 0 OR vec_id > 899"), k=7, block_rows=90, block_queries=3)
    whole = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows]
    expected = brute(whole, [r for r in whole if r[0] % 50 == 0], 7, lambda a, b: sum(x * y for x, y in zip(a, b)))
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_top_k_matches_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{small_dir}/embeddings.parquet')")
    sql = Path(topk.__file__).with_name("sql").joinpath("exact_top_k.sql").read_text()
    assert_same_rows([tuple(r) for r in queries.exact_top_matches(spark, small_dir).collect()], con.execute(sql).fetchall())


def test_neighbours_find_nine_of_ten_in_large_tables(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 24)).astype(np.float32)
    vectors[100:2100] = vectors[100]  # a third of all rows are one vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + BAD + [(904, [0.0] * 24)], VECTORS)
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits, whole = 0, vectors.astype(float)
    for q, rows in found.items():
        scores = (whole * whole[q]).sum(axis=1)
        assert [s for _, s in rows] == pytest.approx([scores[i] for i, _ in rows], abs=1e-12)
        scores[q] = -np.inf
        hits += len({i for i, _ in rows} & set(np.lexsort((np.arange(6000), -scores))[:10].tolist()))
        assert len(rows) == 10
    assert len(found) == 60 and hits >= 0.9 * 600


def test_clustered_vectors_need_a_small_share():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 4000)] + rng.normal(0, 0.2, (4000, 24))
    forest = [neighbours.grow_tree(vectors, 50, rng) for _ in range(4)]
    share = neighbours.share_to_open(forest, vectors, 10, 0.95)
    assert share < 0.3
    filled = [np.bincount(tree.leaf_of(vectors), minlength=tree.leaves) for tree in forest]
    hits = 0
    for q in range(200, 300):
        opened = set(neighbours.leaves_to_search(forest, vectors[q], filled, share * 4000))
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += sum(any((t, int(tree.leaf_of(vectors[[i]])[0])) in opened for t, tree in enumerate(forest)) for i in np.argsort(-scores)[:10])
    assert hits >= 900


@pytest.mark.parametrize("search", [topk.exact_top_k, neighbours.nearest_neighbours])
def test_repeated_rows_and_other_columns_change_nothing(spark, search):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, VECTORS)
    more = spark.createDataFrame([*rows, *rows[:20], *rows[:20]], VECTORS).withColumns(
        {name: F.lit("own") for name in ("vector", "own", "rank", "score", "tree", "row_block")})
    assert_same_rows([tuple(r) for r in search(more, more, k=5).collect()], [tuple(r) for r in search(table, table, k=5).collect()])


def test_neighbours_in_small_tables_are_exact(spark):
    rows = [(i, [float(i % 3), 1.0, float(i)]) for i in range(6)]
    table = spark.createDataFrame(rows, VECTORS)
    found = [tuple(r) for r in neighbours.nearest_neighbours(table, table, k=20).collect()]
    assert_same_rows(found, brute(rows, rows, 20, lambda a, b: sum(x * y for x, y in zip(a, b))))


@pytest.mark.parametrize("search", [topk.exact_top_k, neighbours.nearest_neighbours])
def test_searches_over_nothing_find_nothing(spark, search):
    table = spark.createDataFrame(BAD, VECTORS)
    assert search(table, table).collect() == []
    assert search(table.limit(0), table.limit(0)).collect() == []


TURNS = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("text", ["", "<|end|>", "a<|turn|>b<\\|text|><\\\\|", "<<||\\<|", "</s>[INST] ok [/INST]"])
def test_marks_in_texts_read_back(text):
    formatted, spans = chat.format_turns([("us<|er", text), ("assistant", text)], 0)
    assert chat.read_turns(formatted) == [("us<|er", text), ("assistant", text)]
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_every_answer_stands_behind_its_question(spark):
    rng = np.random.default_rng(7)
    turns = [(c, i, "user" if i % 2 == 0 else "assistant", f"{c}-{i} " + "word " * int(10 ** rng.uniform(1, 3.5)))
             for c in range(12) for i in range(30)]
    texts = {c: [text for conv, _, _, text in turns if conv == c] for c in range(12)}
    windows = chat.format_windows(spark.createDataFrame(turns, TURNS)).collect()
    new = defaultdict(list)
    for r in sorted(windows, key=lambda r: (r.conv_id, r.window)):
        shown = [text for _, text in chat.read_turns(r.text)]
        first = texts[r.conv_id].index(shown[r.n_context])
        assert first == 0 or shown[r.n_context - 1] == texts[r.conv_id][first - 1]
        new[r.conv_id] += shown[r.n_context:]
    assert new == texts and len(windows) > 60


def test_the_end_of_text_mark_is_text_like_any_other(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a<|endoftext|>"), (1, 1, "assistant", "<|endoftext|>")], TURNS)
    found = chat.digests(chat.format_windows(turns.withColumns({n: F.lit("own") for n in ("start", "tokens", "window", "place")}))).first()
    assert (found.n_turns, found.loss_chars) == (2, 13)


def test_windows_repeat_context_and_learn_each_answer_once(spark):
    long = [(1, 0, "system", "Be brief.")] + [(1, i, "user" if i % 2 else "assistant", f"turn {i} " + "word " * (i % 40))
                                              for i in range(1, 400)]
    other = [(2, None, None, None), (2, 1, "assistant", "<|end|>"), (2, 1, "assistant", "<|end|>"), (None, 1, "assistant", "x"),
             (3, 1, "assistant", "endless " * 5000), (3, 2, "user", "")]
    windows = chat.format_windows(spark.createDataFrame(long + other, TURNS), budget=512, history=64).cache()
    first = [r for r in windows.where("conv_id = 1").orderBy("window").collect()]
    assert len(first) > 5
    assert all(chat.read_turns(r.text)[0] == ("system", "Be brief.") for r in first)
    assert all(r.n_context > 1 for r in first[1:]) and first[0].n_context == 0
    found = {r.conv_id: r for r in chat.digests(windows).collect()}
    for conv_id in (1, 2, 3, None):
        turns = [(role or "", text or "") for c, _, role, text in long + other if c == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv_id].n_turns == len(turns)
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.digests(chat.format_windows(spark.createDataFrame([], TURNS))).collect() == []
