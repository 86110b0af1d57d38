"""The stages of the corpus pipeline on odd documents. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import ODD_TEXTS, docs
from tillroll.session import committed, shared_dir

ENGLISH = ["the", "house", "which", "would", "through", "thing", "water", "bought", "their", "night"]
GERMAN = ["der", "zeichnung", "schloss", "zwischen", "nicht", "wurde", "kirche", "sprache", "einfach", "heute"]
OWN = ("score", "size", "target", "copies", "n_lines", "lang_pred", "rejected", "component_id")
FILTERS = [step for name, step in corpus_pipeline.STAGES if name != "packing"]


@pytest.fixture(scope="module")
def table(spark):
    """Clear texts of two languages, odd ones, repeated rows, and columns that operators use for their own results."""
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words, 30)) for words in (ENGLISH, GERMAN) for _ in range(40)]
    rows = [*enumerate([*texts, *ODD_TEXTS]), (0, texts[0]), (None, texts[1])]
    langs = ["en"] * 40 + ["de"] * 40 + [None] * (len(rows) - 80)
    made = docs(spark, rows, lang=langs, source=["a", "b", None] * (len(rows) // 3) + ["a"] * (len(rows) % 3))
    return made.withColumns({name: F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")) for name in OWN})


@pytest.mark.parametrize("step", FILTERS, ids=lambda step: step.__name__)
def test_stages_leave_other_columns_alone(spark, table, step):
    kept = step(spark, table, "")
    assert kept.schema.names == table.schema.names
    rows = kept.collect()
    assert len(rows) > 20
    assert all(r[name] == (None if r.doc_id is None else f"{name} {r.doc_id}") for r in rows for name in OWN)
    assert step(spark, table.limit(0), "").collect() == []


def test_language_stage_drops_what_it_cannot_tell(spark, table):
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, table, "").collect() if r.doc_id is not None}
    assert {i: kept.get(i) for i in range(80)} == {i: "en" if i < 40 else "de" for i in range(80)}
    assert not {80, 81, 82} & set(kept)  # null, empty and blank


def test_line_stage_counts_the_characters_left(spark):
    footer = "All rights reserved by the makers of this page"
    kept = corpus_pipeline.without_repeated_lines(spark, docs(spark, [f"text {i}\n{footer}" for i in range(6)] + [None]), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        **{i: (f"text {i}", 6) for i in range(5)}, 5: (f"text 5\n{footer}", 7 + len(footer)), 6: ("", 0)}


def test_stages_follow_one_another(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= {None, *range(90)} and len({r.doc_id for r in pieces}) > 20
    filled = Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_stopped_run_continues_and_leaves_only_its_result(spark, table, tmp_path, monkeypatch):
    table.write.parquet(str(tmp_path / "documents.parquet"))
    work_dir, stages, calls = str(tmp_path / "work"), corpus_pipeline.STAGES, []

    def counted(step):
        return lambda *args: calls.append(step.__name__) or step(*args)

    def stopped(*args):
        raise RuntimeError("stopped")

    before = committed(spark, shared_dir(spark))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("stop", stopped), *stages[3:]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, counted(step)) for name, step in stages])
    pieces = corpus_pipeline.run(spark, str(tmp_path), work_dir)
    assert calls == [step.__name__ for _, step in stages[2:]]
    # the stages of the stopped run stay: the second run removes only what it has made itself
    assert [name[:7] for name in committed(spark, work_dir)] == ["stage-1", "stage-2", "stage-5"]
    assert committed(spark, shared_dir(spark)) == before
    assert pieces.count() > 20
