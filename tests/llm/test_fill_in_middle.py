"""Fill-in-the-middle examples against a plain construction by slicing. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = st.text(st.sampled_from("ab <P>SM\n\té 🙂"), max_size=40)


def by_slicing(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) without any rotation."""
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(TEXTS)
def test_tokens_end_where_the_pattern_ends_them(text):
    ends = [len(text[:m.end()].encode()) for m in TOKEN.finditer(text)]
    assert fim.token_ends(text.encode()).tolist() == ends


@given(st.binary(max_size=40), st.data())
def test_rotation_exchanges_two_segments_and_leaves_the_rest(content, data):
    start, cut, end = sorted(data.draw(st.tuples(*[st.integers(0, len(content))] * 3)))
    buffer = bytearray(content)
    fim.rotate(buffer, start, cut, end)
    assert buffer == content[:start] + content[cut:end] + content[start:cut] + content[end:]


@pytest.mark.parametrize("size", [0, 1, 2 * fim.SWAP_BYTES - 1, 2 * fim.SWAP_BYTES, 5 * fim.SWAP_BYTES + 3])
def test_rotation_of_long_segments(size):
    content = bytes(i % 251 for i in range(size))
    buffer = bytearray(content)
    fim.rotate(buffer, 0, size // 3, size)
    assert buffer == content[size // 3:] + content[:size // 3]


def test_examples_equal_slicing_and_give_every_text_back(spark):
    odd = ["", " ", "\n\n", "one", " one", "one ", "a <P> b", "<M>", "<S", "naïve ßtraße 日本語 🙂 x", "word " * 50_000, "A" * 300_000]
    texts = [odd[i % len(odd)] for i in range(300)] + [f"some words, number {i}\r\n and more " * (i % 7) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fim.restore_texts(fim.fill_in_middle(docs)).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_slicing(r.doc_id, r.text)
        assert r.restored == r.text


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(None, None, "x", "y"), (None, "a b", "x", "y"), (7, "a b c", "x", "y"), (7, "a b c", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, source string")
    made = fim.restore_texts(fim.fill_in_middle(docs, percent=100))
    assert made.columns == ["doc_id", "text", "source", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    found = made.collect()
    assert sorted(r.restored for r in found) == ["", "a b", "a b c", "a b c"]
    assert len({r.output for r in found if r.doc_id == 7}) == 1
    assert all(r.source == "y" and r.form != "plain" for r in found if r.text)
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_share_of_rearranged_documents(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'some words to cut' AS text")
    forms = {r.form: r["count"] for r in fim.fill_in_middle(docs, percent=90, spm_percent=50).groupBy("form").count().collect()}
    assert abs(forms["plain"] / 4000 - 0.1) < 0.03 and abs(forms["spm"] / 3600 - 0.5) < 0.05
