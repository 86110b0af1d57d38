"""Group the spelling variants of words: those that differ by one letter.

Two words differ by one inserted, deleted or replaced letter if the beginning and
the end they share together reach the longer one's length, less one. Words are
compared in tiles: matrices of code points, padded to one width, in which every
word of a tile meets every other at once. One letter leaves at least half of a
word as it is, so only words with the same first or second half share a tile,
and the work grows with the number of words instead of its square.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stage

WORD = r"[A-Za-zÀ-ÿ]+"
LINKS = "word string, near string, near_n long"


def words_in(docs: DataFrame) -> DataFrame:
    """Every word of every whole text, as often as it occurs: ``doc_id`` and ``word``, with A to Z in lower case."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return found.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def shared_beginning(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points each row of ``left`` has in common with each row of ``right`` from the start.

    Both are padded with zeros, which match nothing.
    """
    alike = np.ones((len(left), len(right)), bool)
    shared = np.zeros(alike.shape, np.int32)
    for a, b in zip(left.T, right.T):
        alike &= (a[:, None] == b) & (a[:, None] != 0)
        if not alike.any():
            break
        shared += alike
    return shared


def _matrix(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def near_words(left: list[str], right: list[str], longer: int, by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of the pairs, the longer of ``longer`` letters, that differ by one letter.

    With ``by_end`` only pairs that do not share their first half are returned:
    the others are found by that half already.
    """
    start = shared_beginning(_matrix(left, longer), _matrix(right, longer))
    end = shared_beginning(*(_matrix([word[::-1] for word in words], longer) for words in (left, right)))
    longest = np.maximum.outer([*map(len, left)], [*map(len, right)])
    near = (start + end >= longer - 1) & (longest == longer) & (start < longer)
    return np.nonzero(near & (start < longer // 2) if by_end else near & (start >= longer // 2))


def _compare(tile: pa.Table) -> pa.Table:
    """The links between the words of a tile, both ways."""
    found = []
    rows = tile.to_pylist()
    kinds: dict[tuple[int, bool], tuple[list[dict], list[dict]]] = {}
    for row in rows:
        parts = kinds.setdefault((row["longer"], row["by_end"]), ([], []))
        parts[row["part"] != row["low"]].append(row)
    for (longer, by_end), (low, high) in kinds.items():
        alone = rows[0]["low"] == rows[0]["high"]
        left, right = low, low if alone else high
        if left and right:
            for a, b in zip(*near_words([r["word"] for r in left], [r["word"] for r in right], longer, by_end)):
                found.append((left[a]["word"], right[b]["word"], right[b]["n"]))
                if not alone:  # within one part each pair is met both ways
                    found.append((right[b]["word"], left[a]["word"], left[a]["n"]))
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                    names=["word", "near", "near_n"])


def near_links(counts: DataFrame, tile_words: int = 512) -> DataFrame:
    """All pairs of words that differ by one letter, both ways: ``word``, ``near`` and ``near_n``, how often ``near`` occurs.

    ``counts`` has distinct words and ``n``. Tiles hold about ``tile_words`` words. One that
    gets more, because many words share a half, is split into parts, and every
    part meets every other.
    """
    length = F.length("word")
    halves = [F.struct(longer.alias("longer"), F.lit(by_end).alias("by_end"), half(F.col("word"), F.floor(longer / 2).cast("int")).alias("half"))
              for longer in (length, length + 1) for by_end, half in ((False, F.left), (True, F.right))]
    tiles = -(-len(halves) * counts.count() // tile_words) or 1
    dealt = (counts.select("word", "n", F.explode(F.array(*halves)).alias("at")).select("word", "n", "at.longer", "at.by_end",
             F.pmod(F.xxhash64("at.longer", "at.by_end", "at.half"), F.lit(tiles)).alias("tile")))
    full = dealt.groupBy("tile").count().where(F.col("count") > 2 * tile_words)
    parts = F.coalesce(F.ceil(F.col("count") / tile_words), F.lit(1)).cast("long")
    placed = (dealt.join(full, "tile", "left").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("tile", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "part", "longer", "by_end", "word", "n"))
    return placed.groupBy("tile", "low", "high").applyInArrow(_compare, LINKS)


def follow(forms: DataFrame) -> DataFrame:
    """For rows of ``word`` and ``form``, the last word reached from each by going on to the form's own form.

    Every pass doubles the steps taken. A word has one form at most, and forms must not lead back to it.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stage(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """Group the spellings among ``words``, which has one row per occurrence of a ``word``.

    Returns each distinct word of at least ``min_chars`` code points that occurs
    ``min_count`` times or more: ``word``, ``n`` (occurrences), ``n_near`` (words that
    differ from it by one letter), ``form``, ``form_n`` and ``root``. The form is the
    most frequent near word (the first by code points among equals) if it occurs
    at least ``min_ratio`` times as often, else null; the root is where the chain of
    forms ends, the word itself if it has none. Null words are passed over.
    """
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = stage(counts, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("_order"), "near", "near_n"))
    near = near_links(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= min_ratio * F.col("n")
    formed = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.near_n")).alias("form_n"))
    formed = stage(formed, "spelling-forms")
    roots = follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
