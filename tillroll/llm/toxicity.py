"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each; the
product of two vectors is the weight of the pair. So two terms that are
harmless alone, such as a group's name and a common verb, can count together.
Terms are the words of a text and the beginnings of long words.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.session import stage

TERM_BITS = 20
STEM_CHARS = (4, 6)
_NOT_LETTERS = (string.digits + string.punctuation).encode()


def terms(text: str | None) -> set[int]:
    """Hashes of the distinct words of a text and of their beginnings, without case, digits and punctuation."""
    words = set((text or "").lower().encode(errors="replace").translate(None, _NOT_LETTERS).decode().split())
    found = {word.encode() for word in words}
    for n in STEM_CHARS:
        found.update(b"^" + word[:n].encode() for word in words if len(word) > n)
    return {zlib.crc32(term) >> (32 - TERM_BITS) for term in found}


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms, sorted by hash, and vectors for their pairs."""

    chosen: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for texts given by the positions of their chosen terms."""
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return self.chances(row, np.concatenate([np.array([], int), *rows]), len(rows))

    def chances(self, row: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """The same for ``n`` texts given by the text and the position of each term."""
        return 1 / (1 + np.exp(-np.clip(self._sum(row, at, n)[0], -30, 30)))

    def _sum(self, row: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(row, column, n) for column in self.vectors[at].T], axis=1)
        squares = np.bincount(row, (self.vectors[at] ** 2).sum(axis=1), n)
        return self.bias + np.bincount(row, self.weights[at], n) + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def fit(chosen: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, passes: int = 8, rate: float = 0.1,
        decay: float = 1e-4, batch: int = 256) -> FactorizationMachine:
    """Fit by adaptive gradient steps; without rows, or with equal labels, every text gets the share of label 1."""
    rng, n = np.random.default_rng(0), len(chosen)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(chosen, float(np.log(share / (1 - share))), np.zeros(n), rng.normal(0, 0.01, (n, factors)))
    if not n or labels.min() == labels.max():
        model.vectors[:] = 0
        return model
    steps_w, steps_v = np.full(n, 1e-8), np.full((n, factors), 1e-8)
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for part in np.split(order, range(batch, len(order), batch)):
            row = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            at = np.concatenate([np.array([], int), *(rows[i] for i in part)])
            total, sums = model._sum(row, at, len(part))
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[part]
            model.bias -= rate * float(error.mean())
            here = np.unique(at)
            slope_w = np.bincount(at, error[row], n)[here] / len(part) + decay * model.weights[here]
            pull = error[row, None] * (sums[row] - model.vectors[at])
            slope_v = np.stack([np.bincount(at, p, n)[here] for p in pull.T], axis=1) / len(part) + decay * model.vectors[here]
            steps_w[here] += slope_w ** 2
            steps_v[here] += slope_v ** 2
            model.weights[here] -= rate * slope_w / np.sqrt(steps_w[here])
            model.vectors[here] -= rate * slope_v / np.sqrt(steps_v[here])
    return model


def _places(found: pa.ListArray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen terms in lists of terms: the number of the list and the position in ``chosen`` of each."""
    row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    values = found.flatten().to_numpy()
    known = np.isin(values, chosen)
    return row[known], np.searchsorted(chosen, values[known])


def _unexplained(labelled: DataFrame, model: FactorizationMachine, rows: list[np.ndarray], marks: np.ndarray, most: int,
                 least_docs: int) -> np.ndarray:
    """The terms whose texts are toxic furthest more or less often than ``model``, fitted on ``rows`` and ``marks``, expects.

    Only texts to which the model gives at least the mean chance count: those
    that hold a term linked to toxicity, or all texts if it knows no terms yet.
    """
    chances = model.score(rows)
    least = chances.mean() - 1e-9
    counts = chances >= least
    n, shift = int(counts.sum()), marks[counts].mean() - chances[counts].mean()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One table of sums for each task; the sums over tasks are Spark's.
        size = 1 << TERM_BITS
        docs, excess, spread = np.zeros(size, np.int64), np.zeros(size), np.zeros(size)
        for batch in batches:
            found = batch.column("terms")
            chance = model.chances(*_places(found, model.chosen), len(found))
            row, term = _places(found, np.arange(size))
            row, term = row[chance[row] >= least], term[chance[row] >= least]
            chance = np.clip(chance + shift, 0, 1)
            docs += np.bincount(term, minlength=size)
            excess += np.bincount(term, (batch.column("label").to_numpy() - chance)[row], size)
            spread += np.bincount(term, (chance * (1 - chance))[row], size)
        seen = np.flatnonzero(docs)
        yield pa.record_batch([pa.array(c) for c in (seen, docs[seen], excess[seen], spread[seen])], ["term", "docs", "excess", "spread"])

    sums = labelled.mapInArrow(counted, "term long, docs long, excess double, spread double").groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("docs", "excess", "spread")))
    surprise = F.round(F.abs("excess") / F.sqrt(F.col("spread") * (1 - F.col("docs") / n)), 6)  # sums differ in their last digits
    best = (sums.where((F.col("docs") >= least_docs) & (F.col("docs") < n) & (F.col("spread") > 0))
            .withColumn("surprise", surprise).where("surprise >= 4").orderBy(F.desc("surprise"), "term").limit(most))
    return np.array([r.term for r in best.select("term").collect()], int)


def _examples(labelled: DataFrame, chosen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The positions of the chosen terms in each labelled text, and the labels, in an order that reruns share."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at = _places(batch.column("terms"), chosen)
            ends = np.cumsum(np.bincount(row, minlength=len(batch)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(at, pa.int64()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), lists], ["doc_id", "label", "at"])

    kind = labelled.schema["doc_id"].dataType.simpleString()
    found = labelled.mapInArrow(placed, f"doc_id {kind}, label long, at array<long>").toArrow()
    rows = sorted(zip(*(column.to_pylist() for column in found.columns)))
    return [np.array(at, int) for _, _, at in rows], np.array([label for _, label, _ in rows], float)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000, most_terms: int = 2000,
          least_docs: int = 3) -> FactorizationMachine:
    """Learn from the ``text`` of documents and the ``label`` (0 or 1) given to their ``doc_id``.

    Terms are chosen in two passes of up to ``most_terms`` each: first those whose
    texts are toxic more or less often than others, then those that make a
    difference beside the first ones. So words count that are harmless on average
    but not beside a certain other one.

    At most ``sample_rows`` labels are used, those with the lowest hashes; other
    values of ``label`` are passed over. As the sample is bounded it is sent to
    every executor, and the texts stay where they are. Only the chosen terms of
    the sampled texts reach the Spark driver.
    """
    usable = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("long").alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(terms(text.as_py())) for text in batch.column("text")], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), found], ["doc_id", "label", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    labelled = stage(texts.mapInArrow(read, f"doc_id {kind}, label long, terms array<int>"), "labelled")
    chosen = np.array([], int)
    for _ in range(2):
        rows, marks = _examples(labelled, chosen)
        model = fit(chosen, rows, marks)
        if not 0 < marks.sum() < len(marks):
            return model
        chosen = np.union1d(chosen, _unexplained(labelled, model, rows, marks, most_terms, least_docs))
    return fit(chosen, *_examples(labelled, chosen))


def _positions(text: str | None, chosen: np.ndarray, known: frozenset[int]) -> np.ndarray:
    return np.searchsorted(chosen, sorted(terms(text) & known))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to ``docs``, replacing a column of that name.

    Whole texts are read. A null text, or one without known terms, gets the
    model's score for a text it knows nothing about.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast((model, frozenset(model.chosen.tolist())))
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = shared.value
        for batch in batches:
            rows = [_positions(t.as_py(), fitted.chosen, known) for t in batch.column("text")]
            yield pa.record_batch([*batch.columns, pa.array(fitted.score(rows))], schema.names)

    return docs.mapInArrow(scored, schema)
