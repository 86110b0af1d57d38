"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; texts that share most of their word
shingles differ in few of them. Two fingerprints within ``max_bits`` of each
other must agree, up to one bit, in at least one of ``max_bits // 2 + 1`` equal
segments. So every fingerprint is indexed under each of its segments with one
bit left out, equal keys are joined, and the join keeps a pair only if the
whole fingerprints are close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.session import stage

BITS = 64
_HASH_SEED = 42
_BYTE_OFFSETS = np.arange(8) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    # How often each byte value occurs at each byte position gives the count of every bit at once.
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    majority = seen.reshape(8, 256) @ _BITS_OF_BYTE * 2 > len(hashes)
    return int(np.packbits(majority.ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) for every row of ``docs``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").cast(pa.binary())
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, fingerprint long")


def _segment_masks(max_bits: int) -> list[int]:
    """For each bit, the mask of its segment without that bit, as signed longs."""
    edges = np.linspace(0, BITS, max_bits // 2 + 2).astype(int)
    masks = [sum(1 << i for i in range(lo, hi) if i != bit) for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``marks.fingerprint`` that differ in at most ``max_bits`` bits."""
    masks = F.array(*map(F.lit, _segment_masks(max_bits)))
    keys = (marks.select("fingerprint", F.posexplode(masks).alias("bit", "mask"))
            .select("fingerprint", "bit", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")))
    left, right = keys.withColumnRenamed("fingerprint", "a"), keys.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark takes the exploded keys for as few as the fingerprints, and would send them all to every executor.
    pairs = left.join(right.hint("merge"), (left.bit == right.bit) & (left.part == right.part) & (left.a < right.b) & near)
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` in its group. Exact copies share a
    fingerprint and count once in the search, so a text repeated any number of
    times costs one entry. Texts without words share the fingerprint 0. Null
    ids are ignored as group names; a group with no other id has a null one.
    """
    marks = stage(fingerprints(docs, shingle_words), "fingerprints")
    classes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(classes, max_bits))
    linked = classes.join(groups, classes.fingerprint == groups.node)
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    renamed = groups.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id")
    named = (classes.join(renamed, "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    # Read back from storage, the names are not dealt out by fingerprint yet, so Spark may split a text copied everywhere.
    # There is a name for every different text: too many to broadcast, though their files are small.
    return marks.join(stage(named, "group-names").hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(mark: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(mark), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest ``doc_id``.

    Columns stay as they are. Repeated rows of one document keep one row. Texts
    that share an id are separate documents, so only rows of the same group
    remove each other. Rows without an id cannot be told apart and stay.
    """
    # With the text's hash in its id, a document belongs to one group only.
    named = docs.where("doc_id IS NOT NULL").withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = near_duplicates(named.select(F.col("_document").alias("doc_id"), "text"), shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_document")).distinct()
    kept = named.join(extra, "_document", "left_anti").dropDuplicates(["_document"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
