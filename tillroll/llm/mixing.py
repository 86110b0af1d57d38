"""Mix documents of several sources so that each source contributes its target share of words.

Every document has a fixed place in its source, given by a hash. A source
whose target is 1.3 times its size takes each document once and those placed
in the first 0.3 of its words once more. The place where that part ends is
found by histograms: words per source and hash bucket show the bucket it falls
in, and only that bucket's documents are counted again in finer buckets. No
step sorts documents, and a larger target takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import aside, restored
from tillroll.session import stage

HASH_BITS = 63
BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words each source should give: ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the words of all sources by them. No target exceeds ``max_repeats``
    times its source; what is cut off is shared by weight among the others. With
    sources ordered by the share at which they reach that limit, those at the
    limit come first, so running sums find the final shares in one pass. The
    ordered windows hold one row per source, not per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*(F.lit(float(w)) for w in weights))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    weighed = (totals.withColumn("weight", F.element_at(turns, (in_turn % len(weights) + 1).cast("int")))
               .withColumn("limit", limit).withColumn("fills_at", F.col("limit") / F.col("weight")))
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(onward)).withColumn("place", F.row_number().over(by_limit))
    shared = shared.withColumn("full", F.col("share") >= F.col("fills_at"))
    first_below = F.min(F.when(~F.col("full"), F.struct("place", "share"))).over(everything)
    return shared.select("source", "source_size",
                         F.when(F.col("full"), F.col("limit")).otherwise(first_below["share"] * F.col("weight")).alias("target"))


def _boundaries(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the last hash that belongs to the part worth ``wanted`` words: ``source`` and ``last``.

    Each pass keeps one bucket per source and splits it into 2**12 finer ones,
    until no bucket holds two different hashes. The document on the boundary is
    taken if that brings the sum closer to the target.
    """
    ends, rows, shift = [], sized.join(wanted, sized.source.eqNullSafe(wanted._source)).drop("_source"), HASH_BITS
    while shift > 0:
        shift = max(0, shift - BUCKET_BITS)
        counts = (rows.withColumn("bucket", F.shiftright("place", shift)).groupBy("source", "bucket")
                  .agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"),
                       F.first("wanted").alias("wanted")))
        so_far = Window.partitionBy("source").orderBy("bucket")
        cut = (counts.withColumn("below", F.sum("words").over(so_far) - F.col("words"))
               .where("below <= wanted AND wanted < below + words")
               .withColumn("wanted", F.col("wanted") - F.col("below")))
        cut = stage(cut.select("source", "bucket", "first", "last", "words", "wanted"), "mix-boundary")
        single = cut.where("first = last")
        ends.append(single.select("source", F.when(F.col("wanted") * 2 > F.col("words"), F.col("last"))
                                  .otherwise(F.col("last") - 1).alias("last")))
        open_cut = cut.where("first < last").select(F.col("source").alias("_source"), "bucket", "wanted")
        if open_cut.isEmpty():
            break
        inside = sized.source.eqNullSafe(open_cut._source) & (F.shiftright(sized.place, shift) == open_cut.bucket)
        rows = sized.join(open_cut, inside).drop("_source", "bucket")
    found = ends[0]
    for more in ends[1:]:
        found = found.unionByName(more)
    return found


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns the rows and columns of ``docs`` plus ``size`` (its words),
    ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``), which
    replace columns of those names. A source's words, repeats counted, miss its
    target by at most half a document. A null text has no words; documents
    without a source form one source. Rows equal in id and text share a place
    and are taken alike. The same rows and seed give the same mix.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)
    docs = docs.drop("size", "source_size", "target", "copies").withColumns({"size": word_count(F.col("text")), "_place": place})
    sized = stage(docs.select("source", "size", F.col("_place").alias("place")), "mix-sizes")
    targets = stage(source_targets(sized, weights, max_repeats), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = (F.col("target") - whole * F.col("source_size")).alias("wanted")
    wanted = targets.select(F.col("source").alias("_source"), part).where("wanted > 0")
    ends = _boundaries(sized, wanted).withColumnRenamed("source", "_end_source")
    plan = (targets.join(ends, targets.source.eqNullSafe(ends._end_source), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", whole.alias("_whole"), F.col("last").alias("_last")))
    more = F.when(F.col("_place") <= F.col("_last"), 1).otherwise(0)
    return (docs.join(plan, docs.source.eqNullSafe(plan._source))
            .withColumn("copies", (F.col("_whole") + more).cast("int")).drop("_source", "_whole", "_last", "_place"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs``, all its columns unchanged, as many times as the mix takes it."""
    taken = mix(aside(docs), **options).where("copies > 0")
    return restored(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)
