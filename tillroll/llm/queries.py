"""Each corpus operator applied to the stored tables: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    fill_in_middle,
    language,
    line_dedup,
    mixing,
    neighbours,
    packing,
    personal_data,
    secret_scan,
    simhash,
    topk,
    toxicity,
)
from tillroll.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """The document's part in a split of all documents into ``folds``, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most three differing bits a link."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its token ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), size=2048)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses to repeated-line removal, and the digest of what is left."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document, with the size and target of its source."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest are marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    samples = language.learn_samples(docs.where(_fold(3) != 1))
    found = language.identify(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def exact_top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector by integer inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labelled ones; the rest are marked as held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what its form gives away, and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    forms = list(personal_data.FORMS)
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in forms),
                        F.sha2(personal_data.span_list(forms).cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_list([*forms, "id"]).alias("spans"))


def middle_filling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut into a fill-in-the-middle example, with digests of the example and of the text read back."""
    made = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       *(F.sha2(F.col(text).cast("binary"), 256).alias(f"{text}_sha256") for text in ("output", "restored")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of what its form gives away, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    forms = list(secret_scan.FORMS)
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in forms),
                        F.sha2(secret_scan.span_list(forms).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_list([*forms, "random"]).alias("spans"))
