"""Prepare a training corpus: pick readable documents, remove repetition, balance the sources and pack the rest.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the stored tables, and returns a
DataFrame. ``run`` stores each step's result before the next one reads it, so a
lost executor or a restart costs one step at most.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; further
columns, whatever their names, pass through the steps unchanged. No documents
give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, line_dedup, mixing, packing, simhash
from tillroll.llm.columns import aside, restored
from tillroll.session import committed, new_folder, passing_stages, remove_folder
from tillroll.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and name it in ``lang``.

    Texts that are null or without letters go. Repeated rows stay together or go together.
    """
    found = language.identify(aside(docs), language.learn_samples(docs))
    return restored(found.where("NOT rejected").withColumn("lang", F.col("lang_pred")), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share, such as footers, and set ``n_chars`` to what is left.

    All rows stay. Null texts become empty; rows that share an id count as one document.
    """
    kept = restored(line_dedup.drop_repeated_lines(aside(docs)), docs)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null and empty texts are duplicates of each other. Of repeated rows one stays; rows without an id all stay.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words.

    Null and empty texts have no words. Repeated rows are taken alike; a null source is a source of its own.
    """
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, as pieces with their place.

    Null and empty texts give a piece with the end token alone. Every row is packed, repeated ones too.
    """
    return packing.pack(docs)


STAGES = [
    ("language", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply every stage to the stored documents and return the packed pieces.

    A finished run leaves only its result. One that was stopped continues after its
    last finished stage if it is called with the same ``work_dir``; new documents
    need a new one.
    """
    work_dir = work_dir or new_folder(spark, "corpus")
    finished = {int(name.split("-")[1]): name for name in committed(spark, work_dir) if name.startswith("stage-")}
    done = max(finished, default=0)
    docs = spark.read.parquet(f"{work_dir}/{finished[done]}" if done else table_path(tables_dir, "documents"))
    made = []
    for number, (_, step) in list(enumerate(STAGES, 1))[done:]:
        made.append(new_folder(spark, f"{work_dir}/stage-{number}"))
        with passing_stages(spark):
            step(spark, docs, tables_dir).write.mode("errorifexists").parquet(made[-1])
        docs = spark.read.parquet(made[-1])
    for path in made[:-1]:
        remove_folder(spark, path)
    return docs
