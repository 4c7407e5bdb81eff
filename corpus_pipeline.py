"""Clean a corpus in five stages: language, near copies, benchmark leaks, personal data, mixture.

Each stage takes (spark, docs, folder of the tables) and returns what it kept,
with the columns of ``documents``; ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.decontamination import leaks
from loglake.llm.jaccard_join import similar_documents
from loglake.llm.language_id import UNKNOWN, identify, learn_profiles
from loglake.llm.mixture import mix
from loglake.llm.personal_data import personal_spans, redacted
from loglake.llm.storage import set_apart, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``: the same for repeated rows, another for each text of a doc_id, and never NULL."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language (NULL and empty ones too), and fill in a missing ``lang``."""
    rows, together = set_apart(docs, "doc_id", "text", "lang")
    found = identify(rows, learn_profiles(rows.select("doc_id", "text", "lang"))).where(F.col("lang_pred") != UNKNOWN)
    return together(found.withColumn("lang", F.coalesce("lang", "lang_pred")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies, once.

    Documents that share a doc_id are judged by their texts; one without a
    doc_id stays only if its group has no other.
    """
    rows, together = set_apart(docs, "doc_id", "text")
    rows = _keyed(rows)
    groups = similar_documents(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = rows.select("key", "doc_id").distinct().join(groups, "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key")
    return together(rows.join(first, "key", "left_semi").dropDuplicates(["key"]))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, and no other that has the same doc_id."""
    rows, together = set_apart(docs, "doc_id", "text")
    rows = _keyed(rows)
    quoting = leaks(rows.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return together(rows.join(quoting.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; every document stays."""
    rows, together = set_apart(docs, "text", "n_chars")
    rows = personal_spans(rows).withColumn("text", redacted("text", "spans"))
    return together(rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that no source rules, in random order; NULL is a source like any other."""
    return mix(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmark_leaks", without_leaks),
    ("personal_data", without_personal_data),
    ("mixture", balanced_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
