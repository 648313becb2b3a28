"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it kept. All but the last return documents with
all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import exact_dedup, language_id, ngram_join, sequence_packing, source_mixing
from opslake.sources.scratch import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised; the model learns from the labelled ones."""
    return language_id.in_known_language(docs, language_id.fit(docs.where(~language_id.held_out())))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the smallest doc_id, null being the largest.

    A null text is an empty one. Of rows that repeat that doc_id with an equal text, one stays.
    """
    found = stored(exact_dedup.exact_duplicates(docs))
    keys = (F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    repeated = stored(found.where("NOT kept AND doc_id <=> keep_id").select(*keys).distinct())
    same = F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_text"))
    kept = docs.select(F.struct("*").alias("doc"), F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("digest")).join(
        found.where("kept").select(*keys), same, "left_semi")
    if not repeated.isEmpty():
        one_each = kept.join(repeated, same, "left_semi").dropDuplicates(["digest"])
        kept = kept.join(repeated, same, "left_anti").unionByName(one_each)
    return kept.select("doc.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id, null being the largest.

    Documents are told apart by doc_id and text, so different texts under one doc_id are
    judged each by itself. Texts without a word have no copies and stay.
    """
    key = F.xxhash64("doc_id", "text")
    ids = stored(docs.select(key.alias("key"), "doc_id"))
    groups = ngram_join.linked_documents(docs.select(key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), "component_id")
    kept = ids.join(groups, "key").groupBy("component_id").agg(
        F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("kept_key"))
    return docs.join(kept, key == kept.kept_key, "left_semi")


def balanced_sample(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that tokens follow the target shares by source, language and topic."""
    return source_mixing.drawn_documents(docs).where("drawn").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return sequence_packing.packed_sequences(docs, sequence_packing.read_ranks())


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", one_of_near_copies),
    ("source mixing", balanced_sample),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
