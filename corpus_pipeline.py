"""Cleans a document corpus for training a language model and encodes it.

Each stage takes the documents that the stage before left and returns a table, which is
written to the cluster's shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizgleaner.llm import bpe_words, decontamination, jobs, quality_votes, secret_formats, simhash_anchors
from bizgleaner.operators.relational import reuse


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that labelled neighbours vote for."""
    voters = jobs.quality_voters(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_votes.score_quality(docs, voters)
    return scored.where(F.col("quality_score") >= jobs.GOOD).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_anchors.keep_first_copies(docs).select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.col("n_hit") == 0).select(*docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    redacted = secret_formats.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe_words.encode_documents(docs, bpe_words.vocabulary_path())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", redacted_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = reuse(stage(spark, docs, folder), f"corpus-{name}")
    return docs
