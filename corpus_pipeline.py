"""Turn a table of documents into token ids for training, stage by stage.

Every stage works on all documents that the one before it kept, and its result is
written to the shared folder before the next one starts, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import bpe, decontamination, exact_dedup, jaccard_join, language_id, queries
from casewatch.llm.scratch import written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a single letter."""
    found = language_id.predict_language(F.col("text"), language_id.fit_profiles(docs))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.filter(~F.col("found.language").eqNullSafe(language_id.UNKNOWN)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose members share 80% of their runs of five words."""
    return jaccard_join.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.contamination(F.col("text"), queries.read(spark, sf_dir, "benchmark"))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.filter(~decontamination.is_contaminated(F.col("found"))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id, n_tokens, ids``."""
    ids = bpe.encode_text(F.col("text"), queries.default_tokenizer())
    return docs.select("doc_id", ids.alias("ids")).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
