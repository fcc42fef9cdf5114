"""The corpus operators applied to whole tables, one job per operator.

Each job takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import (bpe, decontamination, exact_dedup, impact_search, jaccard_join, language_id, line_dedup,
                           ngram_model, repeated_passages, surrogates, web_archive)
from casewatch.plans.workspace import shared_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """The part of a split by document that a row belongs to; rows without id are in none."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    profiles = language_id.fit_profiles(docs.filter(fold_of("doc_id", 3) != 1))
    found = language_id.predict_language(F.col("text"), profiles)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of another one up to white space, and which copy stays."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    found = bpe.round_trip(F.col("text"), tokenizer_file)
    return (read(spark, tables_dir, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ",").cast("binary"), 256)
                    .alias("ids_sha256"),
                    F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return jaccard_join.similar_groups(read(spark, tables_dir, "documents"), size=4, percent=85)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = decontamination.contamination(F.col("text"), read(spark, tables_dir, "benchmark"))
    return (read(spark, tables_dir, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit",
                    F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                    decontamination.is_contaminated(F.col("found")).alias("contaminated")))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand in an earlier one, and what was cut from it."""
    return line_dedup.drop_repeated_lines(read(spark, tables_dir, "documents"))


def with_surrogates(spark: SparkSession, tables_dir: str, key: bytes = b"casewatch") -> DataFrame:
    """Every document with its personal data replaced; give a secret ``key`` to publish the result."""
    return surrogates.replace_entities(read(spark, tables_dir, "documents"), key)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back as one merged index."""
    path = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    web_archive.write_archives(web_archive.mark_revisits(read(spark, tables_dir, "pages")), path)
    return web_archive.capture_histories(web_archive.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured",
        "archive", "offset", "length")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read(spark, tables_dir, "documents")
    scores = ngram_model.score_texts(docs, fold_of("doc_id", 7) != 2)
    held_out = F.coalesce(fold_of("doc_id", 7) == 2, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur elsewhere."""
    cut = repeated_passages.cut_repeated(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", repeated_passages.removed_bytes(F.col("removed")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches for every twentieth vector, by inner product in steps of 1/64."""
    return impact_search.top_matches(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
