"""The operators applied to a folder of tables, with production parameters.

Each function takes (spark, tables_dir), reads whole tables and returns one
row per document or vector, or one per leak. Models are learned from a fold of
the labelled rows that a hash of doc_id picks; ``held_out`` marks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepath.llm import (
    decontaminate,
    language,
    likelihood,
    mixing,
    nearest,
    ngram_join,
    pivots,
    quality,
    secrets,
    token_counts,
    toxicity,
)
from ratepath.session import read_table, scratch_path
from ratepath.sources.store import materialize

BASE_KINDS = ("assign", "access", "hex")


def held_out(folds: int, fold: int) -> Column:
    """Whether a hash of doc_id puts a document in the fold that no model
    learns from; false without doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return pivots.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(4, 2))
    profiles = language.learn_profiles(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under an n-gram model and under
    its words alone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = likelihood.score_texts(docs, ~held_out(10, 0))
    return scored.select(
        "doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark passage, with the passage."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, benchmark)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(3, 1).alias("held_out"))
    good = read_table(spark, tables_dir, "labels").where(~held_out(3, 1) & (F.col("quality") == 1)).select("doc_id")
    model = quality.learn_quality(docs.where("not held_out"), good)
    return quality.score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, with the sentences that make it so."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(5, 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5, 0))
    model = toxicity.learn_toxicity(labels, docs)
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted", "offending")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = {f"n_{k}": (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in BASE_KINDS}
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.withColumns(counts).select(
        "doc_id",
        *counts,
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of subword tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(materialize(sized, scratch_path(spark, "sizes")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their
    five-word shingles."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
