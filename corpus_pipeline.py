"""From raw documents to a mixed training corpus, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it lets
through, with the columns of ``docs``; the last one returns them as often as
the mix takes them, with a ``copy`` number. ``run`` applies all stages to the
documents table of a folder and keeps every stage's result as a table under
the checkpoint folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepath.llm import decontaminate, language, mixing, ngram_join, secrets
from ratepath.session import read_table, scratch_path
from ratepath.sources.store import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents without letters or in none of the languages that
    the labelled documents of the corpus are written in."""
    profiles = language.learn_profiles(docs, rows_per_language=None)
    return language.in_known_language(docs, profiles, language.lowest_score(docs, profiles))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of the benchmark table."""
    return decontaminate.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by marks, and correct the text lengths."""
    return _with_length(secrets.redact(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source up to its target share."""
    return _with_length(mixing.mixed_documents(docs))


def _with_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus of the documents table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), scratch_path(spark, f"corpus-{name}"))
    return docs
