"""From a raw documents table to a shuffled training corpus, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that takes what the stage
before it kept. ``run`` writes every stage's result to the session's shared folder and
reads it again for the next, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import decontaminate, line_quality, mixing, ngram_join, shuffle_shards
from spanforge.llm.columns import beside
from spanforge.operators.lookup import small_side
from spanforge.session import work_dir

#: What the stages work on. Other columns of a table are handed through.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def hands_through(stage: Stage) -> Stage:
    """``stage`` for tables with further columns, whatever they are called."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        return beside(docs, others, lambda rows: stage(spark, rows, data_dir))

    return run


@hands_through
def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a source repeats everywhere."""
    return line_quality.clean_documents(docs, host="source").withColumn("n_chars", F.length("text").cast("long"))


@hands_through
def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class that shares four fifths of its five-word shingles."""
    return ngram_join.one_per_class(docs)


@hands_through
def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontaminate.benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(small_side(leaks), F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti")


@hands_through
def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic outweighs the others too far."""
    dimensions = ["source", "lang", "topic"]
    weights = mixing.mixing_probabilities(mixing.with_tokens_and_topic(docs, keep_text=False), dimensions)
    return mixing.draw(mixing.with_tokens_and_topic(docs), weights, dimensions).where("sampled").select(docs.columns)


@hands_through
def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 shards; adds ``shard`` and ``slot``."""
    return shuffle_shards.shuffled_shards(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing to target weights", mixture),
    ("sharding", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the sharded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
