"""Stages and operators hand through columns whose names they use themselves."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from spanforge.llm import shuffle_shards

NAMES = ["_id", "_kept", "_lines", "_source", "_row", "_bucket", "_place", "_start", "leak", "topic", "tokens",
         "probability", "sampled", "print", "host", "set_aside", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    """The documents with one extra column for each name, its value made up from the id."""
    plain = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return plain.selectExpr("*", *(f"concat('{n} ', doc_id) AS `{n}`" for n in NAMES))


def check(got, docs, added):
    assert got.columns == docs.columns + added
    rows = got.selectExpr("doc_id", *(f"`{n}`" for n in NAMES)).collect()
    assert rows
    assert all(tuple(r)[1:] == tuple(f"{n} {r.doc_id}" for n in NAMES) for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages(spark, docs, name, stage):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    check(stage(spark, docs, data_dir), docs, ["shard", "slot"] if name == "sharding" else [])


def test_sharding_replaces_its_own_columns(docs):
    check(shuffle_shards.shuffled_shards(docs.withColumn("slot", docs.doc_id)), docs, ["shard", "slot"])
