"""Every stage of the corpus pipeline works on what the one before it kept."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from spanforge.llm import decontaminate


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, data_dir).persist()
        assert 0 < got.count() <= docs.count()
        assert got.columns == docs.columns + (["shard", "slot"] if name == "sharding" else [])
        assert got.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        if name == "benchmark decontamination":
            assert decontaminate.benchmark_overlaps(got, benchmark).count() == 0
        docs = got
    assert docs.where("text is null or n_chars <> length(text)").count() == 0


def test_empty_table(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0
