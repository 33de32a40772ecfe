"""Held-out accuracy of language identification on the documents table."""

import os

import numpy as np
import pyarrow as pa

from spanforge.llm import language


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "n_chars")
    rows = language.run_identify_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    long = [r for r in rows if r.n_chars >= 100]
    assert sum(r.lang == r.lang_pred for r in long) >= 0.97 * len(long) and len(long) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_labels(spark):
    texts = [None, "", "123 %&", "the same old text", "xyz " * 100_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, score string")
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}
    model = language.train(["abc abd"] * 20 + ["xyz xyw"] * 20, ["a"] * 20 + ["x"] * 20)
    got = [r.lang_pred for r in language.identify_languages(docs, model).orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3 and got[4] == "x"
    assert language.labelled_sample(docs.limit(0).withColumn("lang", docs.text)) == []


def test_other_texts_have_no_say(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = [r for r in docs.where("lang is not null").select("text", "lang").limit(400).collect() if r.text]
    model = language.train([r.text for r in rows], [r.lang for r in rows], epochs=3)
    texts = [" ".join(r.text.split()[:n]) for r in rows for n in (1, 2, 5)] + ["a", "ab", ""]
    together = model.probabilities(pa.array(texts))
    alone = np.concatenate([model.probabilities(pa.array([t])) for t in texts])
    assert np.abs(together - alone).max() < 1e-6
