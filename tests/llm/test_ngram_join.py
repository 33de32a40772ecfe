"""The n-gram similarity join against all pairs compared in plain Python."""

import os
import random
import re

import pytest

from spanforge.llm import ngram_join

WORD = re.compile("[^\x20\x09-\x0D]+")


def classes(rows, words, percent):
    """Smallest id that links reach, comparing every pair of documents."""
    sets = {}
    for doc, text in rows:
        found = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets[doc] = grams or ({tuple(found)} if found else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                if 100 * len(x & y) >= percent * len(x | y):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def made_up_rows():
    """Random word salads with edited copies, short texts and empty ones."""
    rng = random.Random(4)
    vocabulary = [f"W{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "two words"), (5, " \n\t"), (6, "two  words")]
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 90, 400]))
        for _ in range(rng.choice([1, 3, 25])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(text)))
    return rows


@pytest.mark.parametrize("tile", [ngram_join.TILE_SHINGLES, 2000])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", tile)
    monkeypatch.setattr(ngram_join, "BUCKET_ROWS", 4096 if tile > 2000 else 8)
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, cluster int")
    for words, percent in ((4, 85), (5, 80)):
        got = ngram_join.similar_documents(docs, words, percent / 100).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == classes(rows, words, percent)


def test_documents_table_equals_all_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = ngram_join.run_similar_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == classes(rows, 4, 85)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (2, "a b c"), (2, "x y z"), (3, "x y z"), (None, "x y z"), (None, None), (4, None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.n_shingles) == [(0, 1), (1, 1), (2, 1), (2, 1), (3, 1)]
    assert {(r.doc_id, r.component_id) for r in got if not r.n_shingles} == {(None, None), (4, 4)}
