"""Planted benchmark passages are found in spite of changed words; other texts are not."""

import itertools
import random

import pytest

from spanforge.llm import decontaminate


def test_planted_passages(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [rng.choices(vocabulary, k=k) for k in (14, 30, 60, 200, 12, 3)] + [[]]
    rows, expected = [(0, None), (1, ""), (2, " ".join(items[5]))], set()
    for i in range(200):
        text = rng.choices(vocabulary, k=rng.choice([20, 400]))
        if i % 2:
            item = rng.randrange(5)
            passage = [w.upper() for w in items[item]]
            for start in range(rng.randrange(9), len(passage), 10):
                passage[start] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = passage
            expected.add((len(rows), item))
        rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    for size in (decontaminate.PASS_WORDS, 50):
        monkeypatch.setattr(decontaminate, "PASS_WORDS", size)
        got = decontaminate.benchmark_overlaps(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
        assert all(r.n_equal >= 0.75 * r.n_words for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(docs, none).count() == 0
    some = spark.createDataFrame([(None, None), (1, "a b")], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(docs, some).count() == 0


@pytest.mark.parametrize("length", [11, 12, 13])
def test_masks_hit_every_allowed_pattern_of_changes(length):
    changes = int((1 - decontaminate.MIN_EQUAL) * length)
    places = [
        {start + i for i, used in enumerate(mask) if used == "1"}
        for mask in decontaminate.MASKS
        for start in range(length - len(mask) + 1)
    ]
    for changed in itertools.combinations(range(length), changes):
        assert any(place.isdisjoint(changed) for place in places), changed


def test_short_items_are_found_word_for_word(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = [(n, " ".join(words[n : 2 * n])) for n in range(4, 13)]
    rows = [(n, f"a b {text.upper()} c") for n, text in benchmark]
    rows += [(100 + n, f"a b {text} c".replace(f"w{n + 1} ", "changed ")) for n, text in benchmark]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect() if r.n_equal == r.n_words} >= {(n, n) for n, _ in benchmark}
    assert {r.doc_id for r in got.collect() if r.doc_id > 100} == {111, 112}
