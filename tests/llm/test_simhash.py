"""SimHash classes against all pairs of fingerprints compared in plain Python."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from spanforge.llm import simhash


def expected_fingerprint(text, words=3):
    found = [w.lower() if w.isascii() else w for w in re.findall("[^\x20\x09-\x0D]+", text or "")]
    runs = [found[i : i + words] for i in range(len(found) - words + 1)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_classes(values, errors):
    """Smallest key that links reach, for ``{key: fingerprint}``."""
    left, classes = dict(values), {}
    for key in sorted(values):
        if key not in left:
            continue
        queue = [key]
        del left[key]
        while queue:
            at = queue.pop()
            classes[at] = key
            near = [k for k, v in left.items() if (v ^ values[at]).bit_count() <= errors]
            queue += near
            for k in near:
                del left[k]
    return classes


def made_up_texts():
    """Random word salads with edited copies, and odd texts."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "one", "ONE", "Two words", "two\nwords", "É x y", "é x y", "a b c", "word " * 70000]
    for _ in range(25):
        base = [f"W{rng.randrange(400)}" for _ in range(rng.choice([5, 60, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts


def test_documents_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("own"))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs.repartition(5)).collect()}
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    classes = expected_classes(prints, 3)
    assert found == {i: (f"{p:016x}", classes[i]) for i, p in prints.items()}


@pytest.mark.parametrize("errors, tile_leaves", [(3, simhash.TILE_LEAVES), (3, 20), (2, 20), (1, 1000)])
def test_links_connect_all_near_fingerprints(spark, errors, tile_leaves):
    rng = random.Random(errors)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(40):  # chains and dense groups of values a few bits apart
        value = rng.getrandbits(64)
        volatile = rng.sample(range(64), rng.choice([6, 30]))
        for _ in range(rng.choice([2, 10, 60])):
            values.add(value)
            for b in rng.sample(volatile, rng.choice([1, 2, errors, errors + 1])):
                value ^= 1 << b
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_fingerprints(table, errors, tile_leaves).collect()
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert {v: find(v) for v in signed} == expected_classes(signed, errors)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    rows = [(None, "a b"), (None, "only this one"), (5, "a b"), (5, "a b"), (3, "A B")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found if r.component_id) == [
        ("3", 3), ("5", 3), ("5", 3), ("None", 3)
    ]
    assert [r.doc_id for r in found if r.component_id is None] == [None]
