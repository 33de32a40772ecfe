"""Hard negatives against every pair scored in plain Python."""

import math
import random

import pytest

from spanforge.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, text string"


def expected(rows, every, positives, negatives, percent):
    whole = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label, _ in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = set()
    for a, (own, x) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, label) for i, (label, y) in whole.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == own][:positives]:
            fit = [r for r in scored if r[2] != own and percent * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            out |= {(a, p, rank + 1, i, -s, -n) for rank, (n, i, _) in enumerate(fit)}
    return out


def made_up_rows(size, length, seed):
    """Clustered vectors of few distinct values, so that scores tie, and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.randrange(-4, 5) / 8 for _ in range(length)] for _ in range(6)]
    rows = [(0, [0.5] * length, 1, None), (7, None, 1, ""), (14, [0.5] * length, None, ""), (21, [], 2, "")]
    rows += [(28, [math.nan] * length, 1, ""), (35, [math.inf] * length, 1, ""), (42, [None] * length, 1, "")]
    for i in range(50, size):
        centre = rng.choice(centres)
        rows.append((i, [x + rng.choice([0, 0, 0.125]) for x in centre], rng.randrange(4), "text"))
    return rows


@pytest.mark.parametrize("size, length, anchor_block", [(700, 64, 16384), (400, 5, 9), (300, 1, 16384)])
def test_matches_all_pairs(spark, size, length, anchor_block):
    rows = made_up_rows(size, length, size)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, every=10, anchor_block=anchor_block).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, 10, 5, 5, 80)
    assert found


def test_repeated_ids_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty).collect() == []
    rows = made_up_rows(300, 8, 1)
    again = rows + rows[50:90] + [(rows[60][0], rows[60][1], 9, "larger label")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(again, SCHEMA), every=10).collect()
    assert {tuple(r) for r in found} == expected(rows, 10, 5, 5, 80)
