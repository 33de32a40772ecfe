"""The word model against plain Python counts, and its gain on held-out documents."""

import math
import os
import random
from collections import Counter, defaultdict

from spanforge.llm import kneser_ney


def discounts(counts):
    n = [0] + [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    y = n[1] / max(n[1] + 2 * n[2], 1)
    raw = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k / 2 for k in (1, 2, 3)]
    return [0] + [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]


def plain_scores(train, texts):
    """Modified Kneser-Ney with dictionaries."""
    pairs, kinds, after, words = Counter(), Counter(), defaultdict(list), set()
    for t in train:
        row = t.lower().split() + ["</s>"]
        pairs.update(zip(["<s>"] + row, row))
        words.update(row)
    for (a, b), c in pairs.items():
        kinds[b] += 1
        after[a].append(c)
    d2, d1 = discounts(pairs.values()), discounts(kinds.values())
    unseen = sum(d1[min(k, 3)] for k in kinds.values()) / len(pairs)
    for t in texts:
        row, total = t.lower().split() + ["</s>"], 0.0
        for a, b in zip(["<s>"] + row, row):
            low = max(kinds[b] - d1[min(kinds[b], 3)], 0) / len(pairs) + unseen / (len(words) + 1)
            if a in after:
                c = pairs[a, b]
                low = (max(c - d2[min(c, 3)], 0) + low * sum(d2[min(x, 3)] for x in after[a])) / sum(after[a])
            total += math.log10(low)
        yield total


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "RANGE_BYTES", 3000)
    monkeypatch.setattr(kneser_ney, "CHUNK_TOKENS", 500)
    rng = random.Random(8)
    texts = ["", "A"] + [" ".join(f"W{int(rng.expovariate(0.05))}" for _ in range(rng.choice([1, 9, 60]))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = kneser_ney.train(docs.where("doc_id % 5 > 0"))
    got = {r.doc_id: r for r in kneser_ney.score(docs, model).collect()}
    for i, expected in enumerate(plain_scores([t for i, t in enumerate(texts) if i % 5], texts)):
        assert abs(got[i].score - expected) < 1e-6 * max(1, abs(expected))
    assert model.total == sum(len(t.split()) + 1 for i, t in enumerate(texts) if i % 5)


def test_beats_single_words_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = kneser_ney.run_score_documents(spark, folder).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    model = kneser_ney.train(docs.limit(0))
    got = {r.doc_id: r for r in kneser_ney.score(docs, model).collect()}
    assert (got[1].n_tokens, got[2].n_tokens, got[2].n_known) == (1, 3, 0)
