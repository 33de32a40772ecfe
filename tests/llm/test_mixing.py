"""Raked weights meet all marginals, and samples follow them."""

import numpy as np

from spanforge.llm import mixing


def sampled(docs, dimensions, **options):
    return mixing.draw(docs, mixing.mixing_probabilities(docs, dimensions, **options), dimensions)


def test_rake_meets_marginals():
    rng = np.random.default_rng(1)
    table = rng.random((5, 4, 3))
    goals = [g / g.sum() for g in (rng.random(n) + 0.2 for n in table.shape)]
    fitted = mixing.rake(table, goals)
    for axis, goal in enumerate(goals):
        others = tuple(i for i in range(3) if i != axis)
        assert np.allclose(fitted.sum(axis=others), goal, atol=1e-7)


def test_sample_follows_targets(spark):
    rows = [(i, "big" if i % 10 else "small", None if i % 3 else "en", "w " * (1 + i % 5), "x") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, probability string")
    docs = mixing.with_tokens_and_topic(docs)
    goals = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, mixing.NONE: 0.4}}
    got = sampled(docs, ["source", "lang"], targets=goals).collect()
    assert len(got) == len(rows)
    total = sum(r.tokens * r.probability for r in got)
    assert abs(sum(r.tokens * r.probability for r in got if r.source == "small") / total - 0.5) < 1e-6
    assert abs(sum(r.tokens * r.probability for r in got if r.lang == "en") / total - 0.6) < 1e-6
    drawn = sum(r.tokens for r in got if r.sampled)
    assert abs(drawn / total - 1) < 0.1


def test_many_values_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_VALUES", 2)
    rows = [(i, f"s{i % 7}", "" if i == 0 else "a b") for i in range(70)] + [(None, None, None)]
    docs = mixing.with_tokens_and_topic(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = sampled(docs, ["source", "topic"]).collect()
    assert len(got) == 71 and all(0 <= r.probability <= 1 for r in got)
    assert all(r.probability > 0 for r in got if r.tokens)
    assert sampled(docs.limit(0), ["source", "topic"]).count() == 0


def test_a_rare_value_does_not_shrink_the_rest(spark):
    rows = [(i, f"s{i % 3}", "de" if i % 4 else "en", 100) for i in range(3000)]
    stray = [(9999, "s0", "xx", 100)]
    for extra in ([], stray):
        docs = spark.createDataFrame(rows + extra, "doc_id long, source string, lang string, tokens long")
        got = sampled(docs, ["source", "lang"]).collect()
        total = sum(r.tokens for r in got)
        assert abs(sum(r.tokens * r.probability for r in got) / total - mixing.KEPT_SHARE) < 1e-3
    assert [r.probability for r in got if r.lang == "xx"] == [1.0]
    half = sampled(docs, ["source", "lang"], keep=0.5).collect()
    assert abs(sum(r.tokens * r.probability for r in half) / total - 0.5) < 1e-3


def test_every_value_keeps_its_own_target(spark, monkeypatch):
    rows = [(i, f"s{i % 300:03}", f"l{i % 7 % 3}", 50 + i % 11) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    goals = {"source": {f"s{i:03}": 2.0 if i > 250 else 1.0 for i in range(300)}}
    tables = []
    for limit in (mixing.MAX_VALUES, 2):
        monkeypatch.setattr(mixing, "MAX_VALUES", limit)
        found = mixing.mixing_probabilities(docs, ["source", "lang"], targets=goals).collect()
        tables.append({(r.source, r.lang): r.probability for r in found})
        drawn = {}
        for r in found:
            drawn[r.source] = drawn.get(r.source, 0) + r.tokens * r.probability
        assert len(drawn) == 300
        assert all(abs(drawn[s] / drawn["s000"] - goal) < 1e-2 for s, goal in goals["source"].items())
    assert all(abs(p - tables[1][k]) < 1e-2 for k, p in tables[0].items())
