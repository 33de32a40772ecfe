"""Shards keep every row once, with equal counts and gapless slots."""

from collections import Counter

from spanforge.llm import shuffle_shards


def test_every_row_once_and_counts_equal(spark, monkeypatch):
    monkeypatch.setattr(shuffle_shards, "BUCKET_BYTES", 4000)
    rows = [(i // 2, None if i % 7 == 0 else "same text", i % 3) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    got = shuffle_shards.shuffled_shards(docs, 16).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = {len(v) for v in slots.values()}
    assert max(sizes) - min(sizes) <= 1
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.slot, r.shard))]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 0.4 * len(order) < rising < 0.6 * len(order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shuffle_shards.shuffled_shards(docs).count() == 0
