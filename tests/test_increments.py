"""The trace store: any split into loads gives the same tables, and untouched parts stay."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import support as S
from spanforge import schemas
from spanforge.plans import increments, spanlog, traces
from spanforge.sources.tables import Tables


def test_any_split_gives_the_same_store(spark, scratch):
    t = Tables(spark, S.data_dir("odd"))
    raw, log = t.span_log(), t.query_log()
    clean = spanlog.dedupe_span_log(raw.where(F.size(spanlog.span_reasons()) == 0)).drop("copies")
    table = S.spark_rows(traces.attribute_spans(clean, log, t.nodes()))
    roots = S.spark_rows(traces.root_queries(traces.attribute_spans(clean, log, t.nodes())))
    whole = increments.TraceTableStore(spark, f"{scratch}/whole", t.nodes(), clean=True)
    assert whole.merge("all", raw, log)
    split = increments.TraceTableStore(spark, f"{scratch}/split", t.nodes(), clean=True)
    for i, (spans, queries) in enumerate(zip(raw.randomSplit([1.0] * 3, seed=3), log.randomSplit([1.0] * 3, seed=4))):
        assert split.merge(f"load {i}", spans, queries)
        assert not split.merge(f"load {i}", spans, queries)
    counts = S.spark_rows(whole.reconcile())
    assert all(r.received == r.quarantined + r.repeated + r.stored for r in whole.reconcile().collect())
    assert S.spark_rows(split.reconcile()) == counts
    for store in (whole, split):
        assert S.spark_rows(store.table()) == table
        assert S.spark_rows(store.roots()) == roots
        assert store.quarantine().count() == raw.where(F.size(spanlog.span_reasons()) > 0).count()


def made_up_span(number, day, query_id):
    start = int(dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    trace = f"{number:08x}-0000-0000-0000-000000000000"
    return ("a", trace, Decimal(number), Decimal(0), "query", start, start + 1000, dt.date(2026, 3, day), {"clickhouse.query_id": query_id})


def made_up_query(day, hour, query_id, initial):
    time = dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    return (query_id, initial, 2, time, time.date(), "a", "SELECT 1", 5)


@pytest.fixture()
def store(spark, scratch):
    nodes = spark.createDataFrame([("a", "01", "01", "c")], "hostname string, shard string, replica string, cluster string")
    return increments.TraceTableStore(spark, f"{scratch}/store", nodes)


def load(spark, store, name, spans, queries):
    assert store.merge(name, spark.createDataFrame(spans, schemas.SPAN_LOG), spark.createDataFrame(queries, schemas.QUERY_LOG))


def initial_ids(store):
    rows = store.table().select("SpanId", F.col("ResourceAttributes")["clickhouse.initial_query_id"]).collect()
    return {int(r[0], 16): r[1] for r in rows}


def parts(store):
    return {increments._day_and_load(part) for part in store._manifest()[1]["trace"]}


def test_only_parts_with_changed_spans_are_written_anew(spark, store):
    spans = [made_up_span(1, 20, "q"), made_up_span(2, 22, "q"), made_up_span(3, 24, "q"), made_up_span(4, 24, "other")]
    load(spark, store, "first", spans, [made_up_query(25, 1, "q", "late")])
    before = parts(store)
    assert initial_ids(store) == {1: "late", 2: "late", 3: "late", 4: None}
    # Between the second and the third span: the first two now match it, the others keep what they have.
    load(spark, store, "second", [], [made_up_query(23, 1, "q", "early")])
    after = parts(store)
    assert initial_ids(store) == {1: "early", 2: "early", 3: "late", 4: None}
    assert {day for day, _ in before - after} == {"2026-03-20", "2026-03-22"}
    # After every match so far, and of an unknown query: nothing is written.
    load(spark, store, "third", [], [made_up_query(26, 1, "q", "too late"), made_up_query(26, 1, "unknown", "x")])
    assert parts(store) == after


def test_many_small_loads_are_gathered(spark, store, monkeypatch):
    monkeypatch.setattr(increments, "MAX_PARTS", 3)
    for i in range(1, 6):
        load(spark, store, f"load {i}", [made_up_span(i, 20, "q")], [])
    assert set(initial_ids(store)) == {1, 2, 3, 4, 5}
    assert len(parts(store)) <= 3
