"""Upkeep of the streamed span table, and traces assembled from the stream."""

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

import support as S
from spanforge import schemas
from spanforge.sources.tables import Tables
from spanforge.streaming import assembly, jobs, upkeep


def _columns(df):
    return S.spark_rows(df.select(*schemas.SPAN_LOG_COLUMNS))


def test_upkeep_splits_the_log_and_adds_up(spark, scratch):
    t = Tables(spark, S.data_dir("odd"))
    raw, log = t.span_log(), t.query_log()
    early, late = raw.where("pmod(hash(span_id), 3) > 0"), raw.where("pmod(hash(span_id), 3) = 0")
    early.repartition(12).write.parquet(f"{scratch}/in/a")

    def start():
        stream = jobs.file_stream(spark, f"{scratch}/in/*", schemas.SPAN_LOG, max_files=3)
        jobs.start_ingest_span_stream(stream, f"{scratch}/table", f"{scratch}/ck", available_now=True)

    start()
    spans = upkeep.MaintainedSpans(spark, f"{scratch}/table", f"{scratch}/upkeep")
    assert _columns(spans.table()) == _columns(early)

    first = dt.datetime(2026, 3, 12)
    assert spans.maintain(log, first, days=0)
    gone = upkeep.expired_traces(early, log, first)
    assert gone.count() > 0
    assert _columns(spans.table()) == _columns(early.join(gone, "trace_id", "left_anti"))
    assert S.spark_rows(spans.totals()) == S.spark_rows(upkeep.hourly_totals(early.join(gone, "trace_id", "left_semi")))
    files = spans.table().inputFiles()
    assert len(files) < len(spark.read.parquet(f"{scratch}/table").inputFiles())
    before = S.spark_rows(spans.totals())
    assert not spans.maintain(log, first, days=0)
    assert spans.table().inputFiles() == files and S.spark_rows(spans.totals()) == before

    # Spans that arrive later are visible at once; a later run takes out more, and nothing is lost.
    held = spans.table()
    rows = _columns(held)
    late.repartition(4).write.parquet(f"{scratch}/in/b")
    start()
    assert _columns(spans.table()) == sorted(rows + _columns(late), key=repr)
    assert spans.maintain(log, dt.datetime(2026, 3, 26), days=0)
    assert spans.totals().agg(F.sum("spans")).first()[0] + spans.table().count() == raw.count()
    assert _columns(held) == rows


def test_upkeep_keeps_failed_traces(spark):
    # Made-up rows: a trace is kept only for a failure of its own query, host and seconds.
    s = 1_000_000

    def span(trace, host, query, start, finish):
        return host, trace, Decimal(1), Decimal(0), "query", start, finish, None, {"clickhouse.query_id": query}

    spans = spark.createDataFrame([
        span("kept", "a", "q", 10 * s + 900, 12 * s), span("other host", "b", "q", 10 * s, 12 * s),
        span("too early", "a", "q", 11 * s, 12 * s), span("other text", "a", "Q", 10 * s, 12 * s),
        span("still going", "b", "x", 10 * s, 12 * s), span("still going", "b", "x", 10 * s, 99 * s),
    ], schemas.SPAN_LOG)
    at = dt.datetime(1970, 1, 1, 0, 0, 10, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([("q", "", 4, at, None, "a", "", 0), ("q", "", 2, at, None, "b", "", 0)], schemas.QUERY_LOG)
    gone = upkeep.expired_traces(spans, log, dt.datetime(1970, 1, 1, 0, 1))
    assert {r[0] for r in gone.collect()} == {"other host", "too early", "other text"}


def test_traces_assembled_in_any_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(assembly, "GATHER", 2)
    raw = Tables(spark, S.data_dir("odd")).span_log()
    want = S.duck_rows(S.duck(S.data_dir("odd")), assembly.ASSEMBLED_TRACES_SQL)
    traces = assembly.AssembledTraces(spark, f"{scratch}/traces", quiet_seconds=3600)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=5)
    traces.add("s", 0, parts[0])
    assert traces.table().count() == 0  # nothing is quiet yet
    traces.settle(0)
    assert traces.table().count() == parts[0].select("trace_id").distinct().count()
    for batch_id in (1, 1, 2):  # one batch runs twice
        traces.add("s", batch_id, parts[batch_id])
        traces.settle(0)
    assert len(os.listdir(f"{scratch}/traces/records")) > len(traces._manifest()[1]["records"])
    got = S.spark_rows(traces.table())
    assert got == want, S.diff(got, want)


def test_traces_are_written_while_the_stream_is_idle(spark, scratch):
    raw = Tables(spark, S.data_dir("sf0.001")).span_log().limit(50)
    os.makedirs(f"{scratch}/in")
    raw.coalesce(1).write.parquet(f"{scratch}/in/a")
    traces = assembly.AssembledTraces(spark, f"{scratch}/traces", quiet_seconds=1)
    stream = jobs.file_stream(spark, f"{scratch}/in/*", schemas.SPAN_LOG)
    query = assembly.start_assemble_traces_stream(stream, traces, f"{scratch}/ck", trigger_ms=200)
    try:
        deadline = time.time() + 90
        while traces.table().count() == 0 and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert traces.table().select(F.sum(F.size("spans"))).first()[0] > 0
