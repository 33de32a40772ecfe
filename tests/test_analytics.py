"""Open-ended analytics checked on planted patterns, brute force and bounds."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

import support as S
from spanforge import schemas
from spanforge.plans import analytics, sessions, spanlog
from spanforge.sources.tables import Tables

EPOCH = dt.datetime(1970, 1, 1)


def _us(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds()) * 1_000_000


def _span(i, start, dur_ms, op="read", host="wrk-01", trace=None):
    s = _us(start)
    f = s + int(dur_ms * 1000)
    tid = trace or f"00000000-0000-4000-8000-{i:012d}"  # made-up trace ids
    return (host, tid, Decimal(i + 1), Decimal(0), op, s, f, (EPOCH + dt.timedelta(microseconds=f)).date(), None)


def test_latency_anomaly_is_flagged(spark):
    as_of = dt.datetime(2026, 3, 30)
    rows = []
    for d in range(10):
        for k in range(5):  # history: 10 days x 5 spans at 09:00, 100-104 ms
            rows.append(_span(len(rows), as_of - dt.timedelta(days=10 - d) + dt.timedelta(hours=9, minutes=k), 100 + k))
    slow = len(rows)
    rows.append(_span(slow, as_of - dt.timedelta(hours=15), 5000))  # recent, same hour of day
    normal = len(rows)
    rows.append(_span(normal, as_of - dt.timedelta(hours=15) + dt.timedelta(minutes=5), 102))
    new = len(rows)
    rows.append(_span(new, as_of - dt.timedelta(hours=15), 100, op="never seen before"))
    raw = spark.createDataFrame(rows, schemas.SPAN_LOG)
    got = analytics.span_latency_anomalies(raw, as_of=as_of, min_history=20).orderBy("span_id").collect()
    assert [int(r.span_id) for r in got] == [slow + 1, new + 1]
    assert got[1].direction == "no baseline" and got[1].history_spans == 0 and got[1].z_score is None
    assert got[0].direction == "slow" and 99 < got[0].baseline_ms < 105


def test_forecast_of_a_steady_load_is_the_load(spark):
    as_of = dt.datetime(2026, 3, 30)
    rows = []
    for d in range(1, 8):
        for h in range(24):
            for k in range(3):  # three spans in every hour of the week
                rows.append(_span(len(rows), as_of - dt.timedelta(days=d) + dt.timedelta(hours=h, minutes=k), 5))
    raw = spark.createDataFrame(rows, schemas.SPAN_LOG)
    qlog = spark.createDataFrame([], schemas.QUERY_LOG)
    got = analytics.span_volume_forecast(raw, qlog, as_of=as_of).collect()
    assert len(got) == 24
    assert all(r.spans_forecast == 3.0 and r.queries_forecast == 0.0 for r in got)
    assert sorted(r.hour for r in got)[0] == as_of


def test_trace_shapes_match_brute_force(spark):
    raw = Tables(spark, S.data_dir("sf0.001")).span_log()
    rows = raw.collect()
    by_trace = defaultdict(list)
    for r in rows:
        by_trace[r.trace_id].append(r)
    got = {r.trace_id: r for r in analytics.trace_shapes(raw).collect()}
    assert set(got) == set(by_trace)
    for tid, rs in by_trace.items():
        g = got[tid]
        assert g.spans == len({r.span_id for r in rs})
        assert g.hosts == len({r.hostname for r in rs})
        assert g.query_spans == len({r.span_id for r in rs if r.operation_name == "query"})
        assert math.isclose(g.duration_ms, (max(r.finish_time_us for r in rs) - min(r.start_time_us for r in rs)) / 1000)
    clusters = analytics.trace_shape_clusters(raw)
    assert clusters.count() == len(by_trace)
    assert clusters.filter((F.col("shape_traces") == 1) & F.col("is_outlier")).count() == 0


def test_slow_trace_is_an_outlier_of_its_shape(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [_span(i, start, 100 + i) for i in range(10)] + [_span(10, start, 5000)]
    rows += [_span(11 + i, start, 100, trace="00000000-0000-4000-8000-999999999999") for i in range(3)]  # a rare shape
    got = analytics.trace_shape_clusters(spark.createDataFrame(rows, schemas.SPAN_LOG)).collect()
    assert len(got) == 12 and [r.duration_ms for r in got if r.is_outlier] == [5000.0]
    assert len({r.shape for r in got}) == 2 and len({r.cluster for r in got}) == 3


def test_sampled_volume_bound(spark):
    raw = Tables(spark, S.data_dir("sf0.01")).span_log()
    p = 0.1
    est = spanlog.sampled_span_volume(raw, p).collect()
    total = raw.count()
    sq = sum(r["count"] ** 2 for r in raw.groupBy("trace_id").count().collect())
    s = sum(r.est_spans for r in est)
    assert abs(s - total) <= 3 * math.sqrt((1 - p) / p * sq) + 1 / p
    assert all(abs(r.est_spans * p - round(r.est_spans * p)) < 1e-9 for r in est)


def test_discarded_sample_query_is_described_as_a_span(spark):
    df = sessions.sample_query_discard(spark, Tables(spark, S.data_dir("sf0.001")).sessions())
    rows = df.collect()
    assert df.schema == schemas.SPAN_LOG and len(rows) == 1
    r = rows[0]
    assert r.operation_name == "query" and r.finish_time_us >= r.start_time_us
    assert r.attribute["db.statement"].startswith("SELECT user_id")
