"""Hand-worked cases: one small trace and three users' latest states."""

import datetime as dt
from decimal import Decimal

import pytest

from spanforge import schemas
from spanforge.plans import sessions as SE
from spanforge.plans import structure, traces

T0 = dt.datetime(2024, 1, 30, 12, 0, 0)
AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)
TRACE = "5b8efff7-98a0-4f3c-9a0e-3d1b6b6f2c11"  # made up for the test
MAX_ID = 2**64 - 1


def us(seconds: float) -> int:
    return int((T0 - EPOCH).total_seconds() * 1_000_000) + round(seconds * 1_000_000)


def span(sid, parent, op, start, finish, attrs):
    f = us(finish)
    return ("wrk-01", TRACE, Decimal(sid), Decimal(parent), op, us(start), f,
            (EPOCH + dt.timedelta(microseconds=f)).date(), attrs)


@pytest.fixture()
def golden(spark):
    raw = spark.createDataFrame(
        [
            span(1, 0, "query", 0.1, 2.5, {"clickhouse.query_id": "root"}),
            span(2, 1, "query", 1.0, 1.9, {"clickhouse.query_id": "sub-a"}),
            span(3, 1, "query", 1.2, 1.8, {"clickhouse.query_id": "sub-b"}),
            span(4, 2, "read", 1.100999, 1.3, {"clickhouse.query_id": "sub-a", "server.address": "stale"}),
            span(MAX_ID, 99, "write", 2.0, 2.0, {}),
        ],
        schemas.SPAN_LOG,
    )

    def q(qid, init, typ, sec):
        t = T0 + dt.timedelta(seconds=sec)
        return (qid, init, typ, t, t.date(), "wrk-01", "SELECT 1", 0)

    qlog = spark.createDataFrame(
        [q("root", "root", 1, 0), q("root", "root", 2, 2), q("sub-a", "root", 2, 1),
         q("sub-a", "other", 2, 60), q("sub-b", "root", 2, 1)],
        schemas.QUERY_LOG,
    )
    nodes = spark.createDataFrame(
        [(f"wrk-0{i}", "0" + str((i + 1) // 2), "0" + str(2 - i % 2), "c") for i in range(1, 5)],
        schemas.NODES,
    )
    return raw, qlog, nodes


def test_attribution(golden):
    raw, qlog, nodes = golden
    rows = traces.attribute_spans(raw, qlog, nodes, AS_OF).collect()
    assert len(rows) == 5
    by_id = {r.SpanId: r for r in rows}
    with_initial = [r.SpanId for r in rows if "clickhouse.initial_query_id" in r.ResourceAttributes]
    assert with_initial == ["0000000000000002"]
    assert by_id["0000000000000002"].ResourceAttributes["clickhouse.initial_query_id"] == "root"
    four = by_id["0000000000000004"]
    assert four.Timestamp == T0 + dt.timedelta(seconds=1.1)
    assert four.Duration == pytest.approx(199.001)
    assert four.ResourceAttributes["server.address"] == "wrk-01"
    assert by_id["ffffffffffffffff"].ParentSpanId == "0000000000000063"
    assert by_id["0000000000000001"].ParentSpanId == ""
    assert {r.Shard for r in rows} == {"1"}


def test_root_index_and_detail(golden):
    raw, qlog, nodes = golden
    trace = traces.attribute_spans(raw, qlog, nodes, AS_OF)
    roots = traces.root_queries(trace)
    assert sorted(r.query_id for r in roots.collect()) == ["root", "sub-b"]
    detail = [r.spanID for r in traces.trace_detail(trace, "root").collect()]
    assert detail == ["0000000000000001", "0000000000000002", "0000000000000004",
                      "0000000000000003", "ffffffffffffffff"]
    assert traces.trace_detail(trace, "no-such-query").count() == 0
    bounds = traces.query_time_bounds(roots, "no-such-query").collect()
    assert len(bounds) == 1 and bounds[0].trace_start is None and bounds[0].trace_end is None


def test_span_tree(golden):
    raw, _, _ = golden
    rows = {int(r.span_id): r for r in structure.span_tree(raw).collect()}
    assert [rows[i].depth for i in (1, 2, 4, 3, MAX_ID)] == [0, 1, 2, 1, 0]
    assert rows[MAX_ID].is_orphan and not rows[1].is_orphan
    assert rows[4].path == ["0000000000000001", "0000000000000002", "0000000000000004"]


def test_span_tree_cycles(spark):
    # made-up spans: 10 -> 11 -> 10 is a cycle, 12 hangs below it, 13 is a root
    rows = [span(10, 11, "a", 0, 1, None), span(11, 10, "b", 0, 1, None),
            span(12, 11, "c", 0, 1, None), span(13, 0, "d", 0, 1, None)]
    raw = spark.createDataFrame(rows, schemas.SPAN_LOG)
    got = {int(r.span_id): r for r in structure.span_tree(raw).collect()}
    for i in (10, 11, 12):
        assert got[i].depth is None and got[i].path is None and got[i].is_orphan is False
    assert got[13].depth == 0
    broken = structure.broken_traces(raw).collect()
    assert broken[0].cyclic == 3 and broken[0].roots == 1


def test_latest_state(spark):
    def s(user, hhmm, sid, clicks, platform):
        h, m = hhmm
        return ("Fig", user, dt.datetime(2026, 1, 5, h, m), platform, clicks, sid)

    rows = [s("A", (10, 0), "s1", 3, "Bat"), s("A", (10, 1), "s2", 16, "Rat"),
            s("B", (10, 0), "s3", 16, "Rat"), s("B", (10, 1), "s4", 2, "Rat"),
            s("C", (10, 0), "s5", 16, "Bat"), s("C", (10, 0), "s6", 5, "Rat")]
    df = spark.createDataFrame(rows, schemas.SESSIONS)
    got = SE.users_by_latest_state(df).collect()
    assert [(r.user_id, r.total_clicks) for r in got] == [("A", 19)]
