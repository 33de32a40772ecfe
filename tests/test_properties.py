"""Properties checked against brute force, exact counts or round trips."""

import math
import random

from pyspark.sql import functions as F

import support as S
from spanforge.operators.asof import asof_forward_join
from spanforge.plans import increments, sessions, spanlog, traces
from spanforge.sources.tables import Tables


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["a", "b", "hot", None]
    left = [(i, rng.choice(keys + ["hot"] * 3), rng.randrange(0, 5000)) for i in range(400)]
    right = [(rng.choice(keys), rng.randrange(0, 5000), rng.choice(["x", "y", None])) for _ in range(300)]
    right += [("hot", t, "z") for _, _, t in left[:20]]  # equal times must match
    ldf = spark.createDataFrame(left, "id long, k string, t long")
    rdf = spark.createDataFrame(right, "k string, t long, p string")
    got = asof_forward_join(
        ldf, rdf, F.col("k"), F.col("t"), F.col("k"), F.col("t"),
        [F.coalesce(F.col("p"), F.lit("")).alias("p")], bucket_us=250,
    ).collect()
    assert len(got) == len(left)
    for row in got:
        cands = sorted((t, p or "") for k, t, p in right if k is not None and k == row.k and t >= row.t)
        want = cands[0] if cands else None
        have = (row.match.time, row.match.p) if row.match else None
        assert have == want, (row, want)


def _brute_depths(edges):
    parent = {n: p for n, p in edges}
    out = {}
    for n in parent:
        seen, path, cur = set(), [], n
        while cur is not None and cur not in seen:
            seen.add(cur)
            path.append(cur)
            cur = parent[cur]
        out[n] = (len(path) - 1, path[::-1]) if cur is None else (None, None)
    return out


def test_sampling_keeps_whole_traces_and_is_monotone(spark):
    raw = Tables(spark, S.data_dir("sf0.01")).span_log()
    total = raw.select("trace_id").distinct().count()
    small = {r[0] for r in spanlog.sample_traces(raw, 0.1).select("trace_id").distinct().collect()}
    large = {r[0] for r in spanlog.sample_traces(raw, 0.3).select("trace_id").distinct().collect()}
    assert small <= large
    assert abs(len(small) - 0.1 * total) <= 3 * math.sqrt(total * 0.09) + 1
    kept = spanlog.sample_traces(raw, 0.1)
    assert kept.count() == raw.filter(F.col("trace_id").isin(list(small))).count()
    assert spanlog.sample_traces(raw, 1.0).count() == raw.count()
    assert spanlog.sample_traces(raw, 0.0).count() == 0


def test_heavy_users_bounds(spark):
    s = Tables(spark, S.data_dir("sf0.01")).sessions()
    n = s.count()
    exact = {r.user_id: r["count"] for r in s.groupBy("user_id").count().collect()}
    got = {r.user_id: r.est_rows for r in sessions.heavy_users(s).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert exact[user] - 0.001 * n <= est <= exact[user]


def test_approximate_percentiles_rank_bound(spark):
    raw = Tables(spark, S.data_dir("sf0.01")).span_log()
    durations = {}
    for r in raw.select("operation_name", ((F.col("finish_time_us") - F.col("start_time_us")) / 1000.0).alias("d")).collect():
        durations.setdefault(r.operation_name, []).append(r.d)
    for row in spanlog.operation_latency_percentiles_approx(raw).collect():
        ds = sorted(durations[row.operation_name])
        n = len(ds)
        assert row.spans == n
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


def test_distinct_estimates_within_bounds(spark):
    t = Tables(spark, S.data_dir("sf0.01"))
    raw = t.span_log()
    hour = F.timestamp_micros(F.floor(F.col("start_time_us") / 3_600_000_000).cast("long") * 3_600_000_000)
    exact = {r.hour: r.n for r in raw.groupBy(hour.alias("hour")).agg(F.countDistinct("trace_id").alias("n")).collect()}
    for r in spanlog.distinct_traces_per_hour(raw).collect():
        assert abs(r.traces - exact[r.hour]) <= max(0.05 * exact[r.hour], 2)
    s = t.sessions()
    exact = {(r.app, r.day): r.n for r in s.groupBy("app", F.to_date("created_at").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in sessions.daily_active_users_approx(s).collect():
        assert abs(r.users - exact[(r.app, r.day)]) <= max(0.05 * exact[(r.app, r.day)], 2)


def test_latest_state_any_split(spark, scratch):
    s = Tables(spark, S.data_dir("odd")).sessions()
    whole = sessions.latest_state_table(sessions.merge_batches(spark, [s], f"{scratch}/one"))
    parts = s.randomSplit([0.5, 0.3, 0.2], seed=11)
    split = sessions.latest_state_table(sessions.merge_batches(spark, parts[::-1], f"{scratch}/three"))
    assert S.spark_rows(whole) == S.spark_rows(split)


def test_load_span_log_modes(spark, scratch):
    raw = Tables(spark, S.data_dir("sf0.001")).span_log()
    n = raw.count()
    path = f"{scratch}/spans"
    assert spanlog.write_span_log(raw, path, "create_if_absent")
    assert not spanlog.write_span_log(raw, path, "create_if_absent")
    assert spanlog.read_span_table(spark, path).count() == n
    spanlog.write_span_log(raw, path, "append")
    assert spanlog.read_span_table(spark, path).count() == 2 * n
    spanlog.write_span_log(raw, path, "truncate")
    assert spanlog.read_span_table(spark, path).count() == n


def test_merge_increments_any_split_and_idempotent(spark, scratch):
    t = Tables(spark, S.data_dir("sf0.001"))
    raw, qlog = t.span_log(), t.query_log()
    batch = S.spark_rows(traces.attribute_spans(raw, qlog, t.nodes()))
    store = increments.TraceTableStore(spark, f"{scratch}/store", t.nodes())
    # query-log rows arrive before the spans they attribute, and after them
    s1, s2 = raw.randomSplit([0.5, 0.5], seed=5)
    q1, q2 = qlog.randomSplit([0.5, 0.5], seed=6)
    assert store.merge("a", s1, q2)
    assert store.merge("b", s2, qlog.limit(0))
    assert store.merge("c", raw.limit(0), q1)
    assert not store.merge("c", raw.limit(0), q1)
    assert S.spark_rows(store.table()) == batch


def test_query_scoped_explorer_equals_full_table(spark):
    t = Tables(spark, S.data_dir("odd"))
    raw, qlog, nodes = t.span_log(), t.query_log(), t.nodes()
    trace = traces.attribute_spans(raw, qlog, nodes)
    initial = (
        trace.select(F.col("ResourceAttributes")["clickhouse.initial_query_id"].alias("q"))
        .filter("q IS NOT NULL").limit(1).collect()[0].q
    )
    for q in ("dashboard-refresh", initial, "no-such-query"):
        assert S.spark_rows(traces.query_trace_ids(raw, qlog, q)) == S.spark_rows(
            traces.trace_ids_for_query(trace, q)
        )
        assert S.spark_rows(traces.query_spans_table(raw, qlog, nodes, q)) == S.spark_rows(
            traces.spans_for_query(trace, q)
        )
        assert S.spark_rows(traces.query_roots(raw, qlog, nodes, q)) == S.spark_rows(
            traces.root_queries(trace).filter(F.col("query_id") == q)
        )
        assert S.spark_rows(traces.query_trace_detail(raw, qlog, nodes, q, limit=20)) == S.spark_rows(
            traces.trace_detail(trace, q, limit=20)
        )
        for same_day in (False, True):
            roots = traces.root_queries(trace)
            assert S.spark_rows(traces.query_window_spans(raw, qlog, nodes, q, same_day)) == S.spark_rows(
                traces.spans_in_query_window(trace, roots, q, same_day)
            )


def test_views_register_twice_and_replace(spark):
    t = Tables(spark, S.data_dir("sf0.001"))
    raw, qlog, nodes = t.span_log(), t.query_log(), t.nodes()
    traces.register_views(spark, raw.limit(0), qlog, nodes)
    assert spark.sql(f"SELECT count(*) FROM {traces.TRACE_VIEW}").first()[0] == 0
    traces.register_views(spark, raw, qlog, nodes)
    assert spark.sql(f"SELECT count(*) FROM {traces.TRACE_VIEW}").first()[0] == raw.count()
    roots = spark.sql(f"SELECT * FROM {traces.ROOT_INDEX_VIEW}")
    assert S.spark_rows(roots) == S.spark_rows(traces.root_queries(traces.attribute_spans(raw, qlog, nodes)))


def test_asof_result_does_not_depend_on_bucket_width(spark):
    t = Tables(spark, S.data_dir("odd"))
    raw = t.span_log().filter(F.col("operation_name") == "query")
    completed = traces.completed_queries(t.query_log())
    results = []
    for width in (60_000_000, 3_600_000_000, 86_400_000_000):
        m = asof_forward_join(
            raw, completed, F.col("attribute")["clickhouse.query_id"], F.col("start_time_us"),
            F.col("query_id"), F.unix_micros("event_time"),
            [F.coalesce(F.col("initial_query_id"), F.lit("")).alias("initial_query_id")],
            bucket_us=width,
        )
        results.append(S.spark_rows(m.select("trace_id", "span_id", "start_time_us", "match")))
    assert results[0] == results[1] == results[2]


def test_self_time_is_exact_when_parents_are_split(spark):
    from spanforge.plans import structure

    raw = Tables(spark, S.data_dir("odd")).span_log()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for ranges in (1, 97):  # one range holds all parents; many ranges cut through them
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            results.append(S.spark_rows(structure.self_time(raw)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert results[0] == results[1]


def test_self_time_on_overlapping_children(spark):
    import datetime as dt
    from decimal import Decimal

    from spanforge import schemas
    from spanforge.plans import structure

    day = dt.date(2026, 3, 10)

    def row(sid, parent, start, finish):
        # made-up spans with overlapping, nested, disjoint and overhanging children
        return ("wrk-01", "t", Decimal(sid), Decimal(parent), "op", start, finish, day, None)

    rows = [row(1, 0, 0, 100), row(2, 1, 10, 30), row(3, 1, 20, 40), row(4, 1, 25, 35),
            row(5, 1, 60, 70), row(6, 1, 90, 150), row(7, 1, 50, 50), row(8, 2, 12, 13)]
    raw = spark.createDataFrame(rows, schemas.SPAN_LOG)
    got = {int(r.span_id): (r.self_us, r.children) for r in structure.self_time(raw).collect()}
    # span 1: length 100, covered [10,40) + [60,70) + [90,100) = 50
    assert got[1] == (50, 6)
    assert got[2] == (19, 1)
    assert got[8] == (1, 0)
