"""Flame graphs, corrected clocks and critical paths on traces made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

import support as S
from spanforge import schemas
from spanforge.operators.ordered import earlier_maximum, ranked
from spanforge.plans import structure, traceview


def span_log(spark, rows):
    """Rows of ``(trace, span, parent, host, operation, start, finish)``."""
    day = dt.date(2026, 3, 20)
    full = [(h, t, Decimal(i), Decimal(p), op, s, f, day, None) for t, i, p, h, op, s, f in rows]
    return spark.createDataFrame(full, schemas.SPAN_LOG)


def random_traces(seed, traces=60):
    """Trees with clock jumps between hosts, spans outside their parents, and cycles."""
    rng = random.Random(seed)
    rows = []
    for t in range(traces):
        size = rng.choice([1, 3, 12, 40])
        for i in range(1, size + 1):
            parent = rng.choice([0, 10_000, i]) if rng.random() < 0.05 else rng.randrange(max(1, i - 4), i) if i > 1 else 0
            if rng.random() < 0.02:
                parent = rng.randrange(1, size + 1)
            start = rng.randrange(1000)
            rows.append((f"t{t}", i, parent, rng.choice("aab"), rng.choice("xyz"), start, start + rng.randrange(-5, 400)))
    return rows


def expected_times(rows):
    """The rule applied span by span, parents first."""
    spans = {(t, i): (p, h, s, f) for t, i, p, h, _, s, f in rows}
    out = {}

    def shift(t, i, seen=()):
        if (t, i) in seen:
            return None
        p, h, s, f = spans[t, i]
        if p == 0 or (t, p) not in spans:
            return 0
        above = shift(t, p, (*seen, (t, i)))
        if above is None:
            return None
        _, host, lo, hi = spans[t, p]
        if host == h:
            return above
        lo, hi = lo + above, hi + above
        if s >= lo and f <= hi:
            return 0
        if f - s > hi - lo:
            return max(lo - s, 0)
        return lo + ((hi - lo) - (f - s)) // 2 - s

    for (t, i), (_, h, s, f) in spans.items():
        moved = shift(t, i)
        out[t, i] = (h, moved, s + (moved or 0), f + (moved or 0))
    return out


def test_clock_skew_matches_the_recursive_rule(spark):
    rows = random_traces(1)
    # One trace that changes hosts at every step.
    rows += [("deep", i, i - 1, "ab"[i % 2], "x", 100 - i, 300 - 3 * i) for i in range(1, 12)]
    found = traceview.adjust_clock_skew(span_log(spark, rows)).collect()
    assert {(r.trace_id, int(r.span_id)): tuple(r)[2:] for r in found} == expected_times(rows)


def test_critical_path_time_is_counted_once(spark):
    rows = random_traces(2)
    raw = span_log(spark, rows)
    spans = {(t, i): (op, s, f) for t, i, _, _, op, s, f in rows}
    paths = {}
    for r in structure.critical_path(raw).collect():
        paths.setdefault((r.trace_id, int(r.root_span_id)), []).append((r.step, int(r.span_id)))
    chosen = {}
    for (t, root), steps in paths.items():
        key = (-spans[t, root][2], root)
        if t not in chosen or key < chosen[t][0]:
            chosen[t] = (key, steps)
    want = {}
    for t, (_, steps) in chosen.items():
        owner = {}
        for _, i in sorted(steps):
            op, s, f = spans[t, i]
            want.setdefault((t, op), 0)
            owner |= dict.fromkeys(range(s, f), op)
        for op in owner.values():
            want[t, op] += 1
    found = traceview.critical_path_share(raw).collect()
    assert {(r.trace_id, r.operation_name): r.path_us for r in found} == want
    totals = {}
    for r in found:
        totals[r.trace_id] = totals.get(r.trace_id, 0) + (r.share or 0)
    assert max(totals.values()) <= 1 + 1e-9


def test_ranks_and_earlier_maxima_over_many_ranges(spark):
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.7 else f"k{i % 50}", i, rng.randrange(10**6)) for i in range(20_000)]
    table = spark.createDataFrame(rows, "k string, at long, v long").repartition(7)
    found = {(r.k, r.at): r.top for r in earlier_maximum(table, ["k"], "at", "v", "top").collect()}
    top, want = {}, {}
    for k, at, v in rows:
        want[k, at] = top.get(k)
        top[k] = max(v, top.get(k, 0))
    assert found == want
    assert [r.at for r in ranked(table, "at", "n").orderBy("n").collect()] == list(range(20_000))
    assert S.spark_rows(ranked(table, "at", "n").selectExpr("min(n)", "max(n)")) == [(1, 20_000)]
