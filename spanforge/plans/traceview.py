"""What a trace viewer shows beyond the tree: flame graphs, corrected clocks and the
operations on the critical path.

Spans, parents and roots are those of :mod:`spanforge.plans.structure`.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.operators.ordered import ranked
from spanforge.operators.tree import resolve_forest, subtree_sums
from spanforge.plans.structure import SPAN_SELF_TIME_SQL, SPAN_WALK_SQL_BODY, TRACE_CRITICAL_PATH_SQL
from spanforge.plans.structure import critical_path, distinct_spans, given_parent, self_time, span_nodes
from spanforge.session import cut_lineage, ensure_utc
from spanforge.sources.tables import Tables

_SPAN = ["trace_id", "span_id"]

# --- flame graph ------------------------------------------------------------------


def flame_graph(raw: DataFrame) -> DataFrame:
    """All traces merged into one flame graph: one row per distinct stack of operations.

    A span's stack is the list of operation names from its root down to itself. Spans on
    or below a parent cycle are left out. ``self_us`` sums the self time of the ``spans``
    with that stack, ``value_us`` also that of all longer stacks that begin with it.
    ``position`` ranks the stacks by their names, each before those that extend it.

    While spans are merged, a stack is known by a 128-bit hash, so that no span carries
    its whole list; only the distinct stacks are spelled out.
    """
    spans = distinct_spans(raw, name=F.min("operation_name")).withColumn("tree_parent", given_parent())
    name = F.struct(F.xxhash64("name").alias("a"), F.xxhash64(F.lit(1), "name").alias("b"))

    def below(upper: Column, lower: Column) -> Column:
        return F.struct(F.xxhash64(upper["a"], lower["a"]).alias("a"), F.xxhash64(upper["b"], lower["b"]).alias("b"))

    hashed = resolve_forest(
        spans, *_SPAN, "tree_parent", fold=(name, below), keep=["tree_parent", "name"], outside=True
    )
    known = cut_lineage(hashed.where("depth is not null").select(
        *_SPAN, "tree_parent", "name", F.struct("folded.a", "folded.b", "depth").alias("key")
    ))
    parents = known.select("trace_id", F.col("span_id").alias("tree_parent"), F.struct("key", "name").alias("parent"))
    stacks = cut_lineage(
        known.join(self_time(raw).select(*_SPAN, "self_us"), _SPAN)
        .join(parents, ["trace_id", "tree_parent"], "left")
        .groupBy(F.struct("key", "name").alias("stack_id"))
        .agg(F.min("parent").alias("parent"), F.count("*").alias("spans"), F.sum("self_us").alias("self_us"))
        .withColumn("forest", F.lit(0))
    )
    spelled = resolve_forest(stacks, "forest", "stack_id", "parent", fold=(F.array("stack_id.name"), F.concat))
    longer = subtree_sums(stacks, "forest", "stack_id", "parent", ["self_us"]).withColumnRenamed("self_us", "longer_us")
    rows = (
        stacks.join(spelled.select("stack_id", F.col("folded").alias("stack")), "stack_id")
        .join(longer.select("stack_id", "longer_us"), "stack_id")
        .select(
            F.col("stack_id.key.depth").alias("level"), F.col("stack_id.name").alias("label"), "stack", "spans",
            (F.col("self_us") + F.col("longer_us")).alias("value_us"), "self_us",
        )
    )
    return ranked(rows, "stack", "position").select("position", *rows.columns)


# --- clock skew -------------------------------------------------------------------


def _shift() -> Column:
    """Shift of a span on another host than its parent, whose corrected times are ``lo`` and ``hi``."""
    start, finish, lo, hi = (F.col(c) for c in ("start_us", "finish_us", "lo", "hi"))
    inside = (start >= lo) & (finish <= hi)
    longer = finish - start > hi - lo
    return (
        F.when(inside, F.lit(0))
        .when(longer, F.greatest(lo - start, F.lit(0)))
        .otherwise(lo + F.expr("((hi - lo) - (finish_us - start_us)) div 2") - start)
    ).cast("long")


def adjust_clock_skew(raw: DataFrame) -> DataFrame:
    """Span times corrected for hosts whose clocks disagree.

    A root keeps its times, and a span moves along with a parent on its own host. A span
    on another host that lies outside its parent is moved: one longer than the parent
    starts no earlier than it, any other is centred in it. ``shift_us`` is null, and the
    times are as recorded, on or below a parent cycle.

    Spans that hang together on one host move as one, so they are gathered under their
    topmost span first. Then shifts go down from host to host, in as many rounds as a
    path changes hosts.
    """
    nodes = cut_lineage(span_nodes(raw, hostname=F.min("hostname")).select(
        *_SPAN, "tree_parent", "hostname", "start_us", "finish_us"
    ))
    parents = nodes.select(
        "trace_id", F.col("span_id").alias("tree_parent"), F.col("hostname").alias("parent_host"),
        F.col("start_us").alias("parent_start"), F.col("finish_us").alias("parent_finish"),
    )
    linked = nodes.join(parents, ["trace_id", "tree_parent"], "left").withColumn(
        "same_host_parent", F.when(F.col("hostname") == F.col("parent_host"), F.col("tree_parent"))
    )
    tops = cut_lineage(
        resolve_forest(linked, "trace_id", "span_id", "same_host_parent").select(*_SPAN, F.col("root").alias("top"))
    )
    heads = cut_lineage(
        linked.where("same_host_parent is null").join(
            tops.select("trace_id", F.col("span_id").alias("tree_parent"), F.col("top").alias("above")),
            ["trace_id", "tree_parent"], "left",
        ).select("trace_id", F.col("span_id").alias("top"), "tree_parent", "above",
                 "start_us", "finish_us", "parent_start", "parent_finish")
    )
    latest = heads.where("tree_parent is null").select("trace_id", "top", F.lit(0).cast("long").alias("shift_us"))
    waiting, shifts = heads.where("above is not null"), latest
    while True:
        given = latest.select("trace_id", F.col("top").alias("above"), F.col("shift_us").alias("given"))
        latest = cut_lineage(
            waiting.join(given, ["trace_id", "above"])
            .withColumns({"lo": F.col("parent_start") + F.col("given"), "hi": F.col("parent_finish") + F.col("given")})
            .select("trace_id", "top", _shift().alias("shift_us"))
        )
        if not latest.limit(1).count():
            break
        shifts = shifts.union(latest)
    moved = F.coalesce("shift_us", F.lit(0).cast("long"))
    return nodes.join(tops, _SPAN).join(shifts, ["trace_id", "top"], "left").select(
        *_SPAN, "hostname", "shift_us",
        (F.col("start_us") + moved).alias("start_us"), (F.col("finish_us") + moved).alias("finish_us"),
    )


# --- critical path ----------------------------------------------------------------


def uncovered(start: int, finish: int, starts: list[int], ends: list[int]) -> int:
    """Length of ``[start, finish)`` outside some disjoint intervals, which it then joins.

    ``starts`` and ``ends`` hold the intervals in order.
    """
    if finish <= start:
        return 0
    first, last = bisect_left(ends, start), bisect_right(starts, finish)
    inside = sum(min(e, finish) - max(s, start) for s, e in zip(starts[first:last], ends[first:last]))
    low, high = min([start, *starts[first : first + 1]]), max([finish, *ends[first:last][-1:]])
    if first < last:
        starts[first:last], ends[first:last] = [low], [high]
    else:
        starts.insert(first, start)
        ends.insert(first, finish)
    return finish - start - inside


def _owned(batches):
    """Time of every operation on a path, from rows sorted by trace and from the deepest span up."""
    schema = pa.schema([("trace_id", pa.string()), ("operation_name", pa.string()), ("path_us", pa.int64())])
    trace, starts, ends, owned = None, [], [], {}
    for batch in batches:
        ready = []
        for of, name, start, finish in zip(*(column.to_pylist() for column in batch.columns)):
            if of != trace:
                ready += [(trace, *item) for item in owned.items()]
                trace, starts, ends, owned = of, [], [], {}
            owned[name] = owned.get(name, 0) + uncovered(start, finish, starts, ends)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in ready], schema=schema)
    last = [(trace, *item) for item in owned.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in last], schema=schema)


def critical_path_share(raw: DataFrame) -> DataFrame:
    """Time that each operation spends on its trace's critical path, and its share of the trace.

    The path begins at the trace's latest-finishing root. Each microsecond counts for the
    deepest span of the path that covers it. ``share`` is null for traces without length.
    """
    path = critical_path(raw)
    top = F.max(F.struct("finish_time_us", (-F.col("span_id")).alias("id")))
    chosen = path.where("step = 0").groupBy("trace_id").agg(top.alias("top")).select(
        "trace_id", (-F.col("top.id")).cast("decimal(20,0)").alias("root_span_id")
    )
    spans = raw.groupBy(*_SPAN).agg(
        F.min("operation_name").alias("name"), F.min("start_time_us").alias("start"), F.max("finish_time_us").alias("finish")
    )
    steps = path.join(chosen, ["trace_id", "root_span_id"], "left_semi").join(spans, _SPAN)
    sorted_steps = steps.repartition("trace_id").sortWithinPartitions("trace_id", F.desc("step"))
    owned = sorted_steps.select("trace_id", "name", "start", "finish").mapInArrow(
        _owned, "trace_id string, operation_name string, path_us long"
    )
    length = raw.groupBy("trace_id").agg((F.max("finish_time_us") - F.min("start_time_us")).alias("trace_us"))
    share = F.when(F.col("trace_us") > 0, F.col("path_us") / F.col("trace_us"))
    return owned.join(length, "trace_id").select("trace_id", "operation_name", "path_us", "trace_us", share.alias("share"))


# --- entry points -----------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, data_dir).span_log()


def run_trace_flame_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return flame_graph(_raw(spark, data_dir))


def run_adjust_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust_clock_skew(_raw(spark, data_dir))


def run_span_critical_path_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_path_share(_raw(spark, data_dir))


# --- DuckDB statements of the same results, over the input tables by name ---

TRACE_FLAME_GRAPH_SQL = f"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY},
names AS (SELECT trace_id, span_id, min(operation_name) AS name FROM span_log GROUP BY ALL),
stacks AS (
  SELECT nd.trace_id, nd.span_id, [n.name] AS stack FROM nd JOIN names n USING (trace_id, span_id) WHERE nd.tp IS NULL
  UNION ALL
  SELECT nd.trace_id, nd.span_id, list_append(s.stack, n.name)
  FROM stacks s JOIN nd ON nd.trace_id = s.trace_id AND nd.tp = s.span_id
  JOIN names n ON n.trace_id = nd.trace_id AND n.span_id = nd.span_id
),
merged AS (
  SELECT stack, count(*) AS spans, sum(self_us) AS self_us
  FROM stacks JOIN ({SPAN_SELF_TIME_SQL}) USING (trace_id, span_id) GROUP BY stack
)
SELECT row_number() OVER (ORDER BY a.stack) AS position, len(a.stack) - 1 AS level, a.stack[-1] AS label, a.stack,
       a.spans, (SELECT sum(b.self_us) FROM merged b WHERE b.stack[1:len(a.stack)] = a.stack) AS value_us, a.self_us
FROM merged a
"""

ADJUST_CLOCK_SKEW_SQL = f"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY},
hosts AS (SELECT trace_id, span_id, min(hostname) AS h FROM span_log GROUP BY ALL),
timed AS (SELECT nd.*, h FROM nd JOIN hosts USING (trace_id, span_id)),
moved AS (
  SELECT trace_id, span_id, h, start_us AS s, finish_us AS f, 0::BIGINT AS shift FROM timed WHERE tp IS NULL
  UNION ALL
  SELECT trace_id, span_id, h, s, f, CASE
      WHEN h = ph THEN pshift
      WHEN s >= lo AND f <= hi THEN 0
      WHEN f - s > hi - lo THEN greatest(lo - s, 0)
      ELSE lo + ((hi - lo) - (f - s)) // 2 - s END
  FROM (
    SELECT c.trace_id, c.span_id, c.h, c.start_us AS s, c.finish_us AS f, p.h AS ph, p.shift AS pshift,
           p.s + p.shift AS lo, p.f + p.shift AS hi
    FROM timed c JOIN moved p ON p.trace_id = c.trace_id AND p.span_id = c.tp
  )
)
SELECT t.trace_id, t.span_id, t.h AS hostname, m.shift AS shift_us,
       t.start_us + coalesce(m.shift, 0) AS start_us, t.finish_us + coalesce(m.shift, 0) AS finish_us
FROM timed t LEFT JOIN moved m USING (trace_id, span_id)
"""

SPAN_CRITICAL_PATH_SHARE_SQL = f"""
WITH path AS ({TRACE_CRITICAL_PATH_SQL}),
chosen AS (
  SELECT trace_id, root_span_id FROM path WHERE step = 0
  QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY finish_time_us DESC, root_span_id) = 1
),
spans AS (
  SELECT trace_id, span_id, min(operation_name) AS name, min(start_time_us) AS s, max(finish_time_us) AS f
  FROM span_log GROUP BY ALL
),
steps AS (
  SELECT p.trace_id, p.step, name, s, f FROM path p JOIN chosen USING (trace_id, root_span_id) JOIN spans USING (trace_id, span_id)
),
points AS (SELECT trace_id, s AS t FROM steps UNION SELECT trace_id, f FROM steps),
cells AS (SELECT trace_id, t, lead(t) OVER (PARTITION BY trace_id ORDER BY t) AS u FROM points),
owned AS (
  SELECT c.trace_id, arg_max(name, step) AS name, any_value(u - t) AS us
  FROM cells c JOIN steps p ON p.trace_id = c.trace_id AND p.s <= c.t AND c.u <= p.f GROUP BY c.trace_id, c.t
),
total AS (SELECT trace_id, max(finish_time_us) - min(start_time_us) AS trace_us FROM span_log GROUP BY ALL)
SELECT trace_id, name AS operation_name, sum(us) AS path_us, any_value(trace_us) AS trace_us,
       CASE WHEN any_value(trace_us) > 0 THEN sum(us) / any_value(trace_us) END AS share
FROM (SELECT trace_id, name, us FROM owned UNION ALL SELECT trace_id, name, 0 FROM steps) JOIN total USING (trace_id)
GROUP BY ALL
"""
