"""Trace structure: span trees, subtree totals, critical paths, self time,
broken traces and cross-host links.

A span is a distinct ``(trace_id, span_id)``; when its rows disagree, the
smallest parent counts, it starts at its smallest start and finishes at its
largest finish. A span whose parent is 0 is a root; one whose parent is not a
span of its trace is a root flagged as an orphan (a root query started by an
outside client is one). Every join here is keyed by ``(trace_id, span_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.functions.ids import hex_span_id
from spanforge.operators.ordered import earlier_maximum
from spanforge.operators.tree import resolve_forest, subtree_sums
from spanforge.session import cut_lineage, ensure_utc
from spanforge.sources.tables import Tables


def distinct_spans(raw: DataFrame, **more: Column) -> DataFrame:
    """One row per span with its parent and bounds; ``more`` names further aggregates over its rows."""
    return raw.groupBy("trace_id", "span_id").agg(
        F.min("parent_span_id").alias("parent_span_id"),
        F.min("start_time_us").alias("start_us"),
        F.max("finish_time_us").alias("finish_us"),
        F.max(F.col("finish_time_us") < F.col("start_time_us")).alias("has_negative"),
        *(value.alias(name) for name, value in more.items()),
    )


def given_parent() -> Column:
    """The parent that a span names, null for none; it need not be a span of the trace."""
    return F.when(F.col("parent_span_id") != 0, F.col("parent_span_id"))


def span_nodes(raw: DataFrame, **more: Column) -> DataFrame:
    """Distinct spans with their parent, bounds and whether the parent exists.

    ``tree_parent`` is the parent when it is a span of the same trace, else null.
    ``more`` names further aggregates over the rows of a span.
    """
    spans = distinct_spans(raw, **more)
    ids = spans.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("__p"))
    with_p = spans.join(ids, ["trace_id", "parent_span_id"], "left")
    exists = F.coalesce(F.col("__p"), F.lit(False))
    return with_p.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "start_us",
        "finish_us",
        "has_negative",
        F.when((F.col("parent_span_id") != 0) & exists, F.col("parent_span_id")).alias("tree_parent"),
        ((F.col("parent_span_id") != 0) & ~exists).alias("is_orphan"),
        *more,
    )


def _hex_path(ids: F.Column) -> F.Column:
    return F.transform(ids, lambda x: hex_span_id(x))


def span_tree(raw: DataFrame) -> DataFrame:
    """Depth, root and hex path of every span; nulls on or below a cycle."""
    nodes = span_nodes(raw)
    resolved = resolve_forest(nodes, "trace_id", "span_id", "tree_parent", paths=True)
    return nodes.join(resolved, ["trace_id", "span_id"]).select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "depth",
        F.col("root").alias("root_span_id"),
        F.when(F.col("depth").isNull(), F.lit(False)).otherwise(F.col("is_orphan")).alias("is_orphan"),
        _hex_path(F.col("ids")).alias("path"),
    )


def subtree_totals(raw: DataFrame) -> DataFrame:
    """Descendant count and summed length (µs) of every span's subtree.

    Sums travel up the trees by doubling distances, one row per span and round;
    spans on or below a cycle get nulls.
    """
    length = F.greatest(F.col("finish_us") - F.col("start_us"), F.lit(0))
    spans = distinct_spans(raw).select(
        "trace_id", "span_id", given_parent().alias("tree_parent"),
        length.alias("below_us"), length.alias("len"), F.lit(1).cast("long").alias("descendants"),
    )
    values = ["descendants", "below_us"]
    below = subtree_sums(spans, "trace_id", "span_id", "tree_parent", values, keep=["len"], outside=True)
    return below.select("trace_id", "span_id", "descendants", (F.col("len") + F.col("below_us")).alias("subtree_us"))


def critical_path(raw: DataFrame) -> DataFrame:
    """From each root, the chain of latest-finishing children (ties by smallest id).

    Each span's preferred child is one aggregate over its children. Keeping
    only preferred links turns the forest into chains; resolving those chains
    gives every span its chain head and step, and the chains headed by a true
    root are the critical paths.
    """
    nodes = span_nodes(raw)
    best = (
        nodes.filter(F.col("tree_parent").isNotNull())
        .groupBy("trace_id", F.col("tree_parent").alias("span_id"))
        .agg(F.max(F.struct(F.col("finish_us"), (-F.col("span_id")).alias("neg_id"))).alias("b"))
        .select("trace_id", F.col("span_id").alias("tree_parent"), (-F.col("b.neg_id")).cast("decimal(20,0)").alias("best_child"))
    )
    chained = nodes.join(best, ["trace_id", "tree_parent"], "left").select(
        "trace_id",
        "span_id",
        "finish_us",
        F.when(F.col("best_child") == F.col("span_id"), F.col("tree_parent")).alias("chain_parent"),
        F.col("tree_parent").isNull().alias("is_root"),
    )
    resolved = resolve_forest(chained, "trace_id", "span_id", "chain_parent")
    roots = chained.filter("is_root").select("trace_id", F.col("span_id").alias("root"))
    return (
        chained.join(resolved, ["trace_id", "span_id"])
        .filter(F.col("depth").isNotNull())
        .join(roots, ["trace_id", "root"], "left_semi")
        .select(
            "trace_id",
            F.col("root").alias("root_span_id"),
            F.col("depth").alias("step"),
            "span_id",
            F.col("finish_us").alias("finish_time_us"),
        )
    )


def self_time(raw: DataFrame) -> DataFrame:
    """Each span's length minus the union of its children's intervals clipped to it.

    Intervals are half-open ``[start, finish)``. In order of their starts, a child adds
    what lies behind the latest end so far. Children that start together count as the
    longest of them.
    """
    nodes = cut_lineage(distinct_spans(raw).select("trace_id", "span_id", "parent_span_id", "start_us", "finish_us"))
    parents = nodes.select(
        "trace_id", F.col("span_id").alias("parent_span_id"),
        F.col("start_us").alias("ps"), F.col("finish_us").alias("pf"),
    )
    kids = nodes.join(parents, ["trace_id", "parent_span_id"]).select(
        "trace_id",
        "parent_span_id",
        F.greatest("start_us", "ps").alias("cs"),
        F.least("finish_us", "pf").alias("ce"),
    )
    counts = kids.groupBy("trace_id", "parent_span_id").agg(F.count(F.lit(1)).alias("children"))
    keys = ["trace_id", "parent_span_id"]
    starts = kids.where("ce > cs").groupBy(*keys, "cs").agg(F.max("ce").alias("ce"))
    added = F.greatest(F.col("ce") - F.greatest("cs", "end"), F.lit(0))
    covered = earlier_maximum(starts, keys, "cs", "ce", "end").groupBy(*keys).agg(F.sum(added).alias("covered"))
    length = F.greatest(F.col("finish_us") - F.col("start_us"), F.lit(0))
    per_parent = counts.join(covered, keys, "left").withColumnRenamed("parent_span_id", "span_id")
    return nodes.join(per_parent, ["trace_id", "span_id"], "left").select(
        "trace_id",
        "span_id",
        F.greatest(length - F.coalesce(F.col("covered"), F.lit(0)), F.lit(0)).cast("long").alias("self_us"),
        F.coalesce(F.col("children"), F.lit(0)).cast("long").alias("children"),
    )


def broken_traces(raw: DataFrame) -> DataFrame:
    """Traces without exactly one root, or with orphans, cycles or negative spans."""
    nodes = span_nodes(raw)
    resolved = resolve_forest(nodes, "trace_id", "span_id", "tree_parent")
    per = nodes.join(resolved, ["trace_id", "span_id"]).groupBy("trace_id").agg(
        F.count(F.when(F.col("parent_span_id") == 0, 1)).alias("roots"),
        F.count(F.when(F.col("is_orphan") & F.col("depth").isNotNull(), 1)).alias("orphans"),
        F.count(F.when(F.col("depth").isNull(), 1)).alias("cyclic"),
        F.count(F.when(F.col("has_negative"), 1)).alias("negative"),
    )
    return per.filter(
        (F.col("roots") != 1) | (F.col("orphans") > 0) | (F.col("cyclic") > 0) | (F.col("negative") > 0)
    )


def host_call_edges(raw: DataFrame) -> DataFrame:
    """Parent-to-child span links between hosts (smallest host of a span with
    rows on several), same-host links included; roots and orphans make none."""
    host = raw.groupBy("trace_id", "span_id").agg(F.min("hostname").alias("host"))
    links = (
        raw.select("trace_id", "span_id", "parent_span_id")
        .filter(F.col("parent_span_id") != 0)
        .distinct()
        .join(
            host.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("host").alias("parent_host")),
            ["trace_id", "parent_span_id"],
        )
        .groupBy("trace_id", "span_id")
        .agg(F.min("parent_host").alias("parent_host"))
    )
    return (
        links.join(host, ["trace_id", "span_id"])
        .groupBy("parent_host", F.col("host").alias("child_host"))
        .agg(F.count(F.lit(1)).alias("links"))
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, data_dir).span_log()


def run_span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_tree(_raw(spark, data_dir))


def run_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return subtree_totals(_raw(spark, data_dir))


def run_trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_path(_raw(spark, data_dir))


def run_span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_time(_raw(spark, data_dir))


def run_broken_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return broken_traces(_raw(spark, data_dir))


def run_host_call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_call_edges(_raw(spark, data_dir))


# --- DuckDB statements of the same results, over the input tables by name ---

# Distinct spans, their tree parent and a recursive walk down from the roots.
SPAN_WALK_SQL_BODY = """
sp AS (
  SELECT trace_id, span_id, min(parent_span_id) AS parent_span_id,
         min(start_time_us) AS start_us, max(finish_time_us) AS finish_us,
         bool_or(finish_time_us < start_time_us) AS has_negative
  FROM span_log GROUP BY trace_id, span_id
),
nd AS (
  SELECT s.*, (s.parent_span_id <> 0 AND p.span_id IS NULL) AS is_orphan,
         CASE WHEN s.parent_span_id <> 0 AND p.span_id IS NOT NULL THEN s.parent_span_id END AS tp
  FROM sp s LEFT JOIN sp p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
),
walk AS (
  SELECT trace_id, span_id, 0 AS depth, span_id AS root, [span_id] AS ids FROM nd WHERE tp IS NULL
  UNION ALL
  SELECT c.trace_id, c.span_id, w.depth + 1, w.root, list_append(w.ids, c.span_id)
  FROM nd c JOIN walk w ON c.trace_id = w.trace_id AND c.tp = w.span_id
)
"""

SPAN_TREE_SQL = f"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY}
SELECT nd.trace_id, nd.span_id, nd.parent_span_id, CAST(w.depth AS INTEGER) AS depth, w.root AS root_span_id,
       CASE WHEN w.depth IS NULL THEN false ELSE nd.is_orphan END AS is_orphan,
       list_transform(w.ids, lambda x: lpad(lower(hex(x::UBIGINT)), 16, '0')) AS path
FROM nd LEFT JOIN walk w USING (trace_id, span_id)
"""

SUBTREE_TOTALS_SQL = f"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY},
lens AS (
  SELECT w.trace_id, w.span_id, w.ids, w.depth, greatest(nd.finish_us - nd.start_us, 0) AS len
  FROM walk w JOIN nd USING (trace_id, span_id)
),
pairs AS (
  SELECT trace_id, unnest(ids[1:depth]) AS anc, len FROM lens WHERE depth > 0
),
agg AS (SELECT trace_id, anc AS span_id, count(*) AS n, sum(len) AS s FROM pairs GROUP BY ALL)
SELECT nd.trace_id, nd.span_id,
       CASE WHEN l.span_id IS NOT NULL THEN coalesce(a.n, 0) END AS descendants,
       CASE WHEN l.span_id IS NOT NULL THEN l.len + coalesce(a.s, 0) END AS subtree_us
FROM nd LEFT JOIN lens l USING (trace_id, span_id) LEFT JOIN agg a USING (trace_id, span_id)
"""

TRACE_CRITICAL_PATH_SQL = """
WITH RECURSIVE sp AS (
  SELECT trace_id, span_id, min(parent_span_id) AS parent_span_id, max(finish_time_us) AS finish_us
  FROM span_log GROUP BY trace_id, span_id
),
nd AS (
  SELECT s.*, CASE WHEN s.parent_span_id <> 0 AND p.span_id IS NOT NULL THEN s.parent_span_id END AS tp
  FROM sp s LEFT JOIN sp p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
),
best AS (
  SELECT trace_id, tp, span_id FROM (
    SELECT trace_id, tp, span_id,
           row_number() OVER (PARTITION BY trace_id, tp ORDER BY finish_us DESC, span_id) AS r
    FROM nd WHERE tp IS NOT NULL) WHERE r = 1
),
path AS (
  SELECT trace_id, span_id AS root_span_id, 0 AS step, span_id, finish_us FROM nd WHERE tp IS NULL
  UNION ALL
  SELECT p.trace_id, p.root_span_id, p.step + 1, b.span_id, n.finish_us
  FROM path p JOIN best b ON b.trace_id = p.trace_id AND b.tp = p.span_id
  JOIN nd n ON n.trace_id = b.trace_id AND n.span_id = b.span_id
)
SELECT trace_id, root_span_id, CAST(step AS INTEGER) AS step, span_id, finish_us AS finish_time_us FROM path
"""

SPAN_SELF_TIME_SQL = """
WITH sp AS (
  SELECT trace_id, span_id, min(parent_span_id) AS parent_span_id,
         min(start_time_us) AS s, max(finish_time_us) AS f
  FROM span_log GROUP BY trace_id, span_id
),
kids AS (
  SELECT c.trace_id, c.parent_span_id AS pid, greatest(c.s, p.s) AS cs, least(c.f, p.f) AS ce
  FROM sp c JOIN sp p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
),
ordered AS (
  SELECT *, max(ce) OVER (PARTITION BY trace_id, pid ORDER BY cs, ce
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM kids
),
cover AS (
  SELECT trace_id, pid AS span_id, count(*) AS children,
         sum(CASE WHEN ce > cs THEN greatest(ce - greatest(cs, coalesce(prev_end, cs)), 0) ELSE 0 END) AS covered
  FROM ordered GROUP BY ALL
)
SELECT sp.trace_id, sp.span_id,
       greatest(greatest(sp.f - sp.s, 0) - coalesce(c.covered, 0), 0) AS self_us,
       coalesce(c.children, 0) AS children
FROM sp LEFT JOIN cover c USING (trace_id, span_id)
"""

BROKEN_TRACES_SQL = f"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY}
SELECT trace_id, count(*) FILTER (WHERE parent_span_id = 0) AS roots,
       count(*) FILTER (WHERE is_orphan) AS orphans,
       count(*) FILTER (WHERE w.depth IS NULL) AS cyclic,
       count(*) FILTER (WHERE has_negative) AS negative
FROM nd LEFT JOIN walk w USING (trace_id, span_id)
GROUP BY trace_id
HAVING roots <> 1 OR orphans > 0 OR cyclic > 0 OR negative > 0
"""

HOST_CALL_EDGES_SQL = """
WITH host AS (SELECT trace_id, span_id, min(hostname) AS h FROM span_log GROUP BY ALL),
links AS (
  SELECT e.trace_id, e.span_id, min(p.h) AS parent_host
  FROM (SELECT DISTINCT trace_id, span_id, parent_span_id FROM span_log WHERE parent_span_id <> 0) e
  JOIN host p ON p.trace_id = e.trace_id AND p.span_id = e.parent_span_id
  GROUP BY ALL
)
SELECT l.parent_host, c.h AS child_host, count(*) AS links
FROM links l JOIN host c USING (trace_id, span_id) GROUP BY ALL
"""
