"""Why some runs of a statement are slow, and which hosts hold distributed queries back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.functions.times import floor_div
from spanforge.operators.ordered import values_at_ranks
from spanforge.operators.tree import resolve_forest
from spanforge.plans.structure import SPAN_SELF_TIME_SQL, SPAN_WALK_SQL_BODY, self_time, span_nodes
from spanforge.plans.workload import statement_pattern
from spanforge.session import cut_lineage, ensure_utc
from spanforge.sources.tables import Tables


def _length() -> Column:
    return F.greatest(F.col("finish_us") - F.col("start_us"), F.lit(0))


def explain_slow_runs(raw: DataFrame) -> DataFrame:
    """Mean self time of every operation in the slow and in the typical runs of a statement pattern.

    A run is a root query with a statement, with all spans below it. It is slow when it takes
    more than twice the median of its pattern. Patterns without a slow run are left out, and
    a run that lacks an operation counts as 0 for it.
    """
    nodes = cut_lineage(span_nodes(
        raw, name=F.min("operation_name"), statement=F.min(F.col("attribute")[C.STATEMENT_KEY]),
    ))
    runs = cut_lineage(
        nodes.where(F.col("tree_parent").isNull() & (F.col("name") == C.QUERY_OPERATION) & F.col("statement").isNotNull())
        .select("trace_id", F.col("span_id").alias("root"), statement_pattern(F.col("statement")).alias("pattern"), _length().alias("length"))
    )
    # The median is the mean of the two middle values, so twice the median is their sum.
    middle = values_at_ranks(runs, "pattern", "length", lambda n: [floor_div(n + 1, 2), floor_div(n, 2) + 1])
    doubled = middle.groupBy("pattern").agg(F.sum("length").alias("limit"))
    judged = runs.join(doubled, "pattern").withColumn("slow", F.col("length") > F.col("limit")).drop("length", "limit")
    totals = judged.groupBy("pattern").agg(
        F.count_if("slow").alias("slow_runs"), F.count_if(~F.col("slow")).alias("typical_runs")
    ).where("slow_runs > 0")
    judged = judged.join(totals, "pattern", "left_semi")
    members = resolve_forest(nodes, "trace_id", "span_id", "tree_parent").select("trace_id", "span_id", "root")
    steps = (
        members.join(judged, ["trace_id", "root"])
        .join(nodes.select("trace_id", "span_id", F.col("name").alias("operation_name")), ["trace_id", "span_id"])
        .join(self_time(raw).select("trace_id", "span_id", "self_us"), ["trace_id", "span_id"])
        .groupBy("pattern", "operation_name")
        .agg(
            F.sum(F.when(F.col("slow"), F.col("self_us")).otherwise(0)).alias("slow_us"),
            F.sum(F.when(F.col("slow"), 0).otherwise(F.col("self_us"))).alias("typical_us"),
        )
    )
    return steps.join(totals, "pattern").select(
        "pattern", "operation_name", "slow_runs", "typical_runs",
        (F.col("slow_us") / F.col("slow_runs")).alias("slow_us"),
        (F.col("typical_us") / F.col("typical_runs")).alias("typical_us"),
    )


def straggling_hosts(raw: DataFrame) -> DataFrame:
    """How often each host ran the slowest sub-query of a fan-out, and by how much it was behind the next.

    A fan-out is two or more sub-queries with the same caller, the nearest query above them.
    Only lengths are compared, so clocks that disagree do no harm. Spans on or below a parent
    cycle are left out.
    """
    nodes = cut_lineage(span_nodes(raw, name=F.min("operation_name"), host=F.min("hostname")))
    own = F.when(F.col("name") == C.QUERY_OPERATION, F.col("span_id"))
    # Folded down a path, the lower of two queries wins: at a span's parent, that is its caller.
    nearest = resolve_forest(
        nodes, "trace_id", "span_id", "tree_parent", fold=(own, lambda upper, lower: F.coalesce(lower, upper))
    )
    callers = nearest.where("depth is not null").select("trace_id", F.col("span_id").alias("tree_parent"), F.col("folded").alias("caller"))
    calls = cut_lineage(
        nodes.where(F.col("name") == C.QUERY_OPERATION)
        .join(callers.where("caller is not null"), ["trace_id", "tree_parent"])
        .select("trace_id", "caller", "span_id", "host", _length().alias("length"))
    )
    # Spark keeps the first two of each group before the shuffle, so a huge fan-out is no hot key.
    longest_first = Window.partitionBy("trace_id", "caller").orderBy(F.desc("length"), "span_id")
    slowest = calls.withColumn("place", F.row_number().over(longest_first)).where("place <= 2")
    fan_outs = slowest.groupBy("trace_id", "caller").agg(
        F.max(F.when(F.col("place") == 1, F.col("host"))).alias("host"),
        (F.max("length") - F.min("length")).alias("delay"),
        F.count("*").alias("calls"),
    ).where("calls = 2")
    zero = F.lit(0).cast("long")
    shares = calls.join(fan_outs, ["trace_id", "caller"], "left_semi").groupBy("host").agg(
        F.count("*").alias("sub_queries"), zero.alias("slowest"), zero.alias("delay_us"), F.sum("length").alias("total_us")
    )
    behind = fan_outs.groupBy("host").agg(
        zero.alias("sub_queries"), F.count("*").alias("slowest"), F.sum("delay").alias("delay_us"), zero.alias("total_us")
    )
    sums = [F.sum(name).alias(name) for name in ("sub_queries", "slowest", "delay_us", "total_us")]
    return shares.union(behind).groupBy(F.col("host").alias("hostname")).agg(*sums)


def run_explain_slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return explain_slow_runs(Tables(spark, data_dir).span_log())


def run_straggling_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return straggling_hosts(Tables(spark, data_dir).span_log())


# --- DuckDB statements of the same results, over the input tables by name ---

EXPLAIN_SLOW_RUNS_SQL = rf"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY},
own AS ({SPAN_SELF_TIME_SQL}),
named AS (
  SELECT trace_id, span_id, min(operation_name) AS name, min(attribute['db.statement']) AS statement
  FROM span_log GROUP BY ALL
),
run AS (
  SELECT trace_id, span_id AS root, greatest(finish_us - start_us, 0) AS length,
         regexp_replace(statement, '''(?:[^''\\]|\\.|'''')*(?:''|\\?\z)', '?', 'gs') AS p,
         translate(trim(regexp_replace(regexp_replace(regexp_replace(p,
           '[0-9]+(\.[0-9]+)?', '?', 'g'), '\?([ \t\r\n]*,[ \t\r\n]*\?)+', '?', 'g'), '[ \t\r\n]+', ' ', 'g')),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS pattern
  FROM nd JOIN named USING (trace_id, span_id)
  WHERE tp IS NULL AND name = 'query' AND statement IS NOT NULL
),
judged AS (SELECT *, length > 2 * median(length) OVER (PARTITION BY pattern) AS slow FROM run),
total AS (
  SELECT pattern, count(*) FILTER (WHERE slow) AS slow_runs, count(*) FILTER (WHERE NOT slow) AS typical_runs
  FROM judged GROUP BY pattern HAVING slow_runs > 0
)
SELECT pattern, name AS operation_name, any_value(slow_runs), any_value(typical_runs),
       coalesce(sum(self_us) FILTER (WHERE slow), 0) / any_value(slow_runs),
       coalesce(sum(self_us) FILTER (WHERE NOT slow), 0) / any_value(typical_runs)
FROM judged JOIN total USING (pattern) JOIN walk USING (trace_id, root)
JOIN named USING (trace_id, span_id) JOIN own USING (trace_id, span_id)
GROUP BY ALL
"""

STRAGGLING_HOSTS_SQL = f"""
WITH RECURSIVE {SPAN_WALK_SQL_BODY},
named AS (
  SELECT trace_id, span_id, min(operation_name) AS name, min(hostname) AS host FROM span_log GROUP BY ALL
),
query AS (
  SELECT trace_id, span_id, host, depth, ids, greatest(finish_us - start_us, 0) AS length
  FROM walk JOIN nd USING (trace_id, span_id) JOIN named USING (trace_id, span_id) WHERE name = 'query'
),
call AS (
  SELECT q.trace_id, q.span_id, q.host, q.length, arg_max(c.span_id, c.depth) AS caller
  FROM query q JOIN query c ON c.trace_id = q.trace_id AND c.depth < q.depth AND list_contains(q.ids, c.span_id)
  GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER w AS place, length - lead(length) OVER w AS delay, count(*) OVER (PARTITION BY trace_id, caller) AS n
  FROM call WINDOW w AS (PARTITION BY trace_id, caller ORDER BY length DESC, span_id)
)
SELECT host, count(*), count(*) FILTER (WHERE place = 1), coalesce(sum(delay) FILTER (WHERE place = 1), 0), sum(length)
FROM placed WHERE n > 1 GROUP BY host
"""
