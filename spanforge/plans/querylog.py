"""Query-log analytics: lifecycles per host, concurrency per second and tracing coverage.

All de-duplicate exact repeated rows (flush retries) with a map-side partial
aggregate before grouping, so a heavily reused query id never gathers all its
rows in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.functions.times import floor_div, micros_of
from spanforge.session import ensure_utc
from spanforge.sources.tables import Tables


def query_lifecycle(query_log: DataFrame) -> DataFrame:
    """Per (host, query id): initial id, first start, last end, finishes,
    failures and the longest duration, over distinct rows."""
    distinct = query_log.distinct()
    t = F.col("type")
    init = F.when(F.col("initial_query_id") != "", F.col("initial_query_id"))
    return distinct.groupBy("hostname", "query_id").agg(
        F.min(init).alias("initial_query_id"),
        F.min(F.when(t == C.QUERY_START, F.col("event_time"))).alias("first_start"),
        F.max(F.when(t.isin(2, 3, 4), F.col("event_time"))).alias("last_end"),
        F.count(F.when(t == C.QUERY_FINISH, 1)).alias("finishes"),
        F.count(F.when(t.isin(3, 4), 1)).alias("failures"),
        F.max("query_duration_ms").alias("max_duration_ms"),
    )


def concurrent_queries(
    query_log: DataFrame, start: _dt.datetime, end: _dt.datetime
) -> DataFrame:
    """Queries running on each host in every second of ``[start, end)``.

    A finished or failed-while-running row covers the whole seconds from
    ``event_time - floor(duration / 1000)`` to ``event_time``. Instead of
    expanding every run second by second, runs become +1/-1 change points,
    summed per (host, second) with a partial aggregate; a running sum over
    those change points (at most one row per host and second of the range)
    gives the level, and only the seconds between change points with a
    positive level are expanded. The expansion is exactly the output.
    """
    lo = micros_of(start) // 1_000_000
    hi = micros_of(end) // 1_000_000 - 1
    runs = (
        query_log.filter(F.col("type").isin(C.QUERY_FINISH, C.QUERY_FAILED_WHILE_RUNNING))
        .filter(F.col("event_time") >= F.timestamp_seconds(F.lit(lo)))
        .distinct()
        .select(
            "hostname",
            F.unix_seconds("event_time").alias("end_s"),
            (F.unix_seconds("event_time") - floor_div("query_duration_ms", 1000)).alias("start_s"),
        )
        .select(
            "hostname",
            F.greatest("start_s", F.lit(lo)).alias("a"),
            F.least("end_s", F.lit(hi)).alias("b"),
        )
        .filter(F.col("a") <= F.col("b"))
    )
    changes = (
        runs.select("hostname", F.col("a").alias("s"), F.lit(1).alias("d"))
        .unionByName(runs.select("hostname", (F.col("b") + 1).alias("s"), F.lit(-1).alias("d")))
        .groupBy("hostname", "s")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.partitionBy("hostname").orderBy("s")
    levels = changes.select(
        "hostname",
        "s",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.lead("s").over(w).alias("next_s"),
    ).filter((F.col("running") > 0) & F.col("next_s").isNotNull())
    return levels.select(
        "hostname",
        F.explode(F.sequence(F.col("s"), F.col("next_s") - 1)).alias("sec"),
        "running",
    ).select("hostname", F.timestamp_seconds("sec").alias("second"), "running")


def tracing_coverage(query_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Started queries against query spans, per host and UTC day.

    A start and a span match when host and query id are equal and the span starts within
    the second that the log names. ``coverage`` is the share of starts with a span (null
    without starts); ``unlogged_spans`` counts query spans without a start. Both sides
    meet on host, query id and second, so a reused id spreads over the seconds.
    """
    key = ["hostname", "query_id", "second"]
    starts = query_log.where(F.col("type") == C.QUERY_START).select(
        "hostname", "query_id", F.unix_seconds("event_time").alias("second")
    ).distinct()
    spans = raw.where(F.col("operation_name") == C.QUERY_OPERATION).select(
        "hostname", "trace_id", "span_id", "start_time_us",
        F.col("attribute")[C.QUERY_ID_KEY].alias("query_id"), floor_div("start_time_us", 1_000_000).alias("second"),
    )
    found = F.lit(True).alias("found")
    zero = F.lit(0).cast("long")
    day = F.to_date(F.timestamp_seconds("second"))
    logged = starts.join(spans.select(*key).distinct().select(*key, found), key, "left").select(
        "hostname", day.alias("day"), F.lit(1).alias("queries"), F.col("found").cast("int").alias("traced"), zero.alias("unlogged")
    )
    traced = (
        spans.join(starts.select(*key, found), key, "left")
        .groupBy("hostname", "trace_id", "span_id")
        .agg(F.max("found").alias("found"), F.min("second").alias("second"))
        .select("hostname", day.alias("day"), zero.alias("queries"), zero.alias("traced"), F.col("found").isNull().cast("int").alias("unlogged"))
    )
    totals = logged.unionByName(traced).groupBy("hostname", "day").agg(
        F.sum("queries").alias("queries"), F.coalesce(F.sum("traced"), zero).alias("traced"), F.sum("unlogged").alias("unlogged_spans")
    )
    coverage = F.when(F.col("queries") > 0, F.col("traced") / F.col("queries"))
    return totals.select("hostname", "day", "queries", "traced", coverage.alias("coverage"), "unlogged_spans")


def run_tracing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return tracing_coverage(t.query_log(), t.span_log())


def run_query_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return query_lifecycle(Tables(spark, data_dir).query_log())


def run_concurrent_queries_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return concurrent_queries(
        Tables(spark, data_dir).query_log(), C.DEFAULT_RANGE_START, C.DEFAULT_RANGE_END
    )


# --- DuckDB statements of the same results, over the input tables by name ---

QUERY_LIFECYCLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log)
SELECT hostname, query_id,
       min(initial_query_id) FILTER (WHERE initial_query_id <> '') AS initial_query_id,
       min(event_time) FILTER (WHERE type = 1) AS first_start,
       max(event_time) FILTER (WHERE type IN (2, 3, 4)) AS last_end,
       count(*) FILTER (WHERE type = 2) AS finishes,
       count(*) FILTER (WHERE type IN (3, 4)) AS failures,
       max(query_duration_ms) AS max_duration_ms
FROM d GROUP BY hostname, query_id
"""

CONCURRENT_QUERIES_PER_SECOND_SQL = """
WITH runs AS (
  SELECT DISTINCT * FROM query_log WHERE type IN (2, 4)
),
secs AS (
  SELECT hostname,
         unnest(generate_series(epoch(event_time)::BIGINT - query_duration_ms // 1000,
                                epoch(event_time)::BIGINT)) AS s
  FROM runs
)
SELECT hostname, make_timestamp(s * 1000000) AS second, count(*) AS running
FROM secs
WHERE s >= epoch(TIMESTAMP '2026-03-20 00:00:00')::BIGINT AND s < epoch(TIMESTAMP '2026-03-27 00:00:00')::BIGINT
GROUP BY hostname, s
"""

TRACING_COVERAGE_SQL = """
WITH starts AS (SELECT DISTINCT hostname, query_id, event_time FROM query_log WHERE type = 1),
spans AS (SELECT * FROM span_log WHERE operation_name = 'query'),
pairs AS (
  SELECT DISTINCT s.hostname, s.query_id, s.event_time, p.trace_id, p.span_id
  FROM starts s JOIN spans p ON p.hostname = s.hostname AND p.attribute['clickhouse.query_id'] = s.query_id
   AND p.start_time_us >= epoch_us(s.event_time) AND p.start_time_us < epoch_us(s.event_time) + 1000000
),
a AS (
  SELECT hostname, CAST(event_time AS DATE) AS day, count(*) AS queries,
         count(*) FILTER (WHERE (hostname, query_id, event_time) IN (SELECT (hostname, query_id, event_time) FROM pairs)) AS traced
  FROM starts GROUP BY ALL
),
b AS (
  SELECT hostname, CAST(make_timestamp(first) AS DATE) AS day, count(*) FILTER (WHERE NOT matched) AS unlogged
  FROM (SELECT hostname, trace_id, span_id, min(start_time_us) AS first,
               (hostname, trace_id, span_id) IN (SELECT (hostname, trace_id, span_id) FROM pairs) AS matched
        FROM spans GROUP BY ALL)
  GROUP BY ALL
)
SELECT hostname, day, coalesce(queries, 0) AS queries, coalesce(traced, 0) AS traced,
       CASE WHEN queries > 0 THEN traced / queries END AS coverage, coalesce(unlogged, 0) AS unlogged_spans
FROM a FULL JOIN b USING (hostname, day)
"""
