"""Where errors of application traces begin, and what failing traces have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.operators.tree import resolve_forest
from spanforge.sources.tables import Tables


def error_origins(app_spans: DataFrame) -> DataFrame:
    """Per service, the errors that begin there and how many reach their trace's entry point.

    An error begins at a failed span without a failed child. Failed spans linked to
    failed parents form a forest; an error surfaces if the root of its tree is an entry
    point of the trace, that is, a span whose parent is not part of the trace.
    """
    parent = F.lower("ParentSpanId")
    spans = app_spans.groupBy("TraceId", F.lower("SpanId").alias("span")).agg(
        F.min(F.lower("ServiceName")).alias("service"),
        F.min(F.when(parent != "", parent)).alias("parent"),
        F.max(F.coalesce(F.col("StatusCode") == 2, F.lit(False))).alias("failed"),
    )
    above = spans.select("TraceId", F.col("span").alias("parent"), F.col("failed").alias("parent_failed"))
    failed = spans.where("failed").join(above, ["TraceId", "parent"], "left").select(
        "TraceId", "span", "service",
        F.when(F.col("parent_failed"), F.col("parent")).alias("cause_of"),
        F.col("parent_failed").isNull().alias("entry"),
    )
    roots = resolve_forest(failed, "TraceId", "span", "cause_of").select("TraceId", "span", "root")
    entries = failed.where("entry").select("TraceId", F.col("span").alias("root"), F.lit(True).alias("surfaces"))
    inner = failed.where("cause_of is not null").select("TraceId", F.col("cause_of").alias("span")).distinct()
    origins = failed.join(inner, ["TraceId", "span"], "left_anti")
    return origins.join(roots, ["TraceId", "span"]).join(entries, ["TraceId", "root"], "left").groupBy("service").agg(
        F.count("*").alias("origins"), F.count("surfaces").alias("surfaced"), F.count_distinct("TraceId").alias("traces")
    )


def failing_trace_attributes(app_spans: DataFrame) -> DataFrame:
    """How many traces with and without errors have each attribute value, and the shares of all such traces.

    A value counts once per trace, whether its spans or their resources have it.
    """
    failed = app_spans.where(F.col("StatusCode") == 2).select("TraceId").distinct().withColumn("failed", F.lit(True))
    entries = F.concat(*(F.coalesce(F.map_entries(c), F.array()) for c in ("SpanAttributes", "ResourceAttributes")))
    held = app_spans.select("TraceId", F.inline(entries)).where("value is not null").distinct()
    failing, healthy = F.count("failed"), F.count("*") - F.count("failed")
    totals = app_spans.select("TraceId").distinct().join(failed, "TraceId", "left").agg(
        failing.alias("all_failing"), healthy.alias("all_healthy")
    )
    counts = held.join(failed, "TraceId", "left").groupBy("key", "value").agg(failing.alias("failing"), healthy.alias("healthy"))
    return counts.join(F.broadcast(totals)).select(  # one row of totals
        "key", "value", "failing", "healthy",
        F.try_divide("failing", "all_failing").alias("failing_share"),
        F.try_divide("healthy", "all_healthy").alias("healthy_share"),
    )


def run_error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_origins(Tables(spark, data_dir).app_spans())


def run_failing_trace_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return failing_trace_attributes(Tables(spark, data_dir).app_spans())


# DuckDB statement of the same result: a walk down from the failed entry points.
ERROR_ORIGINS_SQL = """
WITH RECURSIVE sp AS (
  SELECT TraceId AS t, lower(SpanId) AS id, min(lower(ServiceName)) AS service,
         min(lower(ParentSpanId)) FILTER (WHERE ParentSpanId <> '') AS pid, bool_or(StatusCode = 2) AS failed
  FROM app_spans GROUP BY ALL
),
up AS (
  SELECT t, id FROM sp WHERE failed AND NOT EXISTS (SELECT 1 FROM sp p WHERE p.t = sp.t AND p.id = sp.pid)
  UNION ALL
  SELECT c.t, c.id FROM sp c JOIN up ON c.t = up.t AND c.pid = up.id WHERE c.failed
)
SELECT service, count(*), count(up.id), count(DISTINCT sp.t)
FROM sp LEFT JOIN up ON up.t = sp.t AND up.id = sp.id
WHERE failed AND NOT EXISTS (SELECT 1 FROM sp c WHERE c.t = sp.t AND c.pid = sp.id AND c.failed)
GROUP BY service
"""

FAILING_TRACE_ATTRIBUTES_SQL = """
WITH trace AS (SELECT "TraceId", coalesce(bool_or("StatusCode" = 2), false) AS failed FROM app_spans GROUP BY 1),
held AS (
  SELECT DISTINCT "TraceId", e.key AS key, e.value AS value
  FROM (SELECT "TraceId", unnest(map_entries("SpanAttributes")) AS e FROM app_spans
        UNION ALL SELECT "TraceId", unnest(map_entries("ResourceAttributes")) FROM app_spans)
  WHERE e.value IS NOT NULL
)
SELECT key, value, count(*) FILTER (WHERE failed) AS failing, count(*) FILTER (WHERE NOT failed) AS healthy,
       failing / nullif((SELECT count(*) FROM trace WHERE failed), 0),
       healthy / nullif((SELECT count(*) FROM trace WHERE NOT failed), 0)
FROM held JOIN trace USING ("TraceId") GROUP BY key, value
"""
