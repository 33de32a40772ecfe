"""Application spans sent by services: loading, searching and summaries.

Application spans carry nanosecond durations and string span ids. Searches are
plain predicates that reach the Parquet scan; summaries are per-trace or
per-service aggregates that combine map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge import schemas
from spanforge.functions.maps import sorted_entries
from spanforge.functions.times import floor_div, ts_literal
from spanforge.session import ensure_utc, work_dir
from spanforge.sources.tables import Tables


def with_span_bounds(app_spans: DataFrame) -> DataFrame:
    """``Start = Timestamp``, ``End = Timestamp + floor(Duration / 1000)`` microseconds
    (floored toward minus infinity, so negative durations end before they
    start) and ``finish_date`` = UTC date of ``End``, in table column order."""
    end = F.timestamp_micros(F.unix_micros("Timestamp") + floor_div("Duration", 1000))
    return app_spans.select(
        *schemas.APP_SPANS_COLUMNS,
        F.col("Timestamp").alias("Start"),
        end.alias("End"),
    ).withColumn("finish_date", F.to_date("End")).select(*schemas.APP_SPAN_TABLE_COLUMNS)


def load_app_spans(app_spans: DataFrame, path: str) -> None:
    """Append application spans, with derived bounds, to the table at ``path``.

    The table is partitioned by ``finish_date``; loading twice doubles the rows.
    """
    (
        with_span_bounds(app_spans)
        .repartitionByRange("finish_date", "TraceId", "Start")
        .sortWithinPartitions("finish_date", "TraceId", "Start")
        .write.mode("append")
        .partitionBy("finish_date")
        .parquet(path)
    )


def read_app_span_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.APP_SPAN_TABLE_COLUMNS)


def load_totals(app_spans: DataFrame) -> DataFrame:
    """Spans per trace, with the load's total spans and traces on every row.

    The two totals are one global aggregate of the per-trace counts, fetched as
    two numbers, so no window over the whole table is needed.
    """
    per_trace = app_spans.groupBy("TraceId").agg(F.count(F.lit(1)).alias("spans"))
    tot = per_trace.agg(F.sum("spans"), F.count(F.lit(1))).first()
    total_spans = int(tot[0] or 0)
    total_traces = int(tot[1] or 0)
    return per_trace.select(
        "TraceId",
        "spans",
        F.lit(total_spans).cast("long").alias("total_spans"),
        F.lit(total_traces).cast("long").alias("total_traces"),
    )


def distinct_app_spans(app_spans: DataFrame) -> DataFrame:
    """Exactly repeated rows once; maps compare by their entries."""
    keyed = app_spans.select(
        *[c for c in schemas.APP_SPANS_COLUMNS if c not in ("SpanAttributes", "ResourceAttributes")],
        sorted_entries("SpanAttributes").alias("__sa"),
        sorted_entries("ResourceAttributes").alias("__ra"),
    )
    return keyed.distinct()


def error_rate_by_service(app_spans: DataFrame) -> DataFrame:
    """Daily spans, errors (status 2) and error rate per lower-cased service, over distinct rows."""
    d = distinct_app_spans(app_spans)
    return (
        d.groupBy(F.lower("ServiceName").alias("service"), F.to_date("Timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.count(F.when(F.col("StatusCode") == 2, 1)).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("spans"))
    )


def filter_spans(
    app_spans: DataFrame,
    service: str | None = None,
    name: str | None = None,
    tags: dict | None = None,
) -> DataFrame:
    """Equality filters on service, span name and attribute values; unset ones filter nothing."""
    cond = F.lit(True)
    if service is not None:
        cond = cond & (F.col("ServiceName") == service)
    if name is not None:
        cond = cond & (F.col("SpanName") == name)
    for k, v in (tags or {}).items():
        cond = cond & F.coalesce(F.col("SpanAttributes")[k] == v, F.lit(False))
    return app_spans.filter(cond)


def search_spans(
    app_spans: DataFrame,
    services: list[str],
    trace_ids: list[str] | None = None,
    exclude: tuple[str, ...] = (C.SYNTHETIC_LOAD_SERVICE,),
) -> DataFrame:
    """Service allow-list minus the synthetic load, and a trace-id list when set."""
    cond = F.col("ServiceName").isin(list(services))
    if exclude:
        cond = cond & ~F.col("ServiceName").isin(list(exclude))
    if trace_ids is not None:
        cond = cond & F.col("TraceId").isin(list(trace_ids))
    return app_spans.filter(cond)


def trace_summary(app_spans: DataFrame) -> DataFrame:
    """Per trace: first timestamp, service of the earliest span (ties by span
    id, then service) and the longest single span in milliseconds."""
    return app_spans.groupBy("TraceId").agg(
        F.min("Timestamp").alias("timestamp"),
        F.min(F.struct("Timestamp", "SpanId", "ServiceName")).alias("__first"),
        F.max("Duration").alias("__max"),
    ).select(
        "TraceId",
        "timestamp",
        F.col("__first.ServiceName").alias("service_name"),
        (F.col("__max") / 1_000_000.0).alias("max_duration_ms"),
    )


def slowest_traces(
    app_spans: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    services: list[str] | None = None,
    trace_ids: list[str] | None = None,
    k: int = C.SLOWEST_TRACES_LIMIT,
) -> DataFrame:
    """The ``k`` traces whose longest kept span is slowest.

    Filters apply to spans before grouping; ``services=None`` allows every
    service. The ranking is a top-k (duration descending, then trace id).
    """
    kept = app_spans.filter(F.col("Timestamp").between(ts_literal(start), ts_literal(end)))
    kept = kept.filter(F.col("ServiceName") != C.SYNTHETIC_LOAD_SERVICE)
    if services is not None:
        kept = kept.filter(F.col("ServiceName").isin(list(services)))
    if trace_ids is not None:
        kept = kept.filter(F.col("TraceId").isin(list(trace_ids)))
    per_trace = kept.groupBy("TraceId").agg(
        F.min("Timestamp").alias("timestamp"),
        F.min(F.struct("Timestamp", "SpanId", "ServiceName")).alias("__first"),
        F.max("Duration").alias("__max"),
    )
    return (
        per_trace.select(
            "timestamp",
            F.col("TraceId").alias("trace_id"),
            F.col("__first.ServiceName").alias("service_name"),
            (F.col("__max") / 1_000_000.0).alias("duration_ms"),
        )
        .orderBy(F.col("duration_ms").desc(), F.col("trace_id").asc())
        .limit(k)
    )


def service_dependency_edges(app_spans: DataFrame) -> DataFrame:
    """Calls between services: distinct (trace, child span) whose parent span
    is in the trace, counted per (caller, callee) in lower case.

    Span ids compare case-insensitively. Both sides are keyed by
    ``(TraceId, span id)``, so the join has no hot key even when one trace or
    one service dominates.
    """
    s = app_spans.select(
        "TraceId",
        F.lower("SpanId").alias("sid"),
        F.lower("ParentSpanId").alias("pid"),
        F.lower("ServiceName").alias("svc"),
    )
    parents = s.groupBy("TraceId", "sid").agg(F.min("svc").alias("parent_service"))
    children = s.filter(F.col("pid").isNotNull() & (F.col("pid") != "")).select(
        "TraceId", F.col("sid").alias("child"), F.col("pid").alias("sid"), "svc"
    )
    calls = (
        children.join(parents, ["TraceId", "sid"], "inner")
        .groupBy("TraceId", "child")
        .agg(F.min("parent_service").alias("parent_service"), F.min("svc").alias("child_service"))
    )
    return calls.groupBy("parent_service", "child_service").agg(
        F.count(F.lit(1)).alias("calls")
    )


# --- entry points -----------------------------------------------------------


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, data_dir).app_spans()


def run_load_app_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "app_span_table")
    load_app_spans(_app(spark, data_dir), path)
    return read_app_span_table(spark, path)


def run_app_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_totals(_app(spark, data_dir))


def run_app_error_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_by_service(_app(spark, data_dir))


def run_filter_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_spans(
        _app(spark, data_dir),
        service="checkout",
        name="handle checkout",
        tags={"component": "checkout"},
    )


def run_search_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_spans(
        _app(spark, data_dir), ["api-gateway", "checkout", C.SYNTHETIC_LOAD_SERVICE]
    )


def run_trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_summary(_app(spark, data_dir))


def run_slowest_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_traces(_app(spark, data_dir), C.DEFAULT_RANGE_START, C.DEFAULT_RANGE_END)


def run_service_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_dependency_edges(_app(spark, data_dir))


# --- DuckDB statements of the same results, over the input tables by name ---

_FLOOR_US = "((\"Duration\" - ((\"Duration\" % 1000) + 1000) % 1000) // 1000)"

LOAD_APP_SPANS_SQL = f"""
SELECT TraceId, SpanId, ParentSpanId, ServiceName, SpanName, "Timestamp", "Duration",
       "Timestamp" AS Start,
       make_timestamp(epoch_us("Timestamp") + {_FLOOR_US}) AS "End",
       CAST(make_timestamp(epoch_us("Timestamp") + {_FLOOR_US}) AS DATE) AS finish_date,
       SpanAttributes, ResourceAttributes, StatusCode, StatusMessage
FROM app_spans
"""

APP_SPAN_STREAM_LOAD_SQL = LOAD_APP_SPANS_SQL

APP_LOAD_TOTALS_SQL = """
SELECT TraceId, count(*) AS spans,
       (SELECT count(*) FROM app_spans) AS total_spans,
       (SELECT count(DISTINCT TraceId) FROM app_spans) AS total_traces
FROM app_spans GROUP BY TraceId
"""

APP_ERROR_RATE_BY_SERVICE_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_spans)
SELECT lower(ServiceName) AS service, CAST("Timestamp" AS DATE) AS day, count(*) AS spans,
       count(*) FILTER (WHERE StatusCode = 2) AS errors,
       (count(*) FILTER (WHERE StatusCode = 2)) / count(*) AS error_rate
FROM d GROUP BY service, day
"""

ERROR_RATE_STREAM_SQL = """
SELECT lower(ServiceName) AS service, date_trunc('minute', "Timestamp") AS window_start,
       count(*) AS spans, count(*) FILTER (WHERE StatusCode = 2) AS errors
FROM app_spans GROUP BY service, window_start
"""

FILTER_SPANS_SQL = """
SELECT * FROM app_spans
WHERE ServiceName = 'checkout' AND SpanName = 'handle checkout'
  AND coalesce(SpanAttributes['component'] = 'checkout', false)
"""

SEARCH_SPANS_SQL = """
SELECT * FROM app_spans
WHERE ServiceName IN ('api-gateway', 'checkout', 'loadgenerator') AND ServiceName <> 'loadgenerator'
"""

TRACE_SUMMARY_SQL = """
SELECT TraceId, min("Timestamp") AS timestamp,
       arg_min(ServiceName, {'t': "Timestamp", 's': SpanId, 'n': ServiceName}) AS service_name,
       max("Duration") / 1000000.0 AS max_duration_ms
FROM app_spans GROUP BY TraceId
"""

SLOWEST_TRACES_SQL = """
WITH kept AS (
  SELECT * FROM app_spans
  WHERE "Timestamp" BETWEEN TIMESTAMP '2026-03-20 00:00:00' AND TIMESTAMP '2026-03-27 00:00:00'
    AND ServiceName <> 'loadgenerator'
)
SELECT min("Timestamp") AS timestamp, TraceId AS trace_id,
       arg_min(ServiceName, {'t': "Timestamp", 's': SpanId, 'n': ServiceName}) AS service_name,
       max("Duration") / 1000000.0 AS duration_ms
FROM kept GROUP BY TraceId
ORDER BY duration_ms DESC, trace_id LIMIT 100
"""

SERVICE_DEPENDENCY_EDGES_SQL = """
WITH s AS (
  SELECT TraceId, lower(SpanId) AS sid, lower(ParentSpanId) AS pid, lower(ServiceName) AS svc FROM app_spans
),
parents AS (SELECT TraceId, sid, min(svc) AS parent_service FROM s GROUP BY TraceId, sid),
calls AS (
  SELECT c.TraceId, c.sid AS child, min(p.parent_service) AS parent_service, min(c.svc) AS child_service
  FROM s c JOIN parents p ON p.TraceId = c.TraceId AND p.sid = c.pid
  WHERE c.pid IS NOT NULL AND c.pid <> ''
  GROUP BY c.TraceId, c.sid
)
SELECT parent_service, child_service, count(*) AS calls FROM calls GROUP BY ALL
"""
