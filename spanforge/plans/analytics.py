"""Operational analytics over spans: latency anomalies, recurring trace shapes
and a next-day volume forecast.

All three are aggregates over the whole span log followed by joins against
small per-key baselines (one row per operation, host and hour of day; per
shape; per host and hour), which adaptive execution broadcasts when their
measured size is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.functions.times import floor_div, micros_of
from spanforge.operators.tree import resolve_forest
from spanforge.plans.structure import span_nodes
from spanforge.session import ensure_utc
from spanforge.sources.tables import Tables

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def span_latency_anomalies(
    raw: DataFrame,
    as_of: _dt.datetime = C.DEFAULT_AS_OF,
    recent_days: int = 1,
    z_threshold: float = 3.0,
    min_history: int = 20,
) -> DataFrame:
    """Recent spans whose duration deviates strongly from their history.

    History is every span that started before ``as_of - recent_days``; recent
    spans started from then on. The baseline per (operation, host, hour of day)
    is the mean and standard deviation of ``ln(1 + duration_ms)`` over history,
    so one slow outlier does not dominate it. A recent span is flagged ``slow`` or
    ``fast`` when its z-score reaches ``z_threshold``. One whose history has fewer than
    ``min_history`` spans, or only equal durations, can't be judged and is returned
    with the direction ``no baseline`` and no z-score.
    """
    cut = micros_of(as_of) - recent_days * _DAY_US
    d_ms = (F.col("finish_time_us") - F.col("start_time_us")) / 1000.0
    spans = raw.select(
        "trace_id",
        "span_id",
        "operation_name",
        "hostname",
        "start_time_us",
        F.hour(F.timestamp_micros("start_time_us")).alias("hour_of_day"),
        d_ms.alias("duration_ms"),
        F.log1p(F.greatest(d_ms, F.lit(0.0))).alias("ld"),
    )
    keys = ["operation_name", "hostname", "hour_of_day"]
    baseline = (
        spans.filter(F.col("start_time_us") < cut)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("history_spans"),
            F.avg("ld").alias("mu"),
            F.stddev_samp("ld").alias("sigma"),
        )
    )
    recent = spans.filter(F.col("start_time_us") >= cut)
    known = (F.col("history_spans") >= min_history) & (F.col("sigma") > 0)
    scored = recent.join(baseline, keys, "left").withColumn(
        "z_score", F.when(known, (F.col("ld") - F.col("mu")) / F.col("sigma"))
    )
    return scored.filter(F.col("z_score").isNull() | (F.abs("z_score") >= z_threshold)).select(
        "trace_id",
        "span_id",
        *keys,
        F.timestamp_micros("start_time_us").alias("start_time"),
        "duration_ms",
        F.expm1("mu").alias("baseline_ms"),
        F.coalesce("history_spans", F.lit(0).cast("long")).alias("history_spans"),
        "z_score",
        F.when(F.col("z_score").isNull(), "no baseline")
        .when(F.col("z_score") > 0, "slow")
        .otherwise("fast")
        .alias("direction"),
    )


def trace_shapes(raw: DataFrame) -> DataFrame:
    """Per trace: span count, depth, hosts, widest fan-out, query spans and duration."""
    nodes = span_nodes(raw)
    depth = resolve_forest(nodes, "trace_id", "span_id", "tree_parent")
    fanout = (
        nodes.filter(F.col("tree_parent").isNotNull())
        .groupBy("trace_id", "tree_parent")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("trace_id")
        .agg(F.max("k").alias("max_fanout"))
    )
    per_trace = raw.groupBy("trace_id").agg(
        F.countDistinct("span_id").alias("spans"),
        F.countDistinct("hostname").alias("hosts"),
        F.countDistinct(F.when(F.col("operation_name") == C.QUERY_OPERATION, F.col("span_id"))).alias(
            "query_spans"
        ),
        ((F.max("finish_time_us") - F.min("start_time_us")) / 1000.0).alias("duration_ms"),
    )
    depths = depth.groupBy("trace_id").agg(
        F.max("depth").alias("depth"),
        F.count(F.when(F.col("depth").isNull(), 1)).alias("cyclic_spans"),
    )
    return (
        per_trace.join(depths, "trace_id", "left")
        .join(fanout, "trace_id", "left")
        .select(
            "trace_id",
            "spans",
            F.when(F.col("cyclic_spans") == 0, F.col("depth")).alias("depth"),
            "hosts",
            F.coalesce("max_fanout", F.lit(0)).cast("long").alias("max_fanout"),
            "query_spans",
            "duration_ms",
        )
    )


def _band(column: str):
    """Power-of-two band of a count or duration: 0, 1-2, 3-6, 7-14 and so on."""
    return F.floor(F.log2(F.greatest(F.col(column), F.lit(0)) + 1)).cast("string")


def trace_shape_clusters(raw: DataFrame, outlier_factor: float = 3.0) -> DataFrame:
    """Group traces by structure and timing, and flag those far slower than their like.

    A shape is the depth and host count with the power-of-two bands of span count,
    widest fan-out and query spans, so runs of one query plan share it although they
    read a few parts more or less. A cluster is a shape and a duration band. A trace
    is an outlier when it runs longer than ``outlier_factor`` times the approximate
    median duration of its shape; being rare makes none.
    """
    shapes = trace_shapes(raw)
    parts = [_band("spans"), F.coalesce(F.col("depth").cast("string"), F.lit("cycle")), F.col("hosts").cast("string")]
    shapes = shapes.withColumn("shape", F.concat_ws("/", *parts, _band("max_fanout"), _band("query_spans")))
    per_shape = shapes.groupBy("shape").agg(
        F.count(F.lit(1)).alias("shape_traces"),
        F.percentile_approx("duration_ms", 0.5, 10_000).alias("shape_median_ms"),
    )
    out = shapes.join(per_shape, "shape")
    outlier = F.col("duration_ms") > F.lit(outlier_factor) * F.col("shape_median_ms")
    return out.select(
        "trace_id",
        "shape",
        F.concat_ws("/", "shape", _band("duration_ms")).alias("cluster"),
        "spans",
        "depth",
        "hosts",
        "max_fanout",
        "query_spans",
        "duration_ms",
        "shape_traces",
        "shape_median_ms",
        outlier.alias("is_outlier"),
    )


def span_volume_forecast(
    raw: DataFrame, query_log: DataFrame, as_of: _dt.datetime = C.DEFAULT_AS_OF, history_days: int = 7
) -> DataFrame:
    """Hourly span and query-start counts per host for the day starting at ``as_of``.

    Each forecast hour is the mean of the same hour of day over the
    ``history_days`` days before; hours without activity count as zero, so
    the mean is the sum over the window divided by its length.
    """
    day0 = micros_of(_dt.datetime.combine(as_of.date(), _dt.time()))
    lo = day0 - history_days * _DAY_US
    spans = (
        raw.filter(F.col("start_time_us").between(lo, day0 - 1))
        .groupBy("hostname", (F.pmod(floor_div("start_time_us", _HOUR_US), 24)).alias("hod"))
        .agg(F.count(F.lit(1)).alias("n_spans"))
    )
    q_us = F.unix_micros("event_time")
    queries = (
        query_log.filter(F.col("type") == C.QUERY_START)
        .filter(F.col("event_time").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(day0 - 1))))
        .groupBy("hostname", F.pmod(floor_div(q_us, _HOUR_US), 24).alias("hod"))
        .agg(F.count(F.lit(1)).alias("n_queries"))
    )
    both = spans.join(queries, ["hostname", "hod"], "full")
    return both.select(
        "hostname",
        F.timestamp_micros(F.lit(day0) + F.col("hod") * F.lit(_HOUR_US)).alias("hour"),
        (F.coalesce("n_spans", F.lit(0)) / F.lit(float(history_days))).alias("spans_forecast"),
        (F.coalesce("n_queries", F.lit(0)) / F.lit(float(history_days))).alias("queries_forecast"),
        F.lit(history_days).alias("history_days"),
    )


def run_span_latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return span_latency_anomalies(Tables(spark, data_dir).span_log())


def run_trace_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return trace_shape_clusters(Tables(spark, data_dir).span_log())


def run_span_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return span_volume_forecast(t.span_log(), t.query_log())
