"""Requests carrying a ``traceparent`` header, joined to the traces they started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.functions.headers import parse_traceparent
from spanforge.functions.ids import hex_trace_id
from spanforge.session import ensure_utc
from spanforge.sources.tables import Tables


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with the header's four fields (all null when malformed)."""
    return requests.withColumn("__tp", parse_traceparent("traceparent")).select(
        *requests.columns,
        F.col("__tp.version").alias("version"),
        F.col("__tp.trace_hex").alias("trace_hex"),
        F.col("__tp.parent_hex").alias("parent_hex"),
        F.col("__tp.flags").alias("flags"),
    )


def correlate_traceparent(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Each request joined to every span of its trace; malformed or unknown
    requests stay, once, with null span columns.

    Malformed headers bypass the join instead of entering it with a null key,
    which would hash them all to one task.
    """
    p = parsed_requests(requests).select(
        "request_id", "traceparent", "version", "trace_hex", "parent_hex", "flags"
    )
    spans = raw.select(
        hex_trace_id("trace_id").alias("trace_hex"), "span_id", "operation_name"
    )
    valid = p.filter(F.col("trace_hex").isNotNull())
    invalid = p.filter(F.col("trace_hex").isNull()).select(
        *p.columns,
        F.lit(None).cast("decimal(20,0)").alias("span_id"),
        F.lit(None).cast("string").alias("operation_name"),
    )
    joined = valid.join(spans, "trace_hex", "left").select(*invalid.columns)
    return joined.unionByName(invalid)


def request_latency(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Per traced request: delay until its trace started and until it finished, in µs."""
    p = (
        parsed_requests(requests)
        .filter(F.col("trace_hex").isNotNull())
        .dropDuplicates(["request_id"])
        .select("request_id", "trace_hex", F.unix_micros("received_at").alias("rx"))
    )
    bounds = raw.groupBy(hex_trace_id("trace_id").alias("trace_hex")).agg(
        F.min("start_time_us").alias("trace_start_us"),
        F.max("finish_time_us").alias("trace_end_us"),
    )
    return p.join(bounds, "trace_hex", "inner").select(
        "request_id",
        "trace_hex",
        "trace_start_us",
        "trace_end_us",
        (F.col("trace_start_us") - F.col("rx")).alias("queue_us"),
        (F.col("trace_end_us") - F.col("rx")).alias("latency_us"),
    )


def run_correlate_traceparent(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return correlate_traceparent(t.requests(), t.span_log())


def run_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return request_latency(t.requests(), t.span_log())


# --- DuckDB statements of the same results, over the input tables by name ---

_PARSED = """
parsed AS (
  SELECT *,
    regexp_full_match(coalesce(traceparent, ''), '[0-9a-f]{2}-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}')
      AND split_part(traceparent, '-', 1) <> 'ff'
      AND split_part(traceparent, '-', 2) <> repeat('0', 32)
      AND split_part(traceparent, '-', 3) <> repeat('0', 16) AS ok
  FROM requests
),
fields AS (
  SELECT request_id, traceparent, received_at,
    CASE WHEN ok THEN split_part(traceparent, '-', 1) END AS version,
    CASE WHEN ok THEN split_part(traceparent, '-', 2) END AS trace_hex,
    CASE WHEN ok THEN split_part(traceparent, '-', 3) END AS parent_hex,
    CASE WHEN ok THEN split_part(traceparent, '-', 4) END AS flags
  FROM parsed
)"""

CORRELATE_TRACEPARENT_SQL = f"""
WITH {_PARSED}
SELECT f.request_id, f.traceparent, f.version, f.trace_hex, f.parent_hex, f.flags,
       s.span_id, s.operation_name
FROM fields f LEFT JOIN span_log s ON lower(replace(s.trace_id, '-', '')) = f.trace_hex
"""

REQUEST_LATENCY_SQL = f"""
WITH {_PARSED},
one AS (SELECT DISTINCT request_id, trace_hex, epoch_us(received_at) AS rx FROM fields WHERE trace_hex IS NOT NULL),
bounds AS (
  SELECT lower(replace(trace_id, '-', '')) AS trace_hex, min(start_time_us) AS trace_start_us,
         max(finish_time_us) AS trace_end_us
  FROM span_log GROUP BY 1
)
SELECT o.request_id, o.trace_hex, b.trace_start_us, b.trace_end_us,
       b.trace_start_us - o.rx AS queue_us, b.trace_end_us - o.rx AS latency_us
FROM one o JOIN bounds b USING (trace_hex)
"""
