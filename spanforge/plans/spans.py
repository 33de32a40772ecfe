"""Projections of the raw span log: normalised, epoch-based and provenance views.

All are narrow transformations (no shuffle) except the topology joins, which
broadcast the size-checked node table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.functions.ids import hex_parent_id, hex_span_id, hex_trace_id
from spanforge.functions.maps import map_set, map_update, or_empty
from spanforge.functions.times import micros_of, timestamp_ms
from spanforge.operators.lookup import small_side
from spanforge.session import ensure_utc
from spanforge.sources.tables import Tables


def resource_attributes_expr(attribute="attribute", hostname="hostname"):
    """The span's attributes (null as empty) with ``server.address`` set to its host."""
    return map_set(or_empty(attribute), C.SERVER_ADDRESS_KEY, F.col(hostname))


def normalize_spans(raw: DataFrame, service: str = C.TRACE_TABLE_SERVICE) -> DataFrame:
    """Trace-table shape without query attribution.

    Hex ids, a constant service, start and finish truncated to the millisecond,
    and the duration in milliseconds from the untruncated microseconds.
    """
    return raw.select(
        hex_trace_id("trace_id").alias("TraceId"),
        hex_span_id("span_id").alias("SpanId"),
        hex_parent_id("parent_span_id").alias("ParentSpanId"),
        F.lit(service).alias("ServiceName"),
        F.col("operation_name").alias("SpanName"),
        timestamp_ms("start_time_us").alias("Timestamp"),
        timestamp_ms("finish_time_us").alias("FinishTimestamp"),
        F.col("finish_date").alias("FinishDate"),
        ((F.col("finish_time_us") - F.col("start_time_us")) / 1000.0).alias("Duration"),
        or_empty("attribute").alias("SpanAttributes"),
        F.col("hostname").alias("Hostname"),
    )


def epoch_spans(raw: DataFrame, unit: str = "s", service: str = C.TRACE_TABLE_SERVICE) -> DataFrame:
    """Spans with float epoch start and duration, in seconds (``s``) or ms (``ms``).

    The millisecond shape also carries the host, as the cluster-wide view does.
    """
    div = {"s": 1_000_000.0, "ms": 1_000.0}[unit]
    cols = [
        hex_trace_id("trace_id").alias("TraceId"),
        hex_span_id("span_id").alias("SpanId"),
        hex_parent_id("parent_span_id").alias("ParentSpanId"),
        F.lit(service).alias("ServiceName"),
        F.col("operation_name").alias("SpanName"),
        (F.col("start_time_us") / div).alias("Timestamp"),
        ((F.col("finish_time_us") - F.col("start_time_us")) / div).alias("Duration"),
        or_empty("attribute").alias("SpanAttributes"),
        resource_attributes_expr().alias("ResourceAttributes"),
    ]
    if unit == "ms":
        cols.append(F.col("hostname").alias("Hostname"))
    return raw.select(*cols)


def resource_attributes(raw: DataFrame) -> DataFrame:
    """Each span's resource map: its attributes with the host as ``server.address``."""
    return raw.select(
        "trace_id", "span_id", resource_attributes_expr().alias("ResourceAttributes")
    )


def node_positions(nodes: DataFrame) -> DataFrame:
    """``hostname -> Shard``: each node's 1-based rank by host name, as text.

    The topology has one row per node, so the window over the whole (size
    checked) table is a single small task.
    """
    return nodes.select(
        "hostname",
        F.row_number().over(Window.orderBy("hostname")).cast("string").alias("Shard"),
    )


def union_node_logs(raw: DataFrame, nodes: DataFrame) -> DataFrame:
    """The cluster-wide span log: every row once, tagged with ``Shard`` and ``Replica``.

    Each node's log is the set of rows it recorded, so the bag union of all node
    logs is the log itself; the provenance tags come from a broadcast lookup of
    the node's position. Hosts missing from the topology keep a null ``Shard``.
    """
    positions = small_side(node_positions(nodes))
    return raw.join(positions, "hostname", "left").select(
        *raw.columns, "Shard", F.col("hostname").alias("Replica")
    )


def with_topology(raw: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resource attributes with ``server.address``, ``server.shard`` and ``server.replica``.

    For a host missing from the topology only ``server.address`` is set, and
    any shard or replica entry already present is kept.
    """
    topo = small_side(
        nodes.select(
            "hostname",
            F.col("shard").alias("__shard"),
            F.col("replica").alias("__replica"),
            F.lit(True).alias("__known"),
        )
    )
    joined = raw.join(topo, "hostname", "left")
    base = or_empty("attribute")
    known = map_update(
        base,
        {
            C.SERVER_ADDRESS_KEY: F.col("hostname"),
            C.SERVER_SHARD_KEY: F.col("__shard"),
            C.SERVER_REPLICA_KEY: F.col("__replica"),
        },
    )
    unknown = map_set(base, C.SERVER_ADDRESS_KEY, F.col("hostname"))
    return joined.select(
        "trace_id",
        "span_id",
        "hostname",
        F.when(F.col("__known"), known)
        .otherwise(unknown)
        .alias("ResourceAttributes"),
    )


def spans_in_time_range(raw: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Spans whose start, truncated to the millisecond, lies in ``[start, end]``.

    The bounds are applied to the raw microseconds so they reach the Parquet
    scan: truncation keeps every start up to ``end + 999`` microseconds.
    """
    lo = micros_of(start)
    hi = micros_of(end) + 999
    return raw.filter(F.col("start_time_us").between(lo, hi))


# --- entry points -----------------------------------------------------------


def run_read_span_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, data_dir).span_log()


def run_union_node_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return union_node_logs(t.span_log(), t.nodes())


def run_normalize_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return normalize_spans(Tables(spark, data_dir).span_log())


def run_epoch_spans_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return epoch_spans(Tables(spark, data_dir).span_log(), "s")


def run_epoch_spans_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return epoch_spans(Tables(spark, data_dir).span_log(), "ms")


def run_resource_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return resource_attributes(Tables(spark, data_dir).span_log())


def run_with_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return with_topology(t.span_log(), t.nodes())


def run_spans_in_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spans_in_time_range(
        Tables(spark, data_dir).span_log(), C.DEFAULT_RANGE_START, C.DEFAULT_RANGE_END
    )


# --- DuckDB statements of the same results, over the input tables by name ---

_HEX = "lpad(lower(hex({c}::UBIGINT)), 16, '0')"
_EMPTY = "CAST(MAP {} AS MAP(VARCHAR, VARCHAR))"
_PROJECTED = f"""
  lower(replace(trace_id, '-', '')) AS TraceId,
  {_HEX.format(c="span_id")} AS SpanId,
  CASE WHEN parent_span_id = 0 THEN '' ELSE {_HEX.format(c="parent_span_id")} END AS ParentSpanId,
  'ClickHouse' AS ServiceName,
  operation_name AS SpanName"""

READ_SPAN_LOG_SQL = "SELECT * FROM span_log"

UNION_NODE_LOGS_SQL = """
WITH positions AS (
  SELECT hostname AS h, CAST(row_number() OVER (ORDER BY hostname) AS VARCHAR) AS Shard FROM nodes
)
SELECT s.*, p.Shard, s.hostname AS Replica FROM span_log s LEFT JOIN positions p ON p.h = s.hostname
"""

NORMALIZE_SPANS_SQL = f"""
SELECT {_PROJECTED},
  make_timestamp(start_time_us - start_time_us % 1000) AS Timestamp,
  make_timestamp(finish_time_us - finish_time_us % 1000) AS FinishTimestamp,
  finish_date AS FinishDate,
  (finish_time_us - start_time_us) / 1000.0 AS Duration,
  coalesce(attribute, {_EMPTY}) AS SpanAttributes,
  hostname AS Hostname
FROM span_log
"""

EPOCH_SPANS_SECONDS_SQL = f"""
SELECT {_PROJECTED},
  start_time_us / 1000000.0 AS Timestamp,
  (finish_time_us - start_time_us) / 1000000.0 AS Duration,
  coalesce(attribute, {_EMPTY}) AS SpanAttributes,
  map_concat(coalesce(attribute, {_EMPTY}), MAP {{'server.address': hostname}}) AS ResourceAttributes
FROM span_log
"""

EPOCH_SPANS_MILLIS_SQL = f"""
SELECT {_PROJECTED},
  start_time_us / 1000.0 AS Timestamp,
  (finish_time_us - start_time_us) / 1000.0 AS Duration,
  coalesce(attribute, {_EMPTY}) AS SpanAttributes,
  map_concat(coalesce(attribute, {_EMPTY}), MAP {{'server.address': hostname}}) AS ResourceAttributes,
  hostname AS Hostname
FROM span_log
"""

RESOURCE_ATTRIBUTES_SQL = f"""
SELECT trace_id, span_id,
  map_concat(coalesce(attribute, {_EMPTY}), MAP {{'server.address': hostname}}) AS ResourceAttributes
FROM span_log
"""

WITH_TOPOLOGY_SQL = f"""
SELECT s.trace_id, s.span_id, s.hostname,
  CASE WHEN n.hostname IS NOT NULL
       THEN map_concat(coalesce(s.attribute, {_EMPTY}),
              MAP {{'server.address': s.hostname, 'server.shard': n.shard, 'server.replica': n.replica}})
       ELSE map_concat(coalesce(s.attribute, {_EMPTY}), MAP {{'server.address': s.hostname}})
  END AS ResourceAttributes
FROM span_log s LEFT JOIN nodes n ON n.hostname = s.hostname
"""

SPANS_IN_TIME_RANGE_SQL = """
SELECT * FROM span_log
WHERE make_timestamp(start_time_us - start_time_us % 1000)
      BETWEEN TIMESTAMP '2026-03-20 00:00:00' AND TIMESTAMP '2026-03-27 00:00:00'
"""
