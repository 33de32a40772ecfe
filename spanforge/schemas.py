"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers pass these to ``spark.read.schema`` and
``spark.readStream.schema`` so that a file with a drifted schema fails loudly
instead of silently changing types. Unsigned 64-bit span ids are kept as
``decimal(20,0)`` because they overflow ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_MAP = T.MapType(T.StringType(), T.StringType(), True)
_ID = T.DecimalType(20, 0)

SPAN_LOG = T.StructType(
    [
        T.StructField("hostname", _STR),
        T.StructField("trace_id", _STR),
        T.StructField("span_id", _ID),
        T.StructField("parent_span_id", _ID),
        T.StructField("operation_name", _STR),
        T.StructField("start_time_us", T.LongType()),
        T.StructField("finish_time_us", T.LongType()),
        T.StructField("finish_date", T.DateType()),
        T.StructField("attribute", _MAP),
    ]
)

SPAN_LOG_COLUMNS = [f.name for f in SPAN_LOG.fields]

QUERY_LOG = T.StructType(
    [
        T.StructField("query_id", _STR),
        T.StructField("initial_query_id", _STR),
        T.StructField("type", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("hostname", _STR),
        T.StructField("query", _STR),
        T.StructField("query_duration_ms", T.LongType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("app", _STR),
        T.StructField("user_id", _STR),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("platform", _STR),
        T.StructField("clicks", T.LongType()),
        T.StructField("session_id", _STR),
    ]
)

APP_SPANS = T.StructType(
    [
        T.StructField("TraceId", _STR),
        T.StructField("SpanId", _STR),
        T.StructField("ParentSpanId", _STR),
        T.StructField("ServiceName", _STR),
        T.StructField("SpanName", _STR),
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("Duration", T.LongType()),
        T.StructField("SpanAttributes", _MAP),
        T.StructField("ResourceAttributes", _MAP),
        T.StructField("StatusCode", T.IntegerType()),
        T.StructField("StatusMessage", _STR),
    ]
)

APP_SPANS_COLUMNS = [f.name for f in APP_SPANS.fields]

# Column order of the application span table after loading.
APP_SPAN_TABLE_COLUMNS = [
    "TraceId",
    "SpanId",
    "ParentSpanId",
    "ServiceName",
    "SpanName",
    "Timestamp",
    "Duration",
    "Start",
    "End",
    "finish_date",
    "SpanAttributes",
    "ResourceAttributes",
    "StatusCode",
    "StatusMessage",
]

NODES = T.StructType(
    [
        T.StructField("hostname", _STR),
        T.StructField("shard", _STR),
        T.StructField("replica", _STR),
        T.StructField("cluster", _STR),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("traceparent", _STR),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Column order of the normalised trace table.
TRACE_TABLE_COLUMNS = [
    "TraceId",
    "SpanId",
    "ParentSpanId",
    "ServiceName",
    "SpanName",
    "Timestamp",
    "FinishTimestamp",
    "FinishDate",
    "Duration",
    "SpanAttributes",
    "ResourceAttributes",
    "Hostname",
    "Shard",
    "Replica",
]

TABLE_ACCESS = T.StructType(
    [
        T.StructField("access_id", T.LongType()),
        T.StructField("trace_id", _STR),
        T.StructField("span_id", _ID),
        T.StructField("database", _STR),
        T.StructField("table_name", _STR),
        T.StructField("read_rows", T.LongType()),
        T.StructField("read_bytes", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "span_log": SPAN_LOG,
    "query_log": QUERY_LOG,
    "sessions": SESSIONS,
    "app_spans": APP_SPANS,
    "nodes": NODES,
    "requests": REQUESTS,
    "table_access": TABLE_ACCESS,
}
