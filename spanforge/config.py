"""Names and defaults shared by every job.

Attribute keys, the constant service names and the default parameters of the
trace explorer live here so that no job spells them differently.
"""

from __future__ import annotations

import datetime as _dt

# Span attribute keys written by the database's query tracing.
QUERY_ID_KEY = "clickhouse.query_id"
INITIAL_QUERY_ID_KEY = "clickhouse.initial_query_id"
THREAD_NUM_KEY = "clickhouse.thread_num"
STATEMENT_KEY = "db.statement"

# Resource attribute keys set from the recording node.
SERVER_ADDRESS_KEY = "server.address"
SERVER_SHARD_KEY = "server.shard"
SERVER_REPLICA_KEY = "server.replica"

# Service name of database spans in the trace table, and in the wire export.
TRACE_TABLE_SERVICE = "ClickHouse"
EXPORT_SERVICE = "clickhouse"

# Operation name that marks the span of one query.
QUERY_OPERATION = "query"

# Service name of synthetic load, excluded from trace searches.
SYNTHETIC_LOAD_SERVICE = "loadgenerator"

# Query-log event types: 1 start, 2 finish, 3 failed before start,
# 4 failed while running.
QUERY_START = 1
QUERY_FINISH = 2
QUERY_FAILED_BEFORE_START = 3
QUERY_FAILED_WHILE_RUNNING = 4

# Query-log lookback of the attribution join, in days.
LOOKBACK_DAYS = 14

# Point in time the attribution lookback is measured from, when a caller gives none.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 30, 0, 0, 0)

# Query id used by the trace explorer when none is chosen.
DEFAULT_QUERY_ID = "dashboard-refresh"

# Time range used by the range-based explorer panels.
DEFAULT_RANGE_START = _dt.datetime(2026, 3, 20, 0, 0, 0)
DEFAULT_RANGE_END = _dt.datetime(2026, 3, 27, 0, 0, 0)

# Span-volume chart bucket, in seconds.
VOLUME_STEP_SECONDS = 5

# Row limits of the trace-detail panel and of the slowest-traces list.
TRACE_DETAIL_LIMIT = 1000
SLOWEST_TRACES_LIMIT = 100

# Latest-state sample query: users whose latest session has these values.
SAMPLE_CLICKS = 16
SAMPLE_PLATFORM = "Rat"

# Span flush interval of the ingest stream, in milliseconds.
INGEST_TRIGGER_MS = 7500
