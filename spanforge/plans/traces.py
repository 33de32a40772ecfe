"""The trace table, the root-query index and the trace-explorer queries.

The trace table merges every node's span log, attributes each sub-query span to
the query that started it through the query log, and normalises ids, times and
attribute maps. A ``query`` span is matched to the query-log row of the same
query id that finished (or failed) at or after the span started, within the
lookback window; when that row names another query as its initial query, the
span's resource attributes gain ``clickhouse.initial_query_id``.

Only query spans enter the as-of join's shuffle; every other span is a narrow
projection. The explorer queries build on the trace table lazily, so Catalyst
prunes the columns and pushes the query-id predicates as far down as it can.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.functions.ids import hex_parent_id, hex_span_id, hex_trace_id
from spanforge.functions.maps import empty_map, or_empty, tag_list
from spanforge.functions.times import (
    date_literal,
    floor_div,
    micros_of,
    timestamp_ms,
    trunc_ms_micros,
    ts_literal,
)
from spanforge.operators.asof import asof_forward_join
from spanforge.operators.lookup import small_side
from spanforge.plans.spans import node_positions
from spanforge.session import cut_lineage, ensure_utc, work_dir
from spanforge.sources.tables import Tables, month_of

TRACE_VIEW = "otel_traces"
ROOT_INDEX_VIEW = "otel_traces_trace_id_ts"


def completed_queries(
    query_log: DataFrame, as_of: _dt.datetime = C.DEFAULT_AS_OF, days: int = C.LOOKBACK_DAYS
) -> DataFrame:
    """Query-log rows of finished or failed queries (type > 1) with
    ``event_date`` strictly after the date of ``as_of`` minus ``days``."""
    cutoff = as_of.date() - _dt.timedelta(days=days)
    return query_log.filter(
        (F.col("type") > 1) & (F.col("event_date") > date_literal(cutoff))
    ).select("query_id", "initial_query_id", "type", "event_time", "event_date")


def match_query_spans(raw: DataFrame, completed: DataFrame) -> DataFrame:
    """``raw`` plus ``match``: the nearest later-or-equal completed row of the
    span's query id, as ``struct(time, initial_query_id)`` (null id as ``''``).

    Only spans named ``query`` may match; times compare in microseconds.
    """
    return asof_forward_join(
        raw,
        completed,
        left_key=F.col("attribute")[C.QUERY_ID_KEY],
        left_time=F.col("start_time_us"),
        right_key=F.col("query_id"),
        right_time=F.unix_micros("event_time"),
        payload=[F.coalesce(F.col("initial_query_id"), F.lit("")).alias("initial_query_id")],
        eligible=F.col("operation_name") == C.QUERY_OPERATION,
    )


def asof_query_match(raw: DataFrame, query_log: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Each query span with the query-log row it matches, or nulls."""
    spans = raw.filter(F.col("operation_name") == C.QUERY_OPERATION)
    m = match_query_spans(spans, completed_queries(query_log, as_of))
    return m.select(
        "trace_id",
        "span_id",
        "start_time_us",
        F.col("attribute")[C.QUERY_ID_KEY].alias("query_id"),
        F.col("match.initial_query_id").alias("matched_initial_query_id"),
        F.timestamp_micros(F.col("match.time")).alias("matched_event_time"),
    )


def attributed_resources(attributes: str = "attribute", host: str = "hostname"):
    """Resource attributes of a matched span row (its ``attributes``, ``host`` and ``match``):
    its attributes with the host as ``server.address`` and, when the matched
    row names another query as the initial one, ``clickhouse.initial_query_id``.

    One ``map_concat`` over a filtered map, so the expression stays small
    wherever the optimizer copies it.
    """
    initial = F.col("match.initial_query_id")
    own_id = F.col(attributes)[C.QUERY_ID_KEY]
    started_by_other = F.coalesce(
        (initial != "") & (own_id.isNull() | (initial != own_id)), F.lit(False)
    )
    kept = F.map_filter(
        or_empty(attributes),
        lambda k, v: (k != F.lit(C.SERVER_ADDRESS_KEY))
        & ((k != F.lit(C.INITIAL_QUERY_ID_KEY)) | ~started_by_other),
    )
    return F.map_concat(
        kept,
        F.create_map(F.lit(C.SERVER_ADDRESS_KEY), F.col(host)),
        F.when(started_by_other, F.create_map(F.lit(C.INITIAL_QUERY_ID_KEY), initial)).otherwise(
            empty_map()
        ),
    )


def trace_table_rows(spans: DataFrame, positions: DataFrame, extra: tuple = ()) -> DataFrame:
    """Project matched span rows (span-log columns plus ``match``) to the trace table.

    ``extra`` names input columns carried through after the table's columns.
    """
    ra = attributed_resources()
    staged = spans.join(positions, "hostname", "left")
    return staged.select(
        hex_trace_id("trace_id").alias("TraceId"),
        hex_span_id("span_id").alias("SpanId"),
        hex_parent_id("parent_span_id").alias("ParentSpanId"),
        F.lit(C.TRACE_TABLE_SERVICE).alias("ServiceName"),
        F.col("operation_name").alias("SpanName"),
        timestamp_ms("start_time_us").alias("Timestamp"),
        timestamp_ms("finish_time_us").alias("FinishTimestamp"),
        F.col("finish_date").alias("FinishDate"),
        ((F.col("finish_time_us") - F.col("start_time_us")) / 1000.0).alias("Duration"),
        or_empty("attribute").alias("SpanAttributes"),
        ra.alias("ResourceAttributes"),
        F.col("hostname").alias("Hostname"),
        F.col("Shard"),
        F.col("hostname").alias("Replica"),
        *extra,
    )


def attribute_spans(
    raw: DataFrame, query_log: DataFrame, nodes: DataFrame, as_of: _dt.datetime = C.DEFAULT_AS_OF
) -> DataFrame:
    """The trace table: one row per span-log row, repeats kept, attributed.

    ``Shard`` is the host's 1-based position in the topology (null for a host
    missing from it); ``Hostname`` and ``Replica`` are the recording host.
    """
    matched = match_query_spans(raw, completed_queries(query_log, as_of))
    return trace_table_rows(matched, small_side(node_positions(nodes)))


def root_queries(trace: DataFrame, *extra: str) -> DataFrame:
    """The root-query index: ``query`` spans that no other query started, with ``extra`` columns.

    One row per such trace-table row, no aggregation: a sub-query whose finish
    row is missing, too old or in an earlier whole second than its start finds
    no match and is listed here as a root.
    """
    return trace.filter(
        (F.col("SpanName") == C.QUERY_OPERATION)
        & ~F.map_contains_key("ResourceAttributes", C.INITIAL_QUERY_ID_KEY)
    ).select(
        "Replica",
        "TraceId",
        F.coalesce(F.col("SpanAttributes")[C.QUERY_ID_KEY], F.lit("")).alias("query_id"),
        F.coalesce(F.col("SpanAttributes")[C.STATEMENT_KEY], F.lit("")).alias("query"),
        F.col("Timestamp").alias("Start"),
        F.col("FinishTimestamp").alias("End"),
        *extra,
    )


def _keyed_to(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` (query-log rows) whose query id is among ``ids.query_id``."""
    return rows.join(ids, "query_id", "left_semi")


def query_trace_ids(
    raw: DataFrame, query_log: DataFrame, query_id: str, as_of: _dt.datetime = C.DEFAULT_AS_OF
) -> DataFrame:
    """:func:`trace_ids_for_query` computed from the raw logs, touching only the
    spans that can carry ``query_id``.

    A span's attribution depends only on the query-log rows of its own query
    id, so the as-of join runs on just the candidates: spans whose own
    ``clickhouse.query_id`` or stored ``clickhouse.initial_query_id`` is the
    id, and query spans of the query ids the log says it started.
    """
    qid = F.col("attribute")[C.QUERY_ID_KEY]
    completed = completed_queries(query_log, as_of)
    started = (
        completed.filter(F.coalesce(F.col("initial_query_id"), F.lit("")) == query_id)
        .select("query_id")
        .distinct()
    )
    own = raw.filter(qid == query_id).select("trace_id")
    by_start = raw.join(started, qid == started["query_id"], "left_semi")
    stored = raw.filter(F.col("attribute")[C.INITIAL_QUERY_ID_KEY] == query_id)
    cand = by_start.unionByName(stored)
    cand_ids = cand.select(qid.alias("query_id")).filter(F.col("query_id").isNotNull()).distinct()
    matched = match_query_spans(cand, _keyed_to(completed, cand_ids))
    hit = matched.filter(attributed_resources()[C.INITIAL_QUERY_ID_KEY] == query_id)
    return (
        own.unionByName(hit.select("trace_id"))
        .select(hex_trace_id("trace_id").alias("TraceId"))
        .distinct()
    )


def _attribute_subset(
    subset: DataFrame, query_log: DataFrame, nodes: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Trace-table rows of a subset of span-log rows, matched only against the
    query-log rows of the query ids in the subset."""
    qid = F.col("attribute")[C.QUERY_ID_KEY]
    sub_ids = subset.select(qid.alias("query_id")).filter(F.col("query_id").isNotNull()).distinct()
    completed = _keyed_to(completed_queries(query_log, as_of), sub_ids)
    return trace_table_rows(match_query_spans(subset, completed), small_side(node_positions(nodes)))


def _query_span_rows(raw: DataFrame, query_log: DataFrame, query_id: str, as_of) -> DataFrame:
    """Span-log rows of the query's traces; the trace ids are found once and written."""
    ids = cut_lineage(query_trace_ids(raw, query_log, query_id, as_of))
    return raw.join(ids, hex_trace_id(raw["trace_id"]) == ids["TraceId"], "left_semi")


def query_spans_table(
    raw: DataFrame,
    query_log: DataFrame,
    nodes: DataFrame,
    query_id: str,
    as_of: _dt.datetime = C.DEFAULT_AS_OF,
) -> DataFrame:
    """:func:`spans_for_query` from the raw logs: the trace-table rows of the
    query's traces, attributing only the spans of those traces."""
    rows = cut_lineage(_query_span_rows(raw, query_log, query_id, as_of))
    return _attribute_subset(rows, query_log, nodes, as_of)


def query_trace_detail(
    raw: DataFrame,
    query_log: DataFrame,
    nodes: DataFrame,
    query_id: str,
    as_of: _dt.datetime = C.DEFAULT_AS_OF,
    limit: int = C.TRACE_DETAIL_LIMIT,
) -> DataFrame:
    """:func:`trace_detail` from the raw logs.

    The panel's order (start to the millisecond, hex span id, hex parent id)
    depends only on raw columns and attribution changes only the resource
    attributes, so the earliest ``limit`` rows are chosen first, as a
    distributed top-k, and only those rows are attributed. They are written first,
    so that rows which tie at the limit are picked once.
    """
    rows = _query_span_rows(raw, query_log, query_id, as_of)
    top = rows.orderBy(
        trunc_ms_micros("start_time_us"), hex_span_id("span_id"), hex_parent_id("parent_span_id")
    ).limit(limit)
    return trace_detail(_attribute_subset(cut_lineage(top), query_log, nodes, as_of), query_id, limit, prefiltered=True)


def query_window_spans(
    raw: DataFrame,
    query_log: DataFrame,
    nodes: DataFrame,
    query_id: str,
    same_day: bool = False,
    as_of: _dt.datetime = C.DEFAULT_AS_OF,
) -> DataFrame:
    """:func:`spans_in_query_window` from the raw logs.

    The bounds come from the query's own root entries; they are applied to the
    raw start microseconds (a millisecond-truncated start is within
    ``[lo, hi]`` exactly when the raw start is within ``[lo, hi + 999]``)
    before any span is attributed.
    """
    roots = query_roots(raw, query_log, nodes, query_id, as_of)
    b = roots.agg(
        F.min(F.unix_micros("Start")).alias("lo"), F.max(F.unix_micros("End")).alias("hi")
    ).first()
    if b is None or b["lo"] is None or b["hi"] is None:
        return _attribute_subset(raw.limit(0), query_log, nodes, as_of)
    lo, hi = b["lo"], b["hi"] + 1_000_000
    rows = _query_span_rows(raw, query_log, query_id, as_of).filter(
        F.col("start_time_us").between(lo, hi + 999)
    )
    if same_day:
        rows = rows.filter(F.col("finish_date") == F.to_date(F.timestamp_micros(F.lit(hi))))
    return _attribute_subset(cut_lineage(rows), query_log, nodes, as_of)


def query_roots(
    raw: DataFrame, query_log: DataFrame, nodes: DataFrame, query_id: str,
    as_of: _dt.datetime = C.DEFAULT_AS_OF,
) -> DataFrame:
    """The root-query index rows of one query id, attributing only its own spans."""
    own = raw.filter(F.col("attribute")[C.QUERY_ID_KEY] == query_id)
    completed = completed_queries(query_log, as_of).filter(F.col("query_id") == query_id)
    rows = trace_table_rows(match_query_spans(own, completed), small_side(node_positions(nodes)))
    return root_queries(rows).filter(F.col("query_id") == query_id)


def trace_ids_for_query(trace: DataFrame, query_id: str) -> DataFrame:
    """Distinct traces holding ``query_id`` as a query or as the query that started one."""
    ra = F.col("ResourceAttributes")
    return (
        trace.filter(
            (ra[C.INITIAL_QUERY_ID_KEY] == query_id) | (ra[C.QUERY_ID_KEY] == query_id)
        )
        .select("TraceId")
        .distinct()
    )


def spans_for_query(trace: DataFrame, query_id: str) -> DataFrame:
    """Every trace-table row of the traces of ``query_id``.

    A semi join: the trace ids are aggregated first, and adaptive execution
    broadcasts them when their measured size is small, else shuffles.
    """
    return trace.join(trace_ids_for_query(trace, query_id), "TraceId", "left_semi")


def trace_detail(
    trace: DataFrame, query_id: str, limit: int = C.TRACE_DETAIL_LIMIT, prefiltered: bool = False
) -> DataFrame:
    """The trace-viewer panel: earliest ``limit`` spans of the query's traces.

    Ordered by start, span id and parent id (a top-k, so no global sort); the
    sorted tag list is built after the limit. ``prefiltered`` says ``trace``
    already holds only the query's traces (see :func:`query_spans_table`).
    """
    spans = trace if prefiltered else spans_for_query(trace, query_id)
    top = spans.orderBy("Timestamp", "SpanId", "ParentSpanId", "TraceId").limit(limit)
    return top.select(
        F.col("TraceId").alias("traceID"),
        F.col("SpanId").alias("spanID"),
        F.col("ParentSpanId").alias("parentSpanID"),
        F.col("ServiceName").alias("serviceName"),
        F.col("SpanName").alias("operationName"),
        F.col("Timestamp").alias("startTime"),
        F.col("Duration").alias("duration"),
        tag_list("SpanAttributes").alias("tags"),
        F.col("ResourceAttributes").alias("serviceTags"),
    )


def query_time_bounds(roots: DataFrame, query_id: str) -> DataFrame:
    """One row: earliest ``Start`` and latest ``End`` plus one second of the
    query's root entries; nulls when it has none."""
    return roots.filter(F.col("query_id") == query_id).agg(
        F.min("Start").alias("trace_start"),
        (F.max("End") + F.expr("INTERVAL 1 SECOND")).alias("trace_end"),
    )


def spans_in_query_window(
    trace: DataFrame, roots: DataFrame, query_id: str, same_day: bool = False,
    prefiltered: bool = False,
) -> DataFrame:
    """The query's trace spans that start within its root entries' bounds.

    The bounds are one aggregated row, fetched as two scalars and applied as
    literal predicates; unknown ids give null bounds and no rows.
    """
    b = (
        roots.filter(F.col("query_id") == query_id)
        .agg(F.min(F.unix_micros("Start")).alias("lo"), F.max(F.unix_micros("End")).alias("hi"))
        .first()
    )
    spans = trace if prefiltered else spans_for_query(trace, query_id)
    if b is None or b["lo"] is None or b["hi"] is None:
        return spans.limit(0)
    lo = F.timestamp_micros(F.lit(b["lo"]))
    hi = F.timestamp_micros(F.lit(b["hi"] + 1_000_000))
    cond = F.col("Timestamp").between(lo, hi)
    if same_day:
        cond = cond & (F.col("FinishDate") == F.to_date(hi))
    return spans.filter(cond)


def lookup_query(roots: DataFrame, query_id: str) -> DataFrame:
    """Text and times of one root query id, ordered by text."""
    return (
        roots.filter(F.col("query_id") == query_id)
        .select("query_id", "query", "Start", "End")
        .orderBy("query")
    )


def list_query_ids(roots: DataFrame) -> DataFrame:
    """The selectable query ids, one per root entry (no de-duplication)."""
    return roots.select("query_id")


def traced_queries(roots: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Root queries started in ``[start, end]``, newest first."""
    return (
        roots.filter(F.col("Start").between(ts_literal(start), ts_literal(end)))
        .select(
            F.col("Replica").alias("host"),
            F.col("query").alias("sql"),
            "query_id",
            "Start",
            "End",
        )
        .orderBy(F.col("Start").desc())
    )


def span_volume(
    raw: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    step_seconds: int = C.VOLUME_STEP_SECONDS,
) -> DataFrame:
    """Spans per epoch-aligned bucket of ``step_seconds`` over ``[start, end]``.

    ``t`` is the bucket start in epoch milliseconds; empty buckets are absent.
    The range applies to the start truncated to the millisecond, on the raw
    column so that it reaches the scan; the count is a partial aggregate.
    """
    lo = micros_of(start)
    hi = micros_of(end) + 999
    step_ms = step_seconds * 1000
    ms = floor_div(trunc_ms_micros("start_time_us"), 1000)
    return (
        raw.filter(F.col("start_time_us").between(lo, hi))
        .select((floor_div(ms, step_ms) * step_ms).alias("t"))
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("t")
    )


def failed_query_traces(query_log: DataFrame, roots: DataFrame) -> DataFrame:
    """Failed query-log rows paired with the traces of root queries of the same id."""
    failed = (
        query_log.filter(F.col("type").isin(C.QUERY_FAILED_BEFORE_START, C.QUERY_FAILED_WHILE_RUNNING))
        .select("query_id", "hostname", "type", "event_time")
        .distinct()
    )
    traces = roots.select("query_id", "TraceId").distinct()
    return failed.join(traces, "query_id", "left").select(
        "query_id", "hostname", "type", "event_time", "TraceId"
    )


def query_fanout(trace: DataFrame) -> DataFrame:
    """Per initiating query: its sub-query spans, their hosts, traces and total time.

    Repeated rows of one span count once, with their largest duration. Both
    aggregations combine map-side, so a heavily reused initial id stays cheap.
    """
    ra = F.col("ResourceAttributes")
    subs = (
        trace.filter(
            (F.col("SpanName") == C.QUERY_OPERATION)
            & F.map_contains_key("ResourceAttributes", C.INITIAL_QUERY_ID_KEY)
        )
        .select(
            "TraceId",
            "SpanId",
            F.struct(
                F.col("Duration"),
                ra[C.INITIAL_QUERY_ID_KEY].alias("initial_query_id"),
                F.col("Hostname"),
            ).alias("s"),
        )
        .groupBy("TraceId", "SpanId")
        .agg(F.max("s").alias("s"))
    )
    return subs.groupBy(F.col("s.initial_query_id").alias("initial_query_id")).agg(
        F.count(F.lit(1)).alias("sub_queries"),
        F.countDistinct("s.Hostname").alias("hosts"),
        F.countDistinct("TraceId").alias("traces"),
        F.sum("s.Duration").alias("total_sub_ms"),
    )


def write_trace_table(trace: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the trace table partitioned by month of ``FinishDate``, sorted by
    finish date and trace inside each file so readers can skip row groups.

    ``mode`` is a Spark save mode; by default an existing table is an error."""
    (
        trace.withColumn("FinishMonth", month_of("FinishDate"))
        .repartitionByRange("FinishMonth", "FinishDate", "TraceId")
        .sortWithinPartitions("FinishMonth", "FinishDate", "TraceId")
        .write.mode(mode)
        .partitionBy("FinishMonth")
        .parquet(path)
    )


def register_views(
    spark: SparkSession, raw: DataFrame, query_log: DataFrame, nodes: DataFrame,
    as_of: _dt.datetime = C.DEFAULT_AS_OF,
) -> None:
    """Register the trace table and the root-query index for ad hoc SQL,
    replacing earlier definitions of the same names."""
    trace = attribute_spans(raw, query_log, nodes, as_of)
    trace.createOrReplaceTempView(TRACE_VIEW)
    root_queries(spark.table(TRACE_VIEW)).createOrReplaceTempView(ROOT_INDEX_VIEW)


# --- entry points -----------------------------------------------------------


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return attribute_spans(t.span_log(), t.query_log(), t.nodes())


def run_completed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return completed_queries(Tables(spark, data_dir).query_log())


def run_read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    from spanforge.sources.tables import read_query_log

    return read_query_log(spark, Tables(spark, data_dir).path("query_log"))


def run_asof_query_match(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return asof_query_match(t.span_log(), t.query_log())


def run_build_trace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trace table and return it read back (without the partition column)."""
    path = work_dir(spark, "trace_table")
    write_trace_table(_trace(spark, data_dir), path)
    return spark.read.parquet(path).drop("FinishMonth")


def run_build_root_query_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the root-query index table and return it read back."""
    path = work_dir(spark, "root_query_index")
    roots = root_queries(_trace(spark, data_dir))
    roots.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_register_trace_views(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    register_views(spark, t.span_log(), t.query_log(), t.nodes())
    return spark.sql(f"SELECT * FROM {ROOT_INDEX_VIEW}")


def _logs(spark: SparkSession, data_dir: str):
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return t.span_log(), t.query_log(), t.nodes()


def run_trace_ids_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, qlog, _ = _logs(spark, data_dir)
    return query_trace_ids(raw, qlog, C.DEFAULT_QUERY_ID)


def run_spans_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_spans_table(*_logs(spark, data_dir), C.DEFAULT_QUERY_ID)


def run_trace_detail_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_trace_detail(*_logs(spark, data_dir), C.DEFAULT_QUERY_ID)


def run_query_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_time_bounds(query_roots(*_logs(spark, data_dir), C.DEFAULT_QUERY_ID), C.DEFAULT_QUERY_ID)


def run_spans_in_query_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_window_spans(*_logs(spark, data_dir), C.DEFAULT_QUERY_ID)


def run_trace_detail_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trace-viewer panel within the time and the last day of the query's root entries."""
    spans = query_window_spans(*_logs(spark, data_dir), C.DEFAULT_QUERY_ID, same_day=True)
    return trace_detail(spans, C.DEFAULT_QUERY_ID, prefiltered=True)


def run_lookup_root_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_query(query_roots(*_logs(spark, data_dir), C.DEFAULT_QUERY_ID), C.DEFAULT_QUERY_ID)


def run_list_query_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_query_ids(root_queries(_trace(spark, data_dir)))


def run_traced_queries_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    start, end = C.DEFAULT_RANGE_START, C.DEFAULT_RANGE_END
    # On the raw column the range reaches the scan, and only its spans are attributed.
    raw = t.span_log().filter(F.col("start_time_us").between(micros_of(start), micros_of(end) + 999))
    return traced_queries(root_queries(attribute_spans(raw, t.query_log(), t.nodes())), start, end)


def run_span_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return span_volume(
        Tables(spark, data_dir).span_log(), C.DEFAULT_RANGE_START, C.DEFAULT_RANGE_END
    )


def run_failed_query_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    trace = _trace(spark, data_dir)
    return failed_query_traces(Tables(spark, data_dir).query_log(), root_queries(trace))


def run_query_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_fanout(_trace(spark, data_dir))


# --- DuckDB statements of the same results, over the input tables by name ---

_HEX_SPAN = "lpad(lower(hex({c}::UBIGINT)), 16, '0')"
_EMPTY_MAP = "CAST(MAP {} AS MAP(VARCHAR, VARCHAR))"

# The trace table: forward as-of attribution by brute force, then projection.
TRACE_TABLE_SQL_BODY = f"""
spans AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM span_log
),
completed AS (
  SELECT query_id, coalesce(initial_query_id, '') AS init, epoch_us(event_time) AS t
  FROM query_log WHERE type > 1 AND event_date > DATE '2026-03-16'
),
first_t AS (
  SELECT s.rid, min(c.t) AS t
  FROM spans s JOIN completed c
    ON s.operation_name = 'query' AND c.query_id = s.attribute['clickhouse.query_id']
   AND c.t >= s.start_time_us
  GROUP BY s.rid
),
matched AS (
  SELECT f.rid, f.t, min(c.init) AS init
  FROM first_t f JOIN spans s USING (rid)
  JOIN completed c ON c.query_id = s.attribute['clickhouse.query_id'] AND c.t = f.t
  GROUP BY f.rid, f.t
),
positions AS (
  SELECT hostname, CAST(row_number() OVER (ORDER BY hostname) AS VARCHAR) AS Shard FROM nodes
),
trace_table AS (
  SELECT
    lower(replace(s.trace_id, '-', '')) AS TraceId,
    {_HEX_SPAN.format(c="s.span_id")} AS SpanId,
    CASE WHEN s.parent_span_id = 0 THEN '' ELSE {_HEX_SPAN.format(c="s.parent_span_id")} END AS ParentSpanId,
    'ClickHouse' AS ServiceName,
    s.operation_name AS SpanName,
    make_timestamp(s.start_time_us - s.start_time_us % 1000) AS Timestamp,
    make_timestamp(s.finish_time_us - s.finish_time_us % 1000) AS FinishTimestamp,
    s.finish_date AS FinishDate,
    (s.finish_time_us - s.start_time_us) / 1000.0 AS Duration,
    coalesce(s.attribute, {_EMPTY_MAP}) AS SpanAttributes,
    CASE WHEN m.init IS NOT NULL AND m.init <> ''
              AND m.init IS DISTINCT FROM s.attribute['clickhouse.query_id']
         THEN map_concat(coalesce(s.attribute, {_EMPTY_MAP}),
                         MAP {{'server.address': s.hostname, 'clickhouse.initial_query_id': m.init}})
         ELSE map_concat(coalesce(s.attribute, {_EMPTY_MAP}), MAP {{'server.address': s.hostname}})
    END AS ResourceAttributes,
    s.hostname AS Hostname,
    p.Shard AS Shard,
    s.hostname AS Replica
  FROM spans s LEFT JOIN matched m USING (rid) LEFT JOIN positions p ON p.hostname = s.hostname
),
roots AS (
  SELECT Replica, TraceId,
         coalesce(SpanAttributes['clickhouse.query_id'], '') AS query_id,
         coalesce(SpanAttributes['db.statement'], '') AS query,
         Timestamp AS Start, FinishTimestamp AS "End"
  FROM trace_table
  WHERE SpanName = 'query' AND NOT map_contains(ResourceAttributes, 'clickhouse.initial_query_id')
),
query_traces AS (
  SELECT DISTINCT TraceId FROM trace_table
  WHERE ResourceAttributes['clickhouse.initial_query_id'] = 'dashboard-refresh'
     OR ResourceAttributes['clickhouse.query_id'] = 'dashboard-refresh'
)
"""

COMPLETED_QUERIES_SQL = """
SELECT query_id, initial_query_id, type, event_time, event_date
FROM query_log WHERE type > 1 AND event_date > DATE '2026-03-16'
"""

READ_QUERY_LOG_SQL = "SELECT query_id, initial_query_id, type, event_time, event_date FROM query_log"

ASOF_QUERY_MATCH_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY}
SELECT s.trace_id, s.span_id, s.start_time_us, s.attribute['clickhouse.query_id'] AS query_id,
       m.init AS matched_initial_query_id, make_timestamp(m.t) AS matched_event_time
FROM spans s LEFT JOIN matched m USING (rid)
WHERE s.operation_name = 'query'
"""

BUILD_TRACE_TABLE_SQL = f"WITH {TRACE_TABLE_SQL_BODY} SELECT * FROM trace_table"

BUILD_ROOT_QUERY_INDEX_SQL = f"WITH {TRACE_TABLE_SQL_BODY} SELECT * FROM roots"

TRACE_IDS_FOR_QUERY_SQL = f"WITH {TRACE_TABLE_SQL_BODY} SELECT TraceId FROM query_traces"

SPANS_FOR_QUERY_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY}
SELECT * FROM trace_table WHERE TraceId IN (SELECT TraceId FROM query_traces)
"""

TRACE_DETAIL_FOR_QUERY_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY}
SELECT TraceId AS traceID, SpanId AS spanID, ParentSpanId AS parentSpanID,
       ServiceName AS serviceName, SpanName AS operationName, Timestamp AS startTime,
       Duration AS duration,
       list_transform(list_sort(map_entries(SpanAttributes)),
                      lambda e: MAP {{'key': e.key, 'value': e.value}}) AS tags,
       ResourceAttributes AS serviceTags
FROM trace_table WHERE TraceId IN (SELECT TraceId FROM query_traces)
ORDER BY Timestamp, SpanId, ParentSpanId
LIMIT 1000
"""

QUERY_TIME_BOUNDS_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY}
SELECT min(Start) AS trace_start, max("End") + INTERVAL 1 SECOND AS trace_end
FROM roots WHERE query_id = 'dashboard-refresh'
"""

SPANS_IN_QUERY_WINDOW_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY},
bounds AS (
  SELECT min(Start) AS lo, max("End") + INTERVAL 1 SECOND AS hi
  FROM roots WHERE query_id = 'dashboard-refresh'
)
SELECT t.* FROM trace_table t, bounds b
WHERE t.TraceId IN (SELECT TraceId FROM query_traces) AND t.Timestamp BETWEEN b.lo AND b.hi
"""

TRACE_DETAIL_BOUNDED_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY},
bounds AS (
  SELECT min(Start) AS lo, max("End") + INTERVAL 1 SECOND AS hi
  FROM roots WHERE query_id = 'dashboard-refresh'
)
SELECT TraceId AS traceID, SpanId AS spanID, ParentSpanId AS parentSpanID,
       ServiceName AS serviceName, SpanName AS operationName, Timestamp AS startTime,
       Duration AS duration,
       list_transform(list_sort(map_entries(SpanAttributes)),
                      lambda e: MAP {{'key': e.key, 'value': e.value}}) AS tags,
       ResourceAttributes AS serviceTags
FROM trace_table t, bounds b
WHERE TraceId IN (SELECT TraceId FROM query_traces) AND t.Timestamp BETWEEN b.lo AND b.hi
  AND FinishDate = CAST(b.hi AS DATE)
ORDER BY Timestamp, SpanId, ParentSpanId, TraceId
LIMIT 1000
"""

LOOKUP_ROOT_QUERY_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY}
SELECT query_id, query, Start, "End" FROM roots WHERE query_id = 'dashboard-refresh' ORDER BY query
"""

LIST_QUERY_IDS_SQL = f"WITH {TRACE_TABLE_SQL_BODY} SELECT query_id FROM roots"

REGISTER_TRACE_VIEWS_SQL = BUILD_ROOT_QUERY_INDEX_SQL

TRACED_QUERIES_IN_RANGE_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY}
SELECT Replica AS host, query AS sql, query_id, Start, "End" FROM roots
WHERE Start BETWEEN TIMESTAMP '2026-03-20 00:00:00' AND TIMESTAMP '2026-03-27 00:00:00'
ORDER BY Start DESC
"""

SPAN_VOLUME_SERIES_SQL = """
SELECT (((start_time_us - start_time_us % 1000) // 1000) // 5000) * 5000 AS t, count(*) AS count
FROM span_log
WHERE make_timestamp(start_time_us - start_time_us % 1000)
      BETWEEN TIMESTAMP '2026-03-20 00:00:00' AND TIMESTAMP '2026-03-27 00:00:00'
GROUP BY t ORDER BY t
"""

FAILED_QUERY_TRACES_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY},
failed AS (
  SELECT DISTINCT query_id, hostname, type, event_time FROM query_log WHERE type IN (3, 4)
),
root_traces AS (SELECT DISTINCT query_id, TraceId FROM roots)
SELECT f.query_id, f.hostname, f.type, f.event_time, r.TraceId
FROM failed f LEFT JOIN root_traces r ON r.query_id = f.query_id
"""

QUERY_FANOUT_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY},
subs AS (
  SELECT TraceId, SpanId, arg_max(ResourceAttributes['clickhouse.initial_query_id'], Duration) AS I,
         arg_max(Hostname, Duration) AS Hostname, max(Duration) AS Duration
  FROM trace_table
  WHERE SpanName = 'query' AND map_contains(ResourceAttributes, 'clickhouse.initial_query_id')
  GROUP BY TraceId, SpanId
)
SELECT I AS initial_query_id, count(*) AS sub_queries, count(DISTINCT Hostname) AS hosts,
       count(DISTINCT TraceId) AS traces, sum(Duration) AS total_sub_ms
FROM subs GROUP BY I
"""
