"""Every query with a DuckDB statement of its result agrees with it row for
row (as a multiset) on the dirty sample (nulls, repeats, hot keys)."""

import os

import pytest

import support as S
from spanforge.plans import appspans, errors, increments, queryindex, querylog, requests, runs, sessions, spanlog, spans, structure, traces, traceview, workload
from spanforge.streaming import assembly, jobs as streams, upkeep

CASES = [
    (traces.run_completed_queries, traces.COMPLETED_QUERIES_SQL),
    (traces.run_read_query_log, traces.READ_QUERY_LOG_SQL),
    (traces.run_asof_query_match, traces.ASOF_QUERY_MATCH_SQL),
    (traces.run_build_trace_table, traces.BUILD_TRACE_TABLE_SQL),
    (traces.run_build_root_query_index, traces.BUILD_ROOT_QUERY_INDEX_SQL),
    (traces.run_register_trace_views, traces.REGISTER_TRACE_VIEWS_SQL),
    (traces.run_trace_ids_for_query, traces.TRACE_IDS_FOR_QUERY_SQL),
    (traces.run_spans_for_query, traces.SPANS_FOR_QUERY_SQL),
    (traces.run_trace_detail_for_query, traces.TRACE_DETAIL_FOR_QUERY_SQL),
    (traces.run_query_time_bounds, traces.QUERY_TIME_BOUNDS_SQL),
    (traces.run_spans_in_query_window, traces.SPANS_IN_QUERY_WINDOW_SQL),
    (traces.run_trace_detail_bounded, traces.TRACE_DETAIL_BOUNDED_SQL),
    (traces.run_lookup_root_query, traces.LOOKUP_ROOT_QUERY_SQL),
    (traces.run_list_query_ids, traces.LIST_QUERY_IDS_SQL),
    (traces.run_traced_queries_in_range, traces.TRACED_QUERIES_IN_RANGE_SQL),
    (traces.run_span_volume_series, traces.SPAN_VOLUME_SERIES_SQL),
    (traces.run_failed_query_traces, traces.FAILED_QUERY_TRACES_SQL),
    (traces.run_query_fanout, traces.QUERY_FANOUT_SQL),
    (queryindex.run_index_query_traces, queryindex.INDEX_QUERY_TRACES_SQL),
    (spans.run_read_span_log, spans.READ_SPAN_LOG_SQL),
    (spans.run_union_node_logs, spans.UNION_NODE_LOGS_SQL),
    (spans.run_normalize_spans, spans.NORMALIZE_SPANS_SQL),
    (spans.run_epoch_spans_seconds, spans.EPOCH_SPANS_SECONDS_SQL),
    (spans.run_epoch_spans_millis, spans.EPOCH_SPANS_MILLIS_SQL),
    (spans.run_resource_attributes, spans.RESOURCE_ATTRIBUTES_SQL),
    (spans.run_with_topology, spans.WITH_TOPOLOGY_SQL),
    (spans.run_spans_in_time_range, spans.SPANS_IN_TIME_RANGE_SQL),
    (spanlog.run_dedupe_span_log, spanlog.DEDUPE_SPAN_LOG_SQL),
    (spanlog.run_validate_span_log, spanlog.VALIDATE_SPAN_LOG_SQL),
    (spanlog.run_operation_latency_stats, spanlog.OPERATION_LATENCY_STATS_SQL),
    (spanlog.run_operation_latency_percentiles, spanlog.OPERATION_LATENCY_PERCENTILES_SQL),
    (spanlog.run_top_operations_by_time, spanlog.TOP_OPERATIONS_BY_TIME_SQL),
    (spanlog.run_trace_duration_histogram, spanlog.TRACE_DURATION_HISTOGRAM_SQL),
    (spanlog.run_trace_bounds_seconds, spanlog.TRACE_BOUNDS_SECONDS_SQL),
    (spanlog.run_trace_bounds_millis, spanlog.TRACE_BOUNDS_MILLIS_SQL),
    (spanlog.run_traces_spanning_hosts, spanlog.TRACES_SPANNING_HOSTS_SQL),
    (spanlog.run_load_span_log, spanlog.LOAD_SPAN_LOG_SQL),
    (spanlog.run_export_zipkin_spans, spanlog.EXPORT_ZIPKIN_SPANS_SQL),
    (spanlog.run_export_zipkin_cluster_spans, spanlog.EXPORT_ZIPKIN_CLUSTER_SPANS_SQL),
    (querylog.run_tracing_coverage, querylog.TRACING_COVERAGE_SQL),
    (querylog.run_query_lifecycle, querylog.QUERY_LIFECYCLE_SQL),
    (querylog.run_concurrent_queries_per_second, querylog.CONCURRENT_QUERIES_PER_SECOND_SQL),
    (sessions.run_users_by_latest_state, sessions.USERS_BY_LATEST_STATE_SQL),
    (sessions.run_latest_state_per_user, sessions.LATEST_STATE_PER_USER_SQL),
    (sessions.run_sessions_daily_active_users, sessions.SESSIONS_DAILY_ACTIVE_USERS_SQL),
    (sessions.run_clicks_by_app_platform_month, sessions.CLICKS_BY_APP_PLATFORM_MONTH_SQL),
    (sessions.run_write_sessions_table, sessions.WRITE_SESSIONS_TABLE_SQL),
    (appspans.run_load_app_spans, appspans.LOAD_APP_SPANS_SQL),
    (appspans.run_app_load_totals, appspans.APP_LOAD_TOTALS_SQL),
    (appspans.run_app_error_rate_by_service, appspans.APP_ERROR_RATE_BY_SERVICE_SQL),
    (appspans.run_filter_spans, appspans.FILTER_SPANS_SQL),
    (appspans.run_search_spans, appspans.SEARCH_SPANS_SQL),
    (appspans.run_trace_summary, appspans.TRACE_SUMMARY_SQL),
    (appspans.run_slowest_traces, appspans.SLOWEST_TRACES_SQL),
    (appspans.run_service_dependency_edges, appspans.SERVICE_DEPENDENCY_EDGES_SQL),
    (requests.run_correlate_traceparent, requests.CORRELATE_TRACEPARENT_SQL),
    (requests.run_request_latency, requests.REQUEST_LATENCY_SQL),
    (structure.run_span_tree, structure.SPAN_TREE_SQL),
    (structure.run_subtree_totals, structure.SUBTREE_TOTALS_SQL),
    (structure.run_trace_critical_path, structure.TRACE_CRITICAL_PATH_SQL),
    (structure.run_span_self_time, structure.SPAN_SELF_TIME_SQL),
    (structure.run_broken_traces, structure.BROKEN_TRACES_SQL),
    (structure.run_host_call_edges, structure.HOST_CALL_EDGES_SQL),
    (traceview.run_trace_flame_graph, traceview.TRACE_FLAME_GRAPH_SQL),
    (traceview.run_adjust_clock_skew, traceview.ADJUST_CLOCK_SKEW_SQL),
    (traceview.run_span_critical_path_share, traceview.SPAN_CRITICAL_PATH_SHARE_SQL),
    (errors.run_error_origins, errors.ERROR_ORIGINS_SQL),
    (errors.run_failing_trace_attributes, errors.FAILING_TRACE_ATTRIBUTES_SQL),
    (runs.run_explain_slow_runs, runs.EXPLAIN_SLOW_RUNS_SQL),
    (runs.run_straggling_hosts, runs.STRAGGLING_HOSTS_SQL),
    (sessions.run_weekly_user_retention, sessions.WEEKLY_USER_RETENTION_SQL),
    (upkeep.run_maintain_trace_store, upkeep.EXPIRED_SPAN_TOTALS_SQL),
    (assembly.run_assemble_traces_stream, assembly.ASSEMBLED_TRACES_SQL),
    (workload.run_query_time_by_table, workload.QUERY_TIME_BY_TABLE_SQL),
    (workload.run_workload_by_statement, workload.WORKLOAD_BY_STATEMENT_SQL),
    (workload.run_unfinished_queries, workload.UNFINISHED_QUERIES_SQL),
    (streams.run_ingest_span_stream, spanlog.INGEST_SPAN_STREAM_SQL),
    (streams.run_app_span_stream_load, appspans.APP_SPAN_STREAM_LOAD_SQL),
    (streams.run_error_rate_stream, appspans.ERROR_RATE_STREAM_SQL),
    (streams.run_latest_state_stream, sessions.LATEST_STATE_STREAM_SQL),
    (streams.run_attribute_spans_stream, traces.BUILD_TRACE_TABLE_SQL),
    (increments.run_merge_trace_table_increment, traces.BUILD_TRACE_TABLE_SQL),
    (increments.run_load_trace_store, increments.LOAD_TRACE_STORE_SQL),
]

SCALES = [s for s in ("odd",) if os.path.isdir(S.data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = S.data_dir(scale)
    got = S.spark_rows(job(spark, folder))
    want = S.duck_rows(S.duck(folder), sql)
    assert got == want, S.diff(got, want)
