"""Span-log hygiene, statistics, sampling, layout and wire export.

Per-operation and per-trace statistics are aggregates that combine map-side,
so one dominant operation or trace never gathers its rows in one task. Exact
percentiles locate the target rank on a coarse duration histogram first and
only then rank the values of the one histogram cell that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge import schemas
from spanforge.functions.ids import hex_parent_id, hex_span_id, hex_trace_id
from spanforge.functions.maps import sorted_entries
from spanforge.functions.sampling import keep_trace
from spanforge.functions.times import floor_div, floor_log2
from spanforge.operators.lookup import small_side
from spanforge.operators.ordered import values_at_ranks
from spanforge.session import ensure_utc, work_dir
from spanforge.sources.tables import Tables, month_of

QUANTILES = (0.5, 0.95, 0.99)
def _dur_us():
    return F.col("finish_time_us") - F.col("start_time_us")


def _dur_ms():
    return _dur_us() / 1000.0


# --- hygiene ----------------------------------------------------------------


def dedupe_span_log(raw: DataFrame) -> DataFrame:
    """One row per group of exact copies, with ``copies`` = the group's size.

    Maps compare by entries in any order; a null map equals only a null map.
    """
    keyed = raw.select(
        *[c for c in schemas.SPAN_LOG_COLUMNS if c != "attribute"],
        sorted_entries("attribute").alias("__attr"),
    )
    groups = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.select(
        *[c for c in schemas.SPAN_LOG_COLUMNS if c != "attribute"],
        F.map_from_entries("__attr").alias("attribute"),
        "copies",
    ).select(*schemas.SPAN_LOG_COLUMNS, "copies")


_TRACE_ID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def span_reasons() -> F.Column:
    """Sorted reason codes of the integrity rules a span-log row fails."""
    checks = [
        ("bad_trace_id", ~F.coalesce(F.col("trace_id").rlike(_TRACE_ID_PATTERN), F.lit(False))),
        ("finish_date_mismatch", F.col("finish_date") != F.to_date(F.timestamp_micros("finish_time_us"))),
        ("negative_duration", F.col("finish_time_us") < F.col("start_time_us")),
        (
            "query_without_id",
            (F.col("operation_name") == C.QUERY_OPERATION)
            & ~F.coalesce(F.map_contains_key("attribute", C.QUERY_ID_KEY), F.lit(False)),
        ),
        ("zero_span_id", F.col("span_id") == 0),
    ]
    codes = [F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in sorted(checks)]
    return F.array_compact(F.array(*codes))


def validate_span_log(
    raw: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> None:
    """Write passing rows to ``clean_path`` and failing rows, with their reasons,
    to ``quarantine_path``. Every row lands in exactly one of them. ``mode`` is
    a Spark save mode (``append`` for daily batches)."""
    checked = raw.withColumn("reasons", span_reasons())
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode(mode).parquet(clean_path)
    checked.filter(F.size("reasons") > 0).write.mode(mode).parquet(quarantine_path)


# --- sampling -----------------------------------------------------------------


def sample_traces(raw: DataFrame, probability: float = 0.1) -> DataFrame:
    """Rows of a repeatable ``probability`` fraction of whole traces."""
    return raw.filter(keep_trace("trace_id", probability))


def sampled_span_volume(raw: DataFrame, probability: float = 0.1) -> DataFrame:
    """Hourly span volume estimated from sampled whole traces, scaled by ``1 / p``."""
    hour = F.timestamp_micros(floor_div("start_time_us", 3_600_000_000) * 3_600_000_000)
    return (
        sample_traces(raw, probability)
        .groupBy(hour.alias("hour"))
        .agg((F.count(F.lit(1)) / F.lit(float(probability))).alias("est_spans"))
    )


def distinct_traces_per_hour(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct traces per hour of span start, from mergeable HLL sketches.

    ``lg_k = 14`` gives a relative standard error of about 0.8%.
    """
    hour = F.timestamp_micros(floor_div("start_time_us", 3_600_000_000) * 3_600_000_000)
    return raw.groupBy(hour.alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trace_id", lg_k)).alias("traces")
    )


# --- statistics -------------------------------------------------------------


def operation_latency_stats(raw: DataFrame) -> DataFrame:
    """Count, min, max, mean and total span duration (ms) per operation."""
    d = _dur_ms()
    return raw.groupBy("operation_name").agg(
        F.count(F.lit(1)).alias("spans"),
        F.min(d).alias("min_ms"),
        F.max(d).alias("max_ms"),
        F.avg(d).alias("avg_ms"),
        F.sum(d).alias("total_ms"),
    )


def operation_latency_percentiles(raw: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Exact nearest-rank percentiles (ms) per operation."""
    # Target rank ceil(q * n) in exact integer arithmetic, with q in basis points.
    points = [int(round(q * 10_000)) for q in quantiles]
    picked = values_at_ranks(
        raw.select("operation_name", _dur_us().alias("us")), "operation_name", "us",
        lambda n: [F.greatest(floor_div(n * bp + 9_999, 10_000), F.lit(1)) for bp in points],
    )
    names = [f"p{int(round(q * 100))}_ms" for q in quantiles]
    return picked.groupBy("operation_name").agg(
        F.first("n").alias("spans"),
        *[F.max(F.when(F.col("i") == i, F.col("us") / 1000.0)).alias(n) for i, n in enumerate(names)],
    )


def operation_latency_percentiles_approx(
    raw: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles (ms) per operation, rank error about ``n / accuracy``.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges the summaries map-side; every answer is one of the group's values.
    """
    names = [f"p{int(round(q * 100))}_ms" for q in quantiles]
    return raw.groupBy("operation_name").agg(
        F.count(F.lit(1)).alias("spans"),
        F.percentile_approx(_dur_ms(), list(quantiles), accuracy).alias("__p"),
    ).select(
        "operation_name",
        "spans",
        *[F.col("__p")[i].alias(n) for i, n in enumerate(names)],
    )


def top_operations_by_time(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` operations with the most total span time (µs), ranked."""
    per_op = raw.groupBy("operation_name").agg(
        F.sum(_dur_us()).alias("total_us"), F.count(F.lit(1)).alias("spans")
    )
    top = per_op.orderBy(F.col("total_us").desc(), F.col("operation_name").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("total_us").desc(), F.col("operation_name").asc()))
        .alias("rank"),
        "operation_name",
        "total_us",
        "spans",
    )


def trace_duration_histogram(raw: DataFrame) -> DataFrame:
    """Traces per power-of-two duration bucket in ms; bucket -1 holds D < 1 ms."""
    per_trace = raw.groupBy("trace_id").agg(
        (F.max("finish_time_us") - F.min("start_time_us")).alias("d")
    )
    ms = floor_div("d", 1000)
    bucket = F.when(F.col("d") < 1000, F.lit(-1)).otherwise(floor_log2(ms))
    return (
        per_trace.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("traces"))
        .select(
            "bucket",
            "traces",
            F.when(F.col("bucket") < 0, F.lit(0.0))
            .otherwise(F.pow(F.lit(2.0), F.col("bucket")))
            .alias("lower_ms"),
        )
    )


def trace_bounds(raw: DataFrame, unit: str = "s") -> DataFrame:
    """Earliest start and latest finish per trace, floored to whole seconds or ms."""
    div = {"s": 1_000_000, "ms": 1_000}[unit]
    return raw.groupBy("trace_id").agg(
        floor_div(F.min("start_time_us"), div).alias("Start"),
        floor_div(F.max("finish_time_us"), div).alias("End"),
    )


def traces_spanning_hosts(raw: DataFrame) -> DataFrame:
    """Traces recorded on two or more hosts, with the sorted host list and span count.

    The host set of a trace is bounded by the cluster size.
    """
    per_trace = raw.groupBy("trace_id").agg(
        F.array_sort(F.collect_set("hostname")).alias("host_list"),
        F.countDistinct("span_id").alias("spans"),
    )
    return per_trace.select(
        "trace_id", F.size("host_list").cast("long").alias("hosts"), "host_list", "spans"
    ).filter(F.col("hosts") >= 2)


# --- layout and export --------------------------------------------------------


def write_span_log(raw: DataFrame, path: str, mode: str = "append") -> bool:
    """Write span-log rows partitioned by finish month, sorted within files by
    ``(finish_date, finish_time_us, trace_id)``.

    ``append`` adds rows; ``create_if_absent`` writes only when no table exists
    at ``path`` (returns False and leaves it unchanged otherwise);
    ``truncate`` replaces all contents.
    """
    spark_mode = {"append": "append", "create_if_absent": "ignore", "truncate": "overwrite"}[mode]
    if mode == "create_if_absent" and _exists(raw.sparkSession, path):
        return False
    (
        raw.withColumn("month", month_of("finish_date"))
        .repartitionByRange("month", "finish_date", "finish_time_us")
        .sortWithinPartitions("month", "finish_date", "finish_time_us", "trace_id")
        .write.mode(spark_mode)
        .partitionBy("month")
        .parquet(path)
    )
    return True


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_span_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.SPAN_LOG_COLUMNS, "month")


def zipkin_spans(raw: DataFrame, service: str = C.EXPORT_SERVICE) -> DataFrame:
    """Spans in a tracing tool's wire shape: hex ids, µs start and duration,
    a local endpoint and the thread number."""
    return raw.select(
        hex_trace_id("trace_id").alias("traceId"),
        hex_parent_id("parent_span_id").alias("parentId"),
        hex_span_id("span_id").alias("id"),
        F.col("operation_name").alias("name"),
        F.col("start_time_us").alias("timestamp"),
        _dur_us().alias("duration"),
        F.struct(F.lit(service).alias("serviceName")).alias("localEndpoint"),
        F.col("attribute")[C.THREAD_NUM_KEY].alias("thread_num"),
        *[c for c in ("hostname", "shard", "replica") if c in raw.columns],
    )


ZIPKIN_SCHEMA = (
    "traceId string, parentId string, id string, name string, timestamp bigint, "
    "duration bigint, localEndpoint struct<serviceName:string>, thread_num string"
)


def zipkin_cluster_spans(raw: DataFrame, nodes: DataFrame) -> DataFrame:
    """The wire export plus the recording host and its shard and replica macros."""
    topo = small_side(nodes.select("hostname", "shard", "replica"))
    return zipkin_spans(raw.join(topo, "hostname", "left"))


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the export as JSON lines files (``mode`` is a Spark save mode)."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


# --- entry points -----------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, data_dir).span_log()


def run_dedupe_span_log(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "span_log_deduped")
    dedupe_span_log(_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_validate_span_log(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "span_log_validated")
    validate_span_log(_raw(spark, data_dir), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def run_sample_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_traces(_raw(spark, data_dir), 0.1)


def run_sampled_span_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_span_volume(_raw(spark, data_dir), 0.1)


def run_distinct_traces_per_bucket_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_traces_per_hour(_raw(spark, data_dir))


def run_operation_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_latency_stats(_raw(spark, data_dir))


def run_operation_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_latency_percentiles(_raw(spark, data_dir))


def run_operation_latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_latency_percentiles_approx(_raw(spark, data_dir))


def run_top_operations_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_operations_by_time(_raw(spark, data_dir))


def run_trace_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_duration_histogram(_raw(spark, data_dir))


def run_trace_bounds_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_bounds(_raw(spark, data_dir), "s")


def run_trace_bounds_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_bounds(_raw(spark, data_dir), "ms")


def run_traces_spanning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces_spanning_hosts(_raw(spark, data_dir))


def run_load_span_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-if-absent, append, then truncate-then-load; read the table back."""
    raw = _raw(spark, data_dir)
    path = work_dir(spark, "span_log_table")
    write_span_log(raw, path, "create_if_absent")
    write_span_log(raw, path, "create_if_absent")
    write_span_log(raw, path, "append")
    write_span_log(raw, path, "truncate")
    return read_span_table(spark, path)


def run_export_zipkin_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "zipkin_export")
    export_json(zipkin_spans(_raw(spark, data_dir)), path)
    return spark.read.schema(ZIPKIN_SCHEMA).json(path)


def run_export_zipkin_cluster_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    path = work_dir(spark, "zipkin_cluster_export")
    export_json(zipkin_cluster_spans(raw, Tables(spark, data_dir).nodes()), path)
    return spark.read.schema(
        ZIPKIN_SCHEMA + ", hostname string, shard string, replica string"
    ).json(path)


# --- DuckDB statements of the same results, over the input tables by name ---

_D_MS = "(finish_time_us - start_time_us) / 1000.0"

DEDUPE_SPAN_LOG_SQL = """
SELECT hostname, trace_id, span_id, parent_span_id, operation_name, start_time_us,
       finish_time_us, finish_date, attribute, count(*) AS copies
FROM span_log GROUP BY ALL
"""

VALIDATE_SPAN_LOG_SQL = """
WITH checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(trace_id,
           '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) THEN 'bad_trace_id' END,
      CASE WHEN finish_date <> CAST(make_timestamp(finish_time_us) AS DATE) THEN 'finish_date_mismatch' END,
      CASE WHEN finish_time_us < start_time_us THEN 'negative_duration' END,
      CASE WHEN operation_name = 'query'
            AND NOT coalesce(map_contains(attribute, 'clickhouse.query_id'), false) THEN 'query_without_id' END,
      CASE WHEN span_id = 0 THEN 'zero_span_id' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM span_log
)
SELECT * FROM checked WHERE len(reasons) > 0
"""

OPERATION_LATENCY_STATS_SQL = f"""
SELECT operation_name, count(*) AS spans, min({_D_MS}) AS min_ms, max({_D_MS}) AS max_ms,
       avg({_D_MS}) AS avg_ms, sum({_D_MS}) AS total_ms
FROM span_log GROUP BY operation_name
"""

OPERATION_LATENCY_PERCENTILES_SQL = f"""
WITH ranked AS (
  SELECT operation_name, {_D_MS} AS d,
         row_number() OVER (PARTITION BY operation_name ORDER BY finish_time_us - start_time_us) AS r,
         count(*) OVER (PARTITION BY operation_name) AS n
  FROM span_log
)
SELECT operation_name, max(n) AS spans,
       min(d) FILTER (WHERE r >= (5000 * n + 9999) // 10000) AS p50_ms,
       min(d) FILTER (WHERE r >= (9500 * n + 9999) // 10000) AS p95_ms,
       min(d) FILTER (WHERE r >= (9900 * n + 9999) // 10000) AS p99_ms
FROM ranked GROUP BY operation_name
"""

TOP_OPERATIONS_BY_TIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_us DESC, operation_name) AS INTEGER) AS rank,
       operation_name, total_us, spans
FROM (SELECT operation_name, sum(finish_time_us - start_time_us) AS total_us, count(*) AS spans
      FROM span_log GROUP BY operation_name)
ORDER BY total_us DESC, operation_name LIMIT 5
"""

TRACE_DURATION_HISTOGRAM_SQL = """
WITH per_trace AS (
  SELECT trace_id, max(finish_time_us) - min(start_time_us) AS d FROM span_log GROUP BY trace_id
),
b AS (
  SELECT CASE WHEN d < 1000 THEN -1 ELSE CAST(floor(log2(d // 1000)) AS INTEGER) END AS bucket
  FROM per_trace
)
SELECT bucket, count(*) AS traces, CASE WHEN bucket < 0 THEN 0.0 ELSE pow(2.0, bucket) END AS lower_ms
FROM b GROUP BY bucket
"""

TRACE_BOUNDS_SECONDS_SQL = """
SELECT trace_id, CAST(floor(min(start_time_us) / 1000000) AS BIGINT) AS Start,
       CAST(floor(max(finish_time_us) / 1000000) AS BIGINT) AS "End"
FROM span_log GROUP BY trace_id
"""

TRACE_BOUNDS_MILLIS_SQL = """
SELECT trace_id, CAST(floor(min(start_time_us) / 1000) AS BIGINT) AS Start,
       CAST(floor(max(finish_time_us) / 1000) AS BIGINT) AS "End"
FROM span_log GROUP BY trace_id
"""

TRACES_SPANNING_HOSTS_SQL = """
SELECT trace_id, count(DISTINCT hostname) AS hosts, list_sort(list(DISTINCT hostname)) AS host_list,
       count(DISTINCT span_id) AS spans
FROM span_log GROUP BY trace_id HAVING count(DISTINCT hostname) >= 2
"""

LOAD_SPAN_LOG_SQL = "SELECT *, year(finish_date) * 100 + month(finish_date) AS month FROM span_log"

INGEST_SPAN_STREAM_SQL = LOAD_SPAN_LOG_SQL

_ZIPKIN = """
  lower(replace(s.trace_id, '-', '')) AS traceId,
  CASE WHEN s.parent_span_id = 0 THEN '' ELSE lpad(lower(hex(s.parent_span_id::UBIGINT)), 16, '0') END AS parentId,
  lpad(lower(hex(s.span_id::UBIGINT)), 16, '0') AS id,
  s.operation_name AS name,
  s.start_time_us AS timestamp,
  s.finish_time_us - s.start_time_us AS duration,
  {'serviceName': 'clickhouse'} AS localEndpoint,
  s.attribute['clickhouse.thread_num'] AS thread_num"""

EXPORT_ZIPKIN_SPANS_SQL = f"SELECT {_ZIPKIN} FROM span_log s"

EXPORT_ZIPKIN_CLUSTER_SPANS_SQL = f"""
SELECT {_ZIPKIN}, s.hostname, n.shard, n.replica
FROM span_log s LEFT JOIN nodes n ON n.hostname = s.hostname
"""
