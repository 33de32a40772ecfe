"""Structured Streaming jobs over folders of arriving Parquet files.

Every job reads its files with the table's declared schema, keeps a checkpoint
under the shared checkpoint folder, and can be stopped and restarted at any
point without losing or repeating rows:

* Appending jobs use the file sink, whose commit log makes every micro-batch
  exactly-once.
* Running aggregates keep their state in the checkpoint's state store and emit
  updated rows (``update`` mode) through ``foreachBatch`` into an upsert log
  partitioned by batch id. A replayed batch overwrites its own partition, and
  readers take the newest row per key, so nothing is double counted. Every few
  batches a snapshot sums up the log so far; readers start from the newest complete
  one, so they read one row per key and the last few batches. What a snapshot
  replaces stays in place for readers that are still at it.
* No watermark drops late rows: a late span still counts toward its own bucket.
  State is one row per key (a five-second bucket, a service-minute, a user),
  which grows with time, not with row volume.

Each ``start_*`` function returns the running ``StreamingQuery``; the
``run_*`` entry points process everything available once and return the
resulting table.
"""

from __future__ import annotations

import json
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanforge import config as C
from spanforge import schemas
from spanforge.functions.times import floor_div, trunc_ms_micros
from spanforge.plans.appspans import with_span_bounds
from spanforge.plans.increments import TraceTableStore
from spanforge.session import ensure_utc, work_dir
from spanforge.sources.files import SharedFiles
from spanforge.sources.tables import Tables, month_of, table_path


def file_stream(
    spark: SparkSession,
    path: str,
    schema,
    max_files: int | None = None,
    name_filter: str | None = None,
) -> DataFrame:
    """Parquet files arriving in the folder ``path``, read with a declared schema.

    ``name_filter`` keeps only files whose name matches the glob;
    ``max_files`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of one input table: its folder when it is stored as one,
    else its single file picked out of the data folder by name."""
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = schemas.TABLE_SCHEMAS[name]
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return file_stream(spark, path, schema, max_files)
    return file_stream(spark, data_dir, schema, max_files, name_filter=f"{name}.parquet")


def _trigger(writer, available_now: bool, interval_ms: int):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds")


def _finish(q: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def run_batches(stream: DataFrame, use, checkpoint: str, trigger_ms: int, available_now: bool) -> StreamingQuery:
    """Start a stream that calls ``use(batch, batch_id)`` for every batch."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(use)
    return _finish(_trigger(writer, available_now, trigger_ms).start(), available_now)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a checkpoint keeps for its stream, over all restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


# --- appending jobs -----------------------------------------------------------


def start_ingest_span_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger_ms: int = C.INGEST_TRIGGER_MS,
    available_now: bool = False,
) -> StreamingQuery:
    """Append arriving spans to the span-log table partitioned by finish month."""
    w = (
        stream.withColumn("month", month_of("finish_date"))
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("month")
        .outputMode("append")
    )
    return _finish(_trigger(w, available_now, trigger_ms).start(), available_now)


def start_app_span_stream_load(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger_ms: int = C.INGEST_TRIGGER_MS,
    available_now: bool = False,
) -> StreamingQuery:
    """Append arriving application spans, with derived bounds, to their table."""
    w = (
        with_span_bounds(stream)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("finish_date")
        .outputMode("append")
    )
    return _finish(_trigger(w, available_now, trigger_ms).start(), available_now)


# --- running aggregates -------------------------------------------------------


#: Batches after which an upsert log is summed up in a new snapshot.
SNAPSHOT_EVERY = 20


def _log_parts(spark: SparkSession, path: str) -> tuple[int, list[str], list[str]]:
    """Last batch of the newest snapshot (-1: none), the folders to read, and those of later batches."""
    files = SharedFiles(spark, path)
    # The marker is written last, so a snapshot without it is still under way.
    complete = [int(name.split("/")[0][5:]) for name in files.names("snapshots/*/_SUCCESS")]
    upto = max(complete, default=-1)
    batches = [name for name in files.names("batches/batch_id=*") if int(name[9:]) > upto]
    later = [f"{path}/batches/{name}" for name in batches]
    return upto, ([f"{path}/snapshots/upto={upto}"] if complete else []) + later, later


def _newest(spark: SparkSession, folders: list[str], keys: list[str]) -> DataFrame:
    """The newest row per key of some folders of an upsert log, with its batch id."""
    log = spark.read.parquet(*folders)
    values = [c for c in log.columns if c not in keys and c != "emitted"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("emitted", *values)).alias("__v"))
    return latest.select(*keys, *(F.col(f"__v.{c}").alias(c) for c in ["emitted", *values]))


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest emitted row per key of an upsert log."""
    return _newest(spark, _log_parts(spark, path)[1], keys).drop("emitted")


def _start_upserts(
    agg: DataFrame, keys: list[str], path: str, checkpoint: str, available_now: bool, trigger_ms: int
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("emitted", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batches/batch_id={batch_id}"
        )
        upto, folders, later = _log_parts(batch.sparkSession, path)
        if len(later) >= SNAPSHOT_EVERY and batch_id > upto:
            _newest(batch.sparkSession, folders, keys).write.mode("overwrite").parquet(f"{path}/snapshots/upto={batch_id}")

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _finish(_trigger(w, available_now, trigger_ms).start(), available_now)


def start_span_volume_stream(
    stream: DataFrame, path: str, checkpoint: str, trigger_ms: int = C.INGEST_TRIGGER_MS, available_now: bool = False
) -> StreamingQuery:
    """Keep spans per five-second bucket in ``path``; read them with ``latest_rows(spark, path, ["t"])``."""
    return _start_upserts(span_volume_counts(stream), ["t"], path, checkpoint, available_now, trigger_ms)


def start_error_rate_stream(
    stream: DataFrame, path: str, checkpoint: str, trigger_ms: int = C.INGEST_TRIGGER_MS, available_now: bool = False
) -> StreamingQuery:
    """Keep spans and errors per service and minute in ``path``, see :func:`latest_rows`."""
    return _start_upserts(error_counts(stream), ["service", "window_start"], path, checkpoint, available_now, trigger_ms)


def start_latest_state_stream(
    stream: DataFrame, path: str, checkpoint: str, trigger_ms: int = C.INGEST_TRIGGER_MS, available_now: bool = False
) -> StreamingQuery:
    """Keep each user's latest session and click total in ``path``, see :func:`latest_state_matches`."""
    return _start_upserts(latest_state_counts(stream), ["user_id"], path, checkpoint, available_now, trigger_ms)


def span_volume_counts(stream: DataFrame, step_seconds: int = C.VOLUME_STEP_SECONDS) -> DataFrame:
    step_ms = step_seconds * 1000
    ms = floor_div(trunc_ms_micros("start_time_us"), 1000)
    return stream.groupBy((floor_div(ms, step_ms) * step_ms).alias("t")).agg(
        F.count(F.lit(1)).alias("count")
    )


def error_counts(stream: DataFrame) -> DataFrame:
    minute = F.date_trunc("minute", F.col("Timestamp"))
    return stream.groupBy(F.lower("ServiceName").alias("service"), minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("spans"),
        F.count(F.when(F.col("StatusCode") == 2, 1)).alias("errors"),
    )


def latest_state_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("user_id").agg(
        F.sum("clicks").alias("total_clicks"),
        F.max(F.struct("created_at", "session_id", "clicks", "platform")).alias("latest"),
    )


def latest_state_matches(
    spark: SparkSession, path: str, clicks: int = C.SAMPLE_CLICKS, platform: str = C.SAMPLE_PLATFORM
) -> DataFrame:
    """Users whose latest row currently has ``clicks`` and ``platform``."""
    state = latest_rows(spark, path, ["user_id"])
    return state.filter(
        (F.col("latest.clicks") == clicks) & (F.col("latest.platform") == platform)
    ).select("user_id", "total_clicks")


# --- attributed trace table -----------------------------------------------------


def trace_log_stream(spans: DataFrame, queries: DataFrame) -> DataFrame:
    """One stream of both logs: each row is a span or a query-log row."""
    null_q = F.lit(None).cast(schemas.QUERY_LOG)
    null_s = F.lit(None).cast(schemas.SPAN_LOG)
    s = spans.select(F.lit("s").alias("kind"), F.struct(*schemas.SPAN_LOG_COLUMNS).alias("span"), null_q.alias("q"))
    q = queries.select(
        F.lit("q").alias("kind"), null_s.alias("span"),
        F.struct(*[f.name for f in schemas.QUERY_LOG.fields]).alias("q"),
    )
    return s.unionByName(q)


def start_attribute_spans_stream(
    stream: DataFrame,
    store: TraceTableStore,
    checkpoint: str,
    trigger_ms: int = C.INGEST_TRIGGER_MS,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain the attributed trace table as both logs stream in.

    Each micro-batch is merged into ``store`` as one increment named by the id
    that the checkpoint keeps and by its batch id, so that a new checkpoint on an
    old store adds to it; spans whose matching query-log row arrives later are rewritten
    in place. A replayed batch is a merged increment, so it changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.merge(
                f"batch-{stream_id(batch.sparkSession, checkpoint)}-{batch_id}",
                batch.filter(F.col("kind") == "s").select("span.*"),
                batch.filter(F.col("kind") == "q").select("q.*"),
            )
        finally:
            batch.unpersist()

    return run_batches(stream, merge, checkpoint, trigger_ms, available_now)


# --- entry points -----------------------------------------------------------


def run_ingest_span_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    base = work_dir(spark, "span_ingest")
    stream = table_stream(spark, data_dir, "span_log")
    start_ingest_span_stream(stream, f"{base}/table", f"{base}/checkpoint", available_now=True)
    return spark.read.parquet(f"{base}/table").select(*schemas.SPAN_LOG_COLUMNS, "month")


def run_app_span_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    base = work_dir(spark, "app_span_stream")
    stream = table_stream(spark, data_dir, "app_spans")
    start_app_span_stream_load(stream, f"{base}/table", f"{base}/checkpoint", available_now=True)
    return spark.read.parquet(f"{base}/table").select(*schemas.APP_SPAN_TABLE_COLUMNS)


def run_span_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    base = work_dir(spark, "span_volume_stream")
    stream = table_stream(spark, data_dir, "span_log")
    start_span_volume_stream(stream, f"{base}/counts", f"{base}/checkpoint", available_now=True)
    return latest_rows(spark, f"{base}/counts", ["t"])


def run_error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    base = work_dir(spark, "error_rate_stream")
    stream = table_stream(spark, data_dir, "app_spans")
    start_error_rate_stream(stream, f"{base}/counts", f"{base}/checkpoint", available_now=True)
    return latest_rows(spark, f"{base}/counts", ["service", "window_start"])


def run_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    base = work_dir(spark, "latest_state_stream")
    stream = table_stream(spark, data_dir, "sessions")
    start_latest_state_stream(stream, f"{base}/state", f"{base}/checkpoint", available_now=True)
    return latest_state_matches(spark, f"{base}/state")


def run_attribute_spans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    base = work_dir(spark, "attribute_stream")
    t = Tables(spark, data_dir)
    store = TraceTableStore(spark, f"{base}/store", t.nodes())
    stream = trace_log_stream(
        table_stream(spark, data_dir, "span_log"),
        table_stream(spark, data_dir, "query_log"),
    )
    start_attribute_spans_stream(stream, store, f"{base}/checkpoint", available_now=True)
    return store.table()
