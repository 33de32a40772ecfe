"""Streams over folders of arriving files: restarts neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

import support as S
from spanforge import schemas
from spanforge.plans import traces
from spanforge.sources.tables import Tables
from spanforge.streaming import jobs


def _land(df, folder, parts, seed=1):
    """Write ``df`` as ``parts`` files, each as one arriving file."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=seed)):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        for name in os.listdir(f"{folder}/part{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{name}", f"{folder}/in/{i:03d}.parquet")


def test_ingest_restart_exactly_once(spark, scratch):
    raw = Tables(spark, S.data_dir("sf0.001")).span_log()
    os.makedirs(f"{scratch}/in")
    _land(raw, scratch, 3)
    hidden = f"{scratch}/in/002.parquet"
    os.rename(hidden, f"{scratch}/held.parquet")
    stream = jobs.file_stream(spark, f"{scratch}/in", schemas.SPAN_LOG, max_files=1)
    jobs.start_ingest_span_stream(stream, f"{scratch}/table", f"{scratch}/ck", available_now=True)
    os.rename(f"{scratch}/held.parquet", hidden)
    stream = jobs.file_stream(spark, f"{scratch}/in", schemas.SPAN_LOG, max_files=1)
    jobs.start_ingest_span_stream(stream, f"{scratch}/table", f"{scratch}/ck", available_now=True)
    jobs.start_ingest_span_stream(stream, f"{scratch}/table", f"{scratch}/ck", available_now=True)
    got = spark.read.parquet(f"{scratch}/table").select(*schemas.SPAN_LOG_COLUMNS)
    assert S.spark_rows(got) == S.spark_rows(raw)


def test_span_volume_stream_restart(spark, scratch):
    raw = Tables(spark, S.data_dir("sf0.001")).span_log()
    os.makedirs(f"{scratch}/in")
    _land(raw, scratch, 3)
    for _ in range(2):
        stream = jobs.file_stream(spark, f"{scratch}/in", schemas.SPAN_LOG, max_files=1)
        jobs.start_span_volume_stream(stream, f"{scratch}/counts", f"{scratch}/ck", available_now=True)
    got = jobs.latest_rows(spark, f"{scratch}/counts", ["t"])
    ms = (F.col("start_time_us") - F.pmod("start_time_us", 1000)) / 1000
    want = raw.groupBy((F.floor(ms / 5000) * 5000).cast("long").alias("t")).count()
    assert S.spark_rows(got) == S.spark_rows(want)


def test_attribute_stream_revises_spans(spark, scratch):
    t = Tables(spark, S.data_dir("sf0.001"))
    raw, qlog = t.span_log(), t.query_log()
    os.makedirs(f"{scratch}/spans/in")
    os.makedirs(f"{scratch}/queries/in")
    _land(raw, f"{scratch}/spans", 2)
    _land(qlog, f"{scratch}/queries", 2)
    store = jobs.TraceTableStore(spark, f"{scratch}/store", t.nodes())
    stream = jobs.trace_log_stream(
        jobs.file_stream(spark, f"{scratch}/spans/in", schemas.SPAN_LOG, max_files=1),
        jobs.file_stream(spark, f"{scratch}/queries/in", schemas.QUERY_LOG, max_files=1),
    )
    jobs.start_attribute_spans_stream(stream, store, f"{scratch}/ck", available_now=True)
    want = S.spark_rows(traces.attribute_spans(raw, qlog, t.nodes()))
    assert S.spark_rows(store.table()) == want


def test_error_rate_and_latest_state_streams_restart(spark, scratch):
    from spanforge.plans import sessions

    t = Tables(spark, S.data_dir("odd"))
    app, sess = t.app_spans(), t.sessions()
    os.makedirs(f"{scratch}/app/in")
    os.makedirs(f"{scratch}/sess/in")
    _land(app, f"{scratch}/app", 3)
    _land(sess, f"{scratch}/sess", 3)
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        a = jobs.file_stream(spark, f"{scratch}/app/in", schemas.APP_SPANS, max_files=1)
        jobs.start_error_rate_stream(a, f"{scratch}/err", f"{scratch}/ck1", available_now=True)
        s = jobs.file_stream(spark, f"{scratch}/sess/in", schemas.SESSIONS, max_files=1)
        jobs.start_latest_state_stream(s, f"{scratch}/state", f"{scratch}/ck2", available_now=True)
    got = jobs.latest_rows(spark, f"{scratch}/err", ["service", "window_start"])
    want = app.groupBy(F.lower("ServiceName").alias("service"), F.date_trunc("minute", "Timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("spans"), F.count(F.when(F.col("StatusCode") == 2, 1)).alias("errors")
    )
    assert S.spark_rows(got) == S.spark_rows(want)
    assert S.spark_rows(jobs.latest_state_matches(spark, f"{scratch}/state")) == S.spark_rows(
        sessions.users_by_latest_state(sess)
    )


def test_snapshots_replace_old_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 3)
    raw = Tables(spark, S.data_dir("sf0.001")).span_log()
    os.makedirs(f"{scratch}/in")
    _land(raw, scratch, 8)
    stream = jobs.file_stream(spark, f"{scratch}/in", schemas.SPAN_LOG, max_files=1)
    jobs.start_span_volume_stream(stream, f"{scratch}/counts", f"{scratch}/ck", available_now=True)
    upto, folders, later = jobs._log_parts(spark, f"{scratch}/counts")
    assert upto == 5 and len(later) == 2 and len(folders) == 3
    # A snapshot that was never finished is not read.
    os.makedirs(f"{scratch}/counts/snapshots/upto=7")
    ms = (F.col("start_time_us") - F.pmod("start_time_us", 1000)) / 1000
    want = raw.groupBy((F.floor(ms / 5000) * 5000).cast("long").alias("t")).count()
    assert S.spark_rows(jobs.latest_rows(spark, f"{scratch}/counts", ["t"])) == S.spark_rows(want)
