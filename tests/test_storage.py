"""Order inside written files, strict id patterns, cycles beside large traces, new checkpoints."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spanforge.functions.headers import parse_traceparent
from spanforge.plans import sessions, spanlog, traces
from spanforge.plans.increments import TraceTableStore
from spanforge.sources.tables import Tables
from spanforge.streaming import jobs
from support import data_dir


def files_in_order(path, columns):
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert files
    for file in files:
        table = pq.ParquetFile(file).read(columns=columns).to_pylist()
        keys = [tuple((r[c] is not None, r[c]) for c in columns) for r in table]
        assert keys == sorted(keys), file


def test_files_are_sorted(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    spanlog.write_span_log(t.span_log(), f"{scratch}/spans")
    files_in_order(f"{scratch}/spans", ["finish_date", "finish_time_us", "trace_id"])
    sessions.write_sessions(t.sessions(), f"{scratch}/sessions")
    files_in_order(f"{scratch}/sessions", ["app", "user_id", "session_id", "created_at"])
    trace = traces.attribute_spans(t.span_log(), t.query_log(), t.nodes())
    traces.write_trace_table(trace, f"{scratch}/traces")
    files_in_order(f"{scratch}/traces", ["FinishDate", "TraceId"])


@pytest.mark.parametrize("end, valid", [("", True), ("\n", False), (" ", False)])
def test_trailing_characters_invalidate_headers(spark, end, valid):
    header = f"00-{'a' * 32}-{'b' * 16}-01{end}"
    row = spark.createDataFrame([(header,)], "h string").select(parse_traceparent("h").alias("p")).first()
    assert (row.p.trace_hex is not None) == valid


def test_new_checkpoint_on_an_old_store_loses_nothing(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = TraceTableStore(spark, f"{scratch}/store", t.nodes())
    half = F.xxhash64("trace_id", "span_id") % 2 == 0
    for k, part in enumerate((half, ~half)):
        t.span_log().filter(part).write.parquet(f"{scratch}/in{k}/span_log")
        (t.query_log() if k == 0 else t.query_log().limit(0)).write.parquet(f"{scratch}/in{k}/query_log")
        logs = (
            spark.readStream.schema(df.schema).parquet(f"{scratch}/in{k}/{name}")
            for name, df in (("span_log", t.span_log()), ("query_log", t.query_log()))
        )
        jobs.start_attribute_spans_stream(
            jobs.trace_log_stream(*logs), store, f"{scratch}/checkpoint{k}", available_now=True
        )
    assert store.table().count() == t.span_log().count()
