"""Lookups through the query index find the same rows as a full scan, and read little."""

import pytest
from pyspark.sql import functions as F

import support as S
from spanforge import config as C
from spanforge.plans import queryindex, traces
from spanforge.sources.tables import Tables


def rows_read(df):
    """Run ``df`` and return the rows that its scans gave out after skipping pages and files."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_equals_full_scan(spark, scratch, monkeypatch):
    t = Tables(spark, S.data_dir("odd"))
    trace = traces.attribute_spans(t.span_log(), t.query_log(), t.nodes())
    store = queryindex.IndexedTraces.write(trace, f"{scratch}/store")
    assert S.spark_rows(store.table()) == S.spark_rows(trace)
    some = [r[0] for r in store.index().groupBy("query_id").count().orderBy(F.desc("count"), "query_id").limit(3).collect()]
    for query_id in [*some, C.DEFAULT_QUERY_ID, "", "no such query"]:
        want = S.spark_rows(traces.spans_for_query(trace, query_id))
        assert S.spark_rows(store.spans(query_id)) == want
        assert S.spark_rows(store.trace_ids(query_id)) == S.spark_rows(traces.trace_ids_for_query(trace, query_id))
    monkeypatch.setattr(queryindex, "NAMED_TRACES", 1)  # ids are joined, not named
    want = S.spark_rows(traces.spans_for_query(trace, C.DEFAULT_QUERY_ID))
    assert want and S.spark_rows(store.spans(C.DEFAULT_QUERY_ID)) == want
    assert S.spark_rows(store.detail(C.DEFAULT_QUERY_ID)) == S.spark_rows(traces.trace_detail(trace, C.DEFAULT_QUERY_ID))


@pytest.fixture()
def large_store(spark, scratch):
    """200,000 rows made up for the test: 20,000 traces over 40 days, each of a query of its own."""
    day = F.date_add(F.lit("2026-01-15").cast("date"), (F.col("id") % 40).cast("int"))
    query = F.create_map(F.lit(C.QUERY_ID_KEY), F.concat(F.lit("q-"), F.col("id").cast("string")))
    trace = spark.range(20_000).withColumn("span", F.explode(F.sequence(F.lit(1), F.lit(10)))).select(
        F.md5(F.col("id").cast("string")).alias("TraceId"), F.hex("span").alias("SpanId"), F.lit("").alias("ParentSpanId"),
        F.lit("db").alias("ServiceName"), F.lit("query").alias("SpanName"), day.cast("timestamp").alias("Timestamp"),
        day.cast("timestamp").alias("FinishTimestamp"), day.alias("FinishDate"), F.lit(1.0).alias("Duration"),
        query.alias("SpanAttributes"), query.alias("ResourceAttributes"), F.lit("a").alias("Hostname"),
        F.lit("1").alias("Shard"), F.lit("a").alias("Replica"),
    )
    return queryindex.IndexedTraces.write(trace, f"{scratch}/large")


def test_lookup_reads_few_pages(large_store):
    assert large_store.spans("q-777").count() == 10
    assert rows_read(large_store.trace_ids("q-777")) <= 2_000
    assert rows_read(large_store.spans("q-777")) <= 3_000
    assert rows_read(large_store.spans("no such query")) == 0
