"""Nightly upkeep of the span table that a stream keeps appending to.

The stream leaves many small files and never removes a span. Upkeep takes traces out once
they are old, unless a query in them failed, keeps hourly totals of what it took out, and
merges the files of each month into few sorted ones.

The stream's own files are never touched. Upkeep writes new files beside them and then one
manifest, which lists the files that count and those of the stream that they stand in for.
So the stream goes on meanwhile, readers see the table before or after a run but never
between, and a run that fails half-way leaves only files that nobody reads. Files that are
out of use stay for readers that are still at them; remove them by the store's lifecycle rules.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge import schemas
from spanforge.functions.times import floor_div, micros_of
from spanforge.operators.asof import asof_forward_join
from spanforge.operators.lookup import small_side
from spanforge.plans.spanlog import write_span_log
from spanforge.session import cut_lineage, ensure_utc, work_dir
from spanforge.sources.files import SharedFiles
from spanforge.sources.tables import Tables
from spanforge.streaming.jobs import start_ingest_span_stream, table_stream

#: A month with more parts than this is gathered in one.
MAX_PARTS = 16

_SECOND = 1_000_000
_SPAN_TABLE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SPAN_LOG.fields) + ", month int"
_TOTALS = "hour timestamp, hostname string, operation_name string, spans long, total_us long, max_us long"


def failed_traces(spans: DataFrame, query_log: DataFrame) -> DataFrame:
    """Ids of the traces with a query that the query log reports as failed on the same host.

    The failure must be logged between the second in which the query's span starts and the
    one in which it finishes. It is enough to look at the first failure from the start on,
    so a query id that failed often costs no more than any other.
    """
    failures = query_log.where(
        F.col("type").isin(C.QUERY_FAILED_BEFORE_START, C.QUERY_FAILED_WHILE_RUNNING) & F.col("query_id").isNotNull()
    )
    queries = spans.where(F.col("operation_name") == C.QUERY_OPERATION).select(
        "trace_id", "hostname", F.col("attribute")[C.QUERY_ID_KEY].alias("query_id"),
        floor_div("start_time_us", _SECOND).alias("first"), floor_div("finish_time_us", _SECOND).alias("last"),
    )
    key = F.struct("hostname", "query_id")
    met = asof_forward_join(
        queries.where("query_id is not null").distinct(), failures,
        left_key=key, left_time=F.col("first") * _SECOND,
        right_key=key, right_time=F.unix_seconds("event_time") * _SECOND, payload=[],
    )
    return met.where(F.col("match.time") <= F.col("last") * _SECOND).select("trace_id").distinct()


def expired_traces(spans: DataFrame, query_log: DataFrame, before: _dt.datetime) -> DataFrame:
    """Ids of the traces whose last span finished before ``before`` and in which no query failed."""
    ended = F.col("finish_time_us") < micros_of(before)
    going_on = spans.where(~ended).select("trace_id").distinct()
    old = spans.where(ended).join(going_on, "trace_id", "left_anti")
    return old.select("trace_id").distinct().join(failed_traces(old, query_log), "trace_id", "left_anti")


def hourly_totals(spans: DataFrame) -> DataFrame:
    """Number, summed and longest duration of spans per hour of their start, host and operation."""
    length = F.greatest(F.col("finish_time_us") - F.col("start_time_us"), F.lit(0))
    hour = F.timestamp_micros(floor_div("start_time_us", 3600 * _SECOND) * (3600 * _SECOND))
    return spans.groupBy(hour.alias("hour"), "hostname", "operation_name").agg(
        F.count("*").alias("spans"), F.sum(length).alias("total_us"), F.max(length).alias("max_us")
    )


class MaintainedSpans:
    """The span table that a stream writes to ``streamed``, as its upkeep under ``root`` leaves it."""

    def __init__(self, spark: SparkSession, streamed: str, root: str):
        self.spark = spark
        self.streamed = streamed.rstrip("/")
        self.root = root.rstrip("/")
        self._files = SharedFiles(spark, self.root)

    def _manifest(self) -> tuple[int, dict[str, list[str]]]:
        return self._files.manifest({"spans": [], "totals": [], "merged": []})

    def _arrived(self, merged: list[str]) -> tuple[list[str], list[str]]:
        """Paths of the stream's files that no run has merged yet, and of those merged that still exist."""
        present = set(self.spark.read.schema(_SPAN_TABLE).parquet(self.streamed).inputFiles())
        return sorted(present.difference(merged)), sorted(present.intersection(merged))

    def _read(self, parts: list[str], arrived: list[str]) -> DataFrame:
        """Spans of ``parts`` (named in ``part``) and of files of the stream (``part`` is null)."""
        empty = self.spark.createDataFrame([], f"{_SPAN_TABLE}, part string")
        if parts:
            reader = self.spark.read.schema(f"{_SPAN_TABLE}, run string").option("basePath", f"{self.root}/spans")
            kept = reader.parquet(*(f"{self.root}/spans/{part}" for part in parts))
            month = F.coalesce(F.col("month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
            empty = kept.withColumn("part", F.concat(F.lit("run="), "run", F.lit("/month="), month)).drop("run")
        if not arrived:
            return empty
        new = self.spark.read.schema(_SPAN_TABLE).option("basePath", self.streamed).parquet(*arrived)
        new = new.withColumn("part", F.lit(None).cast("string"))
        return empty.unionByName(new) if parts else new

    def table(self) -> DataFrame:
        """All spans that were not taken out, those that arrived since the last run included."""
        known = self._manifest()[1]
        return self._read(known["spans"], self._arrived(known["merged"])[0]).select(*schemas.SPAN_LOG_COLUMNS, "month")

    def totals(self) -> DataFrame:
        """Hourly totals of all spans that were ever taken out."""
        parts = [f"{self.root}/totals/{part}" for part in self._manifest()[1]["totals"]]
        rows = self.spark.read.schema(_TOTALS).parquet(*parts) if parts else self.spark.createDataFrame([], _TOTALS)
        return rows.groupBy("hour", "hostname", "operation_name").agg(
            F.sum("spans").alias("spans"), F.sum("total_us").alias("total_us"), F.max("max_us").alias("max_us")
        )

    def maintain(self, query_log: DataFrame, as_of: _dt.datetime, days: int = 14) -> bool:
        """One run of the upkeep; returns False when there was nothing to do.

        A part is written again only if a trace is taken out of it or its month has too many.
        """
        version, known = self._manifest()
        arrived, merged = self._arrived(known["merged"])
        spans = self._read(known["spans"], arrived)
        expired = small_side(cut_lineage(expired_traces(spans, query_log, as_of - _dt.timedelta(days=days))))
        hit = spans.join(expired, "trace_id", "left_semi").select("part").distinct().collect()
        months = Counter(part.split("/")[1] for part in known["spans"])
        stale = {row.part for row in hit} | {part for part in known["spans"] if months[part.split("/")[1]] > MAX_PARTS}
        if not stale and not arrived:
            return False

        run = f"run={version + 1:08d}-{uuid.uuid4().hex[:8]}"
        touched = self._read(sorted(stale - {None}), arrived).drop("part")
        write_span_log(touched.join(expired, "trace_id", "left_anti"), f"{self.root}/spans/{run}")
        if hit:
            hourly_totals(touched.join(expired, "trace_id", "left_semi")).write.parquet(f"{self.root}/totals/{run}")
        self._files.commit(version, {
            "spans": [part for part in known["spans"] if part not in stale] + self._files.names(f"spans/{run}/month=*"),
            "totals": known["totals"] + ([run] if hit else []),
            "merged": merged + arrived,
        })
        return True


def run_maintain_trace_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the span log into its table and maintain it; returns the totals of what was taken out."""
    ensure_utc(spark)
    base = work_dir(spark, "span_upkeep")
    start_ingest_span_stream(
        table_stream(spark, data_dir, "span_log"), f"{base}/table", f"{base}/checkpoint", available_now=True
    )
    spans = MaintainedSpans(spark, f"{base}/table", f"{base}/upkeep")
    spans.maintain(Tables(spark, data_dir).query_log(), C.DEFAULT_AS_OF)
    return spans.totals()


# --- DuckDB statement of the same result, over the input tables by name ---

EXPIRED_SPAN_TOTALS_SQL = """
WITH failed AS (
  SELECT DISTINCT s.trace_id
  FROM span_log s JOIN query_log q ON q.hostname = s.hostname AND q.query_id = s.attribute['clickhouse.query_id']
  WHERE s.operation_name = 'query' AND q.type IN (3, 4)
    AND epoch_us(q.event_time) // 1000000 BETWEEN s.start_time_us // 1000000 AND s.finish_time_us // 1000000
),
expired AS (
  SELECT trace_id FROM span_log GROUP BY trace_id
  HAVING max(finish_time_us) < epoch_us(TIMESTAMP '2026-03-16 00:00:00')
     AND trace_id NOT IN (SELECT trace_id FROM failed)
)
SELECT make_timestamp(start_time_us // 3600000000 * 3600000000) AS hour, hostname, operation_name, count(*) AS spans,
       sum(greatest(finish_time_us - start_time_us, 0)) AS total_us, max(greatest(finish_time_us - start_time_us, 0)) AS max_us
FROM span_log JOIN expired USING (trace_id) GROUP BY ALL
"""
