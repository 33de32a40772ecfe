"""The trace table with an index from every query id to its traces.

The trace explorer asks for one query's traces over and over. Without an index each
question scans the whole log, because a trace belongs to a query through any of its
spans. Here the trace table is stored in order of finish date and trace, and beside it
one row per query id and trace, in order of query id. A lookup reads the index pages of
one query id, then the pages of the trace table that its traces and dates can lie on.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge import schemas
from spanforge.operators.lookup import small_side
from spanforge.plans.traces import TRACE_TABLE_SQL_BODY, attribute_spans, trace_detail
from spanforge.session import ensure_utc, work_dir
from spanforge.sources.tables import Tables, month_of

#: Traces that a lookup names in its filter one by one; for more it joins their ids.
NAMED_TRACES = 200
#: Small pages and filters on the trace id let a reader skip most of a file.
LAYOUT = {
    "parquet.page.row.count.limit": "1000",
    "parquet.bloom.filter.enabled#TraceId": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def query_traces(trace: DataFrame) -> DataFrame:
    """One row per query id and trace that belong together, with the trace's extent.

    A trace belongs to every id that a row holds as its query or as the query that
    started it. ``Start``, ``End``, ``spans`` and ``dates`` cover all rows of the trace,
    which all have a finish date.
    """
    ids = F.array_compact(F.array(*(F.col("ResourceAttributes")[k] for k in (C.QUERY_ID_KEY, C.INITIAL_QUERY_ID_KEY))))
    links = trace.select("TraceId", F.explode(ids).alias("query_id")).distinct()
    extents = trace.groupBy("TraceId").agg(
        F.min("Timestamp").alias("Start"),
        F.max("FinishTimestamp").alias("End"),
        F.count("*").alias("spans"),
        F.array_sort(F.collect_set("FinishDate")).alias("dates"),
    )
    return links.join(extents, "TraceId").select("query_id", "TraceId", "Start", "End", "spans", "dates")


class IndexedTraces:
    """A stored trace table and its query index under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def write(cls, trace: DataFrame, root: str) -> IndexedTraces:
        """Store ``trace`` under the new folder ``root`` and index what was stored."""
        store = cls(trace.sparkSession, root)
        order = ["FinishMonth", "FinishDate", "TraceId"]
        (
            trace.withColumn("FinishMonth", month_of("FinishDate"))
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .write.options(**LAYOUT)
            .partitionBy("FinishMonth")
            .parquet(f"{store.root}/traces")
        )
        (
            query_traces(store.table())
            .repartitionByRange("query_id", "TraceId")
            .sortWithinPartitions("query_id", "TraceId")
            .write.options(**LAYOUT)
            .parquet(f"{store.root}/index")
        )
        return store

    def table(self) -> DataFrame:
        return self._stored().select(*schemas.TRACE_TABLE_COLUMNS)

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/index")

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/traces")

    def trace_ids(self, query_id: str) -> DataFrame:
        """The traces that belong to ``query_id``."""
        return self.index().where(F.col("query_id") == query_id).select("TraceId")

    def spans(self, query_id: str) -> DataFrame:
        """Every trace-table row of the traces of ``query_id``."""
        entries = self.index().where(F.col("query_id") == query_id).select("TraceId", "dates")
        named = entries.limit(NAMED_TRACES + 1).collect()
        if len(named) <= NAMED_TRACES:
            places = [_at(row.TraceId, day) for row in named for day in row.dates]
            found = self._stored().where(reduce(Column.__or__, places, F.lit(False)))
        else:
            days = entries.select(F.explode("dates").alias("day")).agg(F.min("day"), F.max("day")).first()
            within = _month(days[0], "__ge__") & _month(days[1], "__le__") & F.col("FinishDate").between(*days)
            found = self._stored().where(within).join(small_side(entries.select("TraceId")), "TraceId", "left_semi")
        return found.select(*schemas.TRACE_TABLE_COLUMNS)

    def detail(self, query_id: str, limit: int = C.TRACE_DETAIL_LIMIT) -> DataFrame:
        """The trace-viewer panel of ``query_id``, earliest ``limit`` spans."""
        return trace_detail(self.spans(query_id), query_id, limit, prefiltered=True)


def _month(day: _dt.date, compare: str) -> Column:
    return getattr(F.col("FinishMonth"), compare)(day.year * 100 + day.month)


def _at(trace_id: str, day: _dt.date) -> Column:
    return _month(day, "__eq__") & (F.col("FinishDate") == F.lit(day)) & (F.col("TraceId") == trace_id)


def run_index_query_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trace table of the logs and its query index; returns the index."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    trace = attribute_spans(t.span_log(), t.query_log(), t.nodes())
    return IndexedTraces.write(trace, work_dir(spark, "indexed_traces")).index()


# --- DuckDB statement of the same result, over the input tables by name ---

INDEX_QUERY_TRACES_SQL = f"""
WITH {TRACE_TABLE_SQL_BODY},
links AS (
  SELECT DISTINCT TraceId, unnest([ResourceAttributes['clickhouse.query_id'],
                                   ResourceAttributes['clickhouse.initial_query_id']]) AS query_id
  FROM trace_table
)
SELECT query_id, TraceId, min(Timestamp) AS "Start", max(FinishTimestamp) AS "End", count(*) AS spans,
       list_sort(list(DISTINCT FinishDate)) AS dates
FROM links JOIN trace_table USING (TraceId) WHERE query_id IS NOT NULL GROUP BY ALL
"""
