"""A trace table that grows load by load.

Raw rows of both logs arrive in loads, each with an id. A span's attribution depends on
query-log rows that may come much later, so a load can change spans that are stored
already. But the match of a span is the smallest of the query-log rows at or after its
start, and the smallest of old and new rows is the smaller of both results. So:

* New spans are matched against the query-log rows of all loads.
* Stored query spans are matched against the new query-log rows only, and change where
  the new match comes before the stored one. Only a span that starts before a new row,
  and whose match so far comes after it or is missing, can be concerned.
* Data lies in parts, one for each finish date and load. Parts with a changed span are
  written anew; all others stay as they are.

A load writes new parts of the trace table, the root-query index, the query log, the
quarantine and the row counts, and then one manifest that lists the parts that count. So
readers see all of a load or nothing, a load that failed half-way leaves only files that
nobody reads, and a load whose id is listed already changes nothing. Loads go one at a
time; of two at once, the one that ends later fails.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge import schemas
from spanforge.functions.maps import sorted_entries
from spanforge.operators.asof import asof_forward_join
from spanforge.operators.lookup import small_side
from spanforge.plans.spanlog import VALIDATE_SPAN_LOG_SQL, span_reasons
from spanforge.plans.spans import node_positions
from spanforge.plans.traces import (
    TRACE_TABLE_SQL_BODY,
    attributed_resources,
    completed_queries,
    match_query_spans,
    root_queries,
    trace_table_rows,
)
from spanforge.session import ensure_utc, work_dir
from spanforge.sources.files import SharedFiles
from spanforge.sources.tables import Tables, month_of

#: A finish date with more parts than this is gathered in one when a load adds to it.
MAX_PARTS = 16

_DATED = ("FinishMonth", "FinishDate", "load")
_MATCH = "struct<time:bigint,initial_query_id:string>"
_TRACE_TABLE = (
    "TraceId string, SpanId string, ParentSpanId string, ServiceName string, "
    "SpanName string, Timestamp timestamp, FinishTimestamp timestamp, FinishDate date, "
    "Duration double, SpanAttributes map<string,string>, "
    "ResourceAttributes map<string,string>, Hostname string, Shard string, Replica string"
)
#: Columns that each kind of part holds. Those after the trace table's own serve later loads.
_SCHEMAS = {
    "trace": f"{_TRACE_TABLE}, query_id string, start_us long, match {_MATCH}, copy_key struct<a:bigint,b:bigint>, "
             "FinishMonth int, load string",
    "roots": "Replica string, TraceId string, query_id string, query string, Start timestamp, End timestamp, "
             "FinishMonth int, FinishDate date, load string",
    "queries": "query_id string, initial_query_id string, type int, event_time timestamp, event_date date, load string",
    "quarantine": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SPAN_LOG.fields)
                  + ", reasons array<string>, load string",
    "received": "finish_date date, rows long, load string",
}


class TraceTableStore:
    """A trace table under ``root`` that accepts loads of raw rows.

    With ``clean``, rows that fail the integrity rules go to the quarantine and exact
    copies are stored once, whichever loads they arrive in. Copies are told by two 64-bit
    hashes of all columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, nodes: DataFrame, as_of: _dt.datetime = C.DEFAULT_AS_OF, clean: bool = False
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.positions = small_side(node_positions(nodes))
        self.as_of = as_of
        self.clean = clean
        self._files = SharedFiles(spark, self.root)

    # --- manifest ---

    def _manifest(self) -> tuple[int, dict[str, list[str]]]:
        """Number and content of the newest manifest."""
        return self._files.manifest({"loads": [], **{kind: [] for kind in _SCHEMAS}})

    def merged(self, load_id: str) -> bool:
        return load_id in self._manifest()[1]["loads"]

    # --- parts ---

    def _read(self, kind: str, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _SCHEMAS[kind])
        base = f"{self.root}/{kind}"
        return self.spark.read.schema(_SCHEMAS[kind]).option("basePath", base).parquet(*(f"{base}/{p}" for p in parts))

    def _write(self, kind: str, rows: DataFrame, load: str, *order: str) -> list[str]:
        """Add the parts of one load; returns their names."""
        by = _DATED if kind in ("trace", "roots") else ("load",)
        rows = rows.withColumn("load", F.lit(load))
        if order:
            rows = rows.hint("rebalance", *by[:-1]).sortWithinPartitions(*by, *order)
        rows.write.mode("append").partitionBy(*by).parquet(f"{self.root}/{kind}")
        return self._files.names("/".join([kind, *"*" * (len(by) - 1), f"load={load}"]))

    def table(self) -> DataFrame:
        return self._read("trace", self._manifest()[1]["trace"]).select(*schemas.TRACE_TABLE_COLUMNS)

    def roots(self) -> DataFrame:
        """The root-query index."""
        return self._read("roots", self._manifest()[1]["roots"]).drop(*_DATED)

    def quarantine(self) -> DataFrame:
        """Rows that failed the integrity rules, with their ``reasons``."""
        return self._read("quarantine", self._manifest()[1]["quarantine"]).drop("load")

    # --- loading ---

    def merge(self, load_id: str, span_rows: DataFrame, query_rows: DataFrame) -> bool:
        """Store one load; returns False when its id was stored before."""
        version, known = self._manifest()
        if load_id in known["loads"]:
            return False
        load = f"{version + 1:08d}-{uuid.uuid4().hex[:8]}"
        new = {"loads": [load_id]}
        spans = span_rows.select(*schemas.SPAN_LOG_COLUMNS)
        received = spans.groupBy("finish_date").agg(F.count("*").alias("rows"))
        new["received"] = self._write("received", received.coalesce(1), load)
        if self.clean:
            checked = spans.withColumn("reasons", span_reasons())
            new["quarantine"] = self._write("quarantine", checked.where("size(reasons) > 0"), load)
            spans = checked.where("size(reasons) = 0").drop("reasons")
        completed = completed_queries(query_rows, self.as_of).where(F.col("query_id").isNotNull())
        new["queries"] = self._write("queries", completed, load)
        new_queries = self._read("queries", new["queries"])

        stale = self._changed_parts(known["trace"], new_queries)
        dates = Counter(part.rsplit("/", 1)[0] for part in known["trace"])
        stale |= {part for part in known["trace"] if dates[part.rsplit("/", 1)[0]] >= MAX_PARTS}
        rows = self._new_rows(spans, known, self._read("queries", known["queries"] + new["queries"]))
        if stale:
            rows = rows.unionByName(self._rematched(self._read("trace", sorted(stale)), new_queries))
        new["trace"] = self._write("trace", rows, load, "TraceId")
        written = self._read("trace", new["trace"])
        roots = root_queries(written, "FinishMonth", "FinishDate")
        new["roots"] = self._write("roots", roots, load, "query_id")

        merged = {kind: [p for p in parts if p not in stale] + new.get(kind, []) for kind, parts in known.items()}
        self._files.commit(version, merged)
        return True

    def _new_rows(self, spans: DataFrame, known: dict[str, list[str]], queries: DataFrame) -> DataFrame:
        """Rows of arriving spans as they are stored, matched against all ``queries`` that can matter."""
        spans = spans.withColumn("copy_key", _copy_key())
        extent = spans.agg(F.min("start_time_us"), F.collect_set("finish_date")).first()
        if self.clean:
            stored = self._read("trace", known["trace"]).where(F.col("FinishDate").isin(extent[1]) | F.col("FinishDate").isNull())
            spans = spans.dropDuplicates(["copy_key"]).join(stored.select("copy_key"), "copy_key", "left_anti")
        first = F.timestamp_micros(F.lit(extent[0] or 0))
        matched = match_query_spans(spans, queries.where(F.col("event_time") >= first).drop("load"))
        query_id = F.when(F.col("operation_name") == C.QUERY_OPERATION, F.col("attribute")[C.QUERY_ID_KEY])
        kept = matched.withColumns({"query_id": query_id, "start_us": F.col("start_time_us")})
        rows = trace_table_rows(kept, self.positions, ("query_id", "start_us", "match", "copy_key"))
        return rows.withColumn("FinishMonth", month_of("FinishDate"))

    def _better_match(self, stored: DataFrame, queries: DataFrame) -> DataFrame:
        """``stored`` with ``better``: the match among ``queries`` where it comes before the stored one."""
        found = asof_forward_join(
            stored, queries,
            left_key=F.col("query_id"), left_time=F.col("start_us"),
            right_key=F.col("query_id"), right_time=F.unix_micros("event_time"),
            payload=[F.coalesce("initial_query_id", F.lit("")).alias("initial_query_id")], match_col="found",
        )
        earlier = F.col("match").isNull() | (F.col("found") < F.col("match"))
        return found.withColumn("better", F.when(earlier, F.col("found"))).drop("found")

    def _changed_parts(self, parts: list[str], queries: DataFrame) -> set[str]:
        """Parts with a span whose match changes through ``queries``. Reads only narrow columns."""
        times = F.unix_micros("event_time")
        first, last = queries.agg(F.min(times), F.max(times)).first()
        if first is None or not parts:
            return set()
        open_ = (F.col("start_us") <= last) & (F.col("match").isNull() | (F.col("match.time") >= first))
        spans = self._read("trace", parts).where(F.col("query_id").isNotNull() & open_)
        spans = spans.select("query_id", "start_us", "match", F.col("FinishDate").cast("string").alias("day"), "load")
        ids = small_side(queries.select("query_id").distinct())
        changed = self._better_match(spans.join(ids, "query_id", "left_semi"), queries).where("better is not null")
        hit = {(row.day, row.load) for row in changed.select("day", "load").distinct().collect()}
        return {part for part in parts if _day_and_load(part) in hit}

    def _rematched(self, stored: DataFrame, queries: DataFrame) -> DataFrame:
        """``stored`` rows with their attribution brought up to date."""
        rows = self._better_match(stored.drop("load"), queries)
        rows = rows.withColumn("match", F.coalesce("better", "match")).drop("better")
        return rows.withColumn("ResourceAttributes", attributed_resources("SpanAttributes", "Hostname"))

    def reconcile(self) -> DataFrame:
        """What became of the rows received, per finish date of the span log."""
        known = self._manifest()[1]
        trace, roots, failed = (self._read(kind, known[kind]) for kind in ("trace", "roots", "quarantine"))
        zero = F.lit(0).cast("long")

        def counts(rows: DataFrame, day: str, **values) -> DataFrame:
            names = ("received", "quarantined", "stored", "attributed", "root_queries")
            return rows.select(F.col(day).alias("finish_date"), *(values.get(n, zero).alias(n) for n in names))

        one = F.lit(1).cast("long")
        attributed = F.map_contains_key("ResourceAttributes", C.INITIAL_QUERY_ID_KEY).cast("long")
        total = (
            counts(self._read("received", known["received"]), "finish_date", received=F.col("rows"))
            .union(counts(failed, "finish_date", quarantined=one))
            .union(counts(trace, "FinishDate", stored=one, attributed=attributed))
            .union(counts(roots, "FinishDate", root_queries=one))
            .groupBy("finish_date")
            .agg(*(F.sum(n).alias(n) for n in ("received", "quarantined", "stored", "attributed", "root_queries")))
        )
        repeated = (F.col("received") - F.col("quarantined") - F.col("stored")).alias("repeated")
        return total.select("finish_date", "received", "quarantined", repeated, "stored", "attributed", "root_queries")


def _copy_key() -> F.Column:
    """Two hashes of all span-log columns. Hashes skip nulls, so each null leaves a mark of its own."""
    entries = F.transform(sorted_entries("attribute"), lambda e: F.struct(e["key"], e["value"].isNull(), e["value"]))
    columns = [entries if c == "attribute" else F.col(c) for c in schemas.SPAN_LOG_COLUMNS]
    columns += [F.col(c).isNull() for c in schemas.SPAN_LOG_COLUMNS]
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def _day_and_load(part: str) -> tuple[str | None, str]:
    _, day, load = (piece.split("=", 1)[1] for piece in part.split("/"))
    return (None if day.startswith("__HIVE") else day), load


def monthly_increments(raw: DataFrame, query_log: DataFrame) -> list[tuple[str, DataFrame, DataFrame]]:
    """Split both logs into one load per calendar month of their row dates.

    Span rows go by ``finish_date`` and query-log rows by ``event_date``, the
    way a monthly load would deliver them; rows without a date come last. Only the list
    of months comes back to the driver; each load is a plain date-range filter, which
    reaches the Parquet scan.
    """
    months = {
        r[0]
        for r in raw.select(F.trunc("finish_date", "month").alias("m"))
        .union(query_log.select(F.trunc("event_date", "month").alias("m")))
        .distinct()
        .collect()
    }

    def within(column: str, start: _dt.date) -> F.Column:
        end = (start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        return (F.col(column) >= F.lit(start.isoformat()).cast("date")) & (
            F.col(column) < F.lit(end.isoformat()).cast("date")
        )

    loads = [
        (f"month-{m.isoformat()[:7]}", raw.filter(within("finish_date", m)), query_log.filter(within("event_date", m)))
        for m in sorted(months - {None})
    ]
    if None in months:
        loads.append(("undated", raw.filter("finish_date is null"), query_log.filter("event_date is null")))
    return loads


def _load_monthly(spark: SparkSession, data_dir: str, clean: bool) -> TraceTableStore:
    """Store the logs month by month, and the last month once more, which changes nothing."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    store = TraceTableStore(spark, work_dir(spark, "trace_store"), t.nodes(), clean=clean)
    loads = monthly_increments(t.span_log(), t.query_log())
    for load in loads + loads[-1:]:
        store.merge(*load)
    return store


def run_merge_trace_table_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs month by month into a trace table; returns the table."""
    return _load_monthly(spark, data_dir, clean=False).table()


def run_load_trace_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into a clean store; returns what became of the rows of each date."""
    return _load_monthly(spark, data_dir, clean=True).reconcile()


# --- DuckDB statement of the same result, over the input tables by name ---

LOAD_TRACE_STORE_SQL = f"""
WITH failing AS ({VALIDATE_SPAN_LOG_SQL}),
clean AS (SELECT * FROM span_log EXCEPT SELECT * EXCLUDE (reasons) FROM failing),
{TRACE_TABLE_SQL_BODY.replace("FROM span_log", "FROM clean")},
stored AS (
  SELECT FinishDate AS d, count(*) AS stored,
         count(*) FILTER (WHERE map_contains(ResourceAttributes, 'clickhouse.initial_query_id')) AS attributed,
         count(*) FILTER (WHERE SpanName = 'query'
                            AND NOT map_contains(ResourceAttributes, 'clickhouse.initial_query_id')) AS root_queries
  FROM trace_table GROUP BY ALL
)
SELECT finish_date, received, quarantined, received - quarantined - stored AS repeated, stored, attributed, root_queries
FROM (SELECT finish_date, count(*) AS received FROM span_log GROUP BY ALL)
JOIN (SELECT r.d AS finish_date, coalesce(q.n, 0) AS quarantined, coalesce(s.stored, 0) AS stored,
             coalesce(s.attributed, 0) AS attributed, coalesce(s.root_queries, 0) AS root_queries
      FROM (SELECT DISTINCT finish_date AS d FROM span_log) r
      LEFT JOIN (SELECT finish_date AS d, count(*) AS n FROM failing GROUP BY ALL) q USING (d)
      LEFT JOIN stored s USING (d)) USING (finish_date)
"""
