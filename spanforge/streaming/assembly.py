"""Whole traces, one record each, assembled from the stream of spans.

Spans of a trace arrive in any order and over many batches. They wait until no further
one has come for a while; then the trace is written as one record. A span that arrives
later waits in the same way, and then the record is replaced by one that holds it too.

Arriving spans, records and the list of replaced records are written as parts, and one
manifest tells which parts count. It also names the last batch of every stream, so a batch
that runs again after a crash is neither lost nor added twice. Only what arrived since the
last look is read, apart from the narrow id column of the records.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from spanforge import config as C
from spanforge.operators.lookup import small_side
from spanforge.session import cut_lineage, ensure_utc, work_dir
from spanforge.sources.files import SharedFiles
from spanforge.streaming.jobs import run_batches, stream_id, table_stream

#: Seconds without a new span after which a trace is written.
QUIET_SECONDS = 600
#: So many parts of records are gathered in one, which then stays as it is.
GATHER = 32

_SPAN = "span_id decimal(20,0), parent_span_id decimal(20,0), hostname string, operation_name string, start_time_us long, finish_time_us long"
_SPAN_FIELDS = [field.split()[0] for field in _SPAN.split(", ")]
#: In what order a record lists its spans.
_SPAN_ORDER = ["start_time_us", "finish_time_us", "span_id", "parent_span_id", "hostname", "operation_name"]
_OPENER = ["start_time_us", "parent_span_id", "query_id"]
_STRUCT = _SPAN.replace(" ", ":").replace(",:", ",")
_SCHEMAS = {
    "waiting": f"trace_id string, {_SPAN}, query_id string, arrived long",
    "records": "trace_id string, query_id string, start_us long, finish_us long, hosts array<string>, "
               f"spans array<struct<{_STRUCT}>>, "
               "openers array<struct<start_time_us:bigint,parent_span_id:decimal(20,0),query_id:string>>, part string",
    "replaced": "trace_id string, part string",
}


def trace_records(spans: DataFrame, openers: DataFrame) -> DataFrame:
    """One record per trace: its distinct ``spans`` in order, its bounds, hosts and opening query.

    ``openers`` are the spans of queries with an id. The one that starts first (ties: least id)
    among those without a parent in the trace names the query; all are kept in the record,
    because a late span can turn out to be such a parent. A record is one row, so a single
    trace must fit in the memory of a task.
    """
    spans = spans.select("trace_id", *_SPAN_FIELDS).distinct()
    listed = F.array_sort(F.collect_list(F.struct(*_SPAN_ORDER)))
    records = spans.groupBy("trace_id").agg(
        F.min("start_time_us").alias("start_us"),
        F.max("finish_time_us").alias("finish_us"),
        F.array_sort(F.collect_set("hostname")).alias("hosts"),
        F.transform(listed, lambda s: F.struct(*(s[name].alias(name) for name in _SPAN_FIELDS))).alias("spans"),
    )
    openers = openers.select("trace_id", *_OPENER).distinct()
    parents = spans.where("span_id <> 0").select("trace_id", F.col("span_id").alias("parent_span_id")).distinct()
    first = openers.join(parents, ["trace_id", "parent_span_id"], "left_anti").groupBy("trace_id").agg(
        F.min(F.struct("start_time_us", "query_id"))["query_id"].alias("query_id")
    )
    kept = openers.groupBy("trace_id").agg(F.collect_list(F.struct(*_OPENER)).alias("openers"))
    return records.join(first, "trace_id", "left").join(kept, "trace_id", "left").select(
        "trace_id", "query_id", "start_us", "finish_us", "hosts", "spans", "openers"
    )


class AssembledTraces:
    """Traces under ``root``, each written once it has been quiet for ``quiet_seconds``.

    One process may write to a root at a time; any number may read.
    """

    def __init__(self, spark: SparkSession, root: str, quiet_seconds: float = QUIET_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.quiet_seconds = quiet_seconds
        self._files = SharedFiles(spark, self.root)
        self._writing = threading.RLock()

    def _manifest(self) -> tuple[int, dict]:
        return self._files.manifest({"batches": {}, "looked": 0.0, **{kind: [] for kind in _SCHEMAS}})

    def _read(self, kind: str, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _SCHEMAS[kind])
        return self.spark.read.schema(_SCHEMAS[kind]).parquet(*(f"{self.root}/{kind}/{part}" for part in parts))

    def _write(self, kind: str, rows: DataFrame, part: str) -> str:
        rows.write.parquet(f"{self.root}/{kind}/{part}")
        return part

    def _records(self, known: dict, parts: list[str] | None = None) -> DataFrame:
        """Records of ``parts`` (all, if not given) that no later one replaces."""
        replaced = small_side(self._read("replaced", known["replaced"]))
        return self._read("records", known["records"] if parts is None else parts).join(replaced, ["trace_id", "part"], "left_anti")

    def table(self) -> DataFrame:
        """The newest record of every trace written so far."""
        return self._records(self._manifest()[1]).select(
            "trace_id", "query_id", "start_us", "finish_us", "hosts", "spans"
        )

    def add(self, stream: str, batch_id: int, spans: DataFrame) -> None:
        """Let the spans of one batch wait, and look for quiet traces when the last look is some time ago."""
        with self._writing:
            version, known = self._manifest()
            if batch_id > known["batches"].get(stream, -1):
                query_id = F.when(F.col("operation_name") == C.QUERY_OPERATION, F.col("attribute")[C.QUERY_ID_KEY])
                rows = spans.select("trace_id", *_SPAN_FIELDS, query_id.alias("query_id")).distinct()
                part = self._write("waiting", rows.withColumn("arrived", F.lit(int(time.time()))), _new_part(version))
                known["waiting"].append(part)
                known["batches"][stream] = batch_id
                self._files.commit(version, known)
            if time.time() - known["looked"] >= self.quiet_seconds / 2:
                self.settle()

    def settle(self, quiet_seconds: float | None = None) -> None:
        """Write the traces that have been quiet for long enough, with what their records held before."""
        with self._writing:
            version, known = self._manifest()
            if not known["waiting"]:
                return
            now = time.time()
            latest = now - (self.quiet_seconds if quiet_seconds is None else quiet_seconds)
            waiting = self._read("waiting", known["waiting"])
            quiet = waiting.groupBy("trace_id").agg(F.max("arrived").alias("last")).where(F.col("last") <= latest)
            quiet = small_side(cut_lineage(quiet.select("trace_id")))
            part = _new_part(version)
            before = cut_lineage(self._records(known).join(quiet, "trace_id", "left_semi"))
            ready = waiting.join(quiet, "trace_id", "left_semi")
            spans = ready.select("trace_id", *_SPAN_FIELDS).union(before.select("trace_id", F.inline("spans")))
            openers = ready.where("query_id is not null").select("trace_id", *_OPENER).union(
                before.select("trace_id", F.inline("openers"))
            )
            self._write("records", trace_records(spans, openers).withColumn("part", F.lit(part)), part)
            self._write("replaced", before.select("trace_id", "part"), part)
            self._write("waiting", waiting.join(quiet, "trace_id", "left_anti"), part)
            known["records"].append(part)
            known["replaced"].append(part)
            self._files.commit(version, {**known, "waiting": [part], "looked": now})
            self._gather()

    def _gather(self) -> None:
        """Put the records of many looks in one part, without those that were replaced."""
        version, known = self._manifest()
        small = [part for part in known["records"] if not part.endswith(_GATHERED)]
        if len(small) < GATHER:
            return
        part = _new_part(version) + _GATHERED
        self._write("records", self._records(known, small).withColumn("part", F.lit(part)).hint("rebalance"), part)
        # What was replaced in these parts is gone now; the rest of the list still counts.
        self._write("replaced", self._read("replaced", known["replaced"]).where(~F.col("part").isin(small)), part)
        others = [old for old in known["records"] if old not in small]
        self._files.commit(version, {**known, "records": others + [part], "replaced": [part]})


_GATHERED = "-gathered"


def _new_part(version: int) -> str:
    return f"{version + 1:08d}-{uuid.uuid4().hex[:8]}"


class _WhenIdle(StreamingQueryListener):
    """Looks for quiet traces while the stream has no new data, when no batch would do it."""

    def __init__(self, traces: AssembledTraces):
        self.traces = traces
        self.query = None

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        pass

    def onQueryIdle(self, event):
        if str(event.runId) == self.query:
            self.traces.settle()

    def onQueryTerminated(self, event):
        if str(event.runId) == self.query:
            self.traces.spark.streams.removeListener(self)


def start_assemble_traces_stream(
    stream: DataFrame, traces: AssembledTraces, checkpoint: str,
    trigger_ms: int = C.INGEST_TRIGGER_MS, available_now: bool = False,
) -> StreamingQuery:
    """Assemble the traces of a stream of span-log rows.

    With ``available_now`` the last traces are still waiting at the end; write them by
    ``traces.settle(0)`` if no more spans are due.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        traces.add(stream_id(batch.sparkSession, checkpoint), batch_id, batch)

    idle = _WhenIdle(traces)
    if not available_now:
        traces.spark.streams.addListener(idle)
    query = run_batches(stream, add, checkpoint, trigger_ms, available_now)
    idle.query = query.runId
    return query


def run_assemble_traces_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the span log into trace records; returns the record of every trace."""
    ensure_utc(spark)
    base = work_dir(spark, "trace_records")
    traces = AssembledTraces(spark, f"{base}/traces")
    start_assemble_traces_stream(table_stream(spark, data_dir, "span_log"), traces, f"{base}/checkpoint", available_now=True)
    traces.settle(0)
    return traces.table()


# --- DuckDB statement of the same result, over the input tables by name ---

ASSEMBLED_TRACES_SQL = """
WITH sp AS (
  SELECT DISTINCT trace_id, span_id, parent_span_id, hostname, operation_name, start_time_us, finish_time_us FROM span_log
),
opening AS (
  SELECT trace_id, start_time_us AS s, attribute['clickhouse.query_id'] AS id
  FROM span_log q
  WHERE operation_name = 'query' AND id IS NOT NULL
    AND (parent_span_id = 0 OR NOT EXISTS (FROM sp WHERE sp.trace_id = q.trace_id AND sp.span_id = q.parent_span_id))
),
named AS (SELECT trace_id, min({'s': s, 'id': id}).id AS query_id FROM opening GROUP BY trace_id)
SELECT trace_id, any_value(query_id) AS query_id, min(start_time_us) AS start_us, max(finish_time_us) AS finish_us,
       list_sort(list(DISTINCT hostname)) AS hosts,
       list({'span_id': span_id, 'parent_span_id': parent_span_id, 'hostname': hostname, 'operation_name': operation_name,
             'start_time_us': start_time_us, 'finish_time_us': finish_time_us}
            ORDER BY start_time_us, finish_time_us, span_id, parent_span_id, hostname, operation_name) AS spans
FROM sp LEFT JOIN named USING (trace_id) GROUP BY trace_id
"""
