"""Where the cluster's query time goes, and which queries never ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.session import ensure_utc
from spanforge.sources.tables import Tables


def query_time_by_table(spans: DataFrame, accesses: DataFrame) -> DataFrame:
    """Query count, query time and volume read, per table that queries read.

    A query that reads several tables counts in full for each. Queries without any
    table access share one row with a null table. Accesses are summed per query and
    table before they meet the spans, so a busy table is no hot key of the join.
    """
    key = ["trace_id", "span_id"]
    queries = spans.where(F.col("operation_name") == C.QUERY_OPERATION).groupBy(*key).agg(
        F.greatest(F.max("finish_time_us") - F.min("start_time_us"), F.lit(0)).alias("us")
    )
    reads = accesses.dropDuplicates(["access_id"]).groupBy(*key, "database", "table_name").agg(
        F.sum(F.coalesce("read_rows", F.lit(0))).alias("rows"),
        F.sum(F.coalesce("read_bytes", F.lit(0))).alias("bytes"),
    )
    per_table = queries.join(reads, key).groupBy("database", "table_name").agg(
        F.count("*").alias("queries"), F.sum("us").alias("query_us"),
        F.sum("rows").alias("read_rows"), F.sum("bytes").alias("read_bytes"),
    )
    none = queries.join(accesses.select(*key), key, "left_anti").agg(
        F.count("*").alias("queries"), F.sum("us").alias("query_us")
    ).where("queries > 0")
    return per_table.unionByName(none.select(
        F.lit(None).cast("string").alias("database"), F.lit(None).cast("string").alias("table_name"),
        "queries", "query_us", F.lit(0).cast("long").alias("read_rows"), F.lit(0).cast("long").alias("read_bytes"),
    ))


def statement_pattern(query: Column) -> Column:
    """A statement without its literals, list lengths, letter case and spacing."""
    # Possessive repetition keeps very long literals and lists off the regex stack.
    text = F.regexp_replace(query, r"(?s)'(?:[^'\\]|\\.|'')*+(?:'|\\?\z)", "?")
    text = F.regexp_replace(text, r"[0-9]++(?:\.[0-9]++)?", "?")
    text = F.regexp_replace(text, r"\?(?:[ \t\r\n]*+,[ \t\r\n]*+\?)++", "?")
    text = F.trim(F.regexp_replace(text, r"[ \t\r\n]++", " "))
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def workload_by_statement(query_log: DataFrame) -> DataFrame:
    """Runs, failures, hosts and time of every statement pattern, over distinct log rows."""
    runs = query_log.distinct().where(F.col("type").isin(2, 3, 4))
    per = runs.groupBy(statement_pattern(F.col("query")).alias("pattern")).agg(
        F.count("*").alias("runs"),
        F.count(F.when(F.col("type") != C.QUERY_FINISH, 1)).alias("failures"),
        F.count_distinct("hostname").alias("hosts"),
        F.sum("query_duration_ms").alias("total_ms"),
        F.max("query_duration_ms").alias("max_ms"),
    )
    everything = runs.agg(F.sum("query_duration_ms")).scalar()
    return per.withColumn("time_share", F.try_divide(F.col("total_ms").cast("double"), everything.cast("double")))


def unfinished_queries(query_log: DataFrame, spans: DataFrame) -> DataFrame:
    """Query starts without an end, and the last step that their trace recorded.

    Log rows collapse to one event per host, query id and time first. A start is over
    if an end shares its time or is the next event; a further start means it hung.
    """
    end = F.col("type").isin(C.QUERY_FINISH, C.QUERY_FAILED_WHILE_RUNNING)
    start = F.col("type") == C.QUERY_START
    run = ["hostname", "query_id"]
    events = query_log.where(start | end).groupBy(*run, F.col("event_time").alias("started")).agg(
        F.max(start).alias("starts"), F.max(end).alias("ends"), F.min(F.when(start, F.col("query"))).alias("query")
    )
    following = F.lead(F.col("ends") & ~F.col("starts"), 1, False).over(Window.partitionBy(*run).orderBy("started"))
    hung = events.withColumn("over", F.col("ends") | following).where("starts and not over").select(
        *run, "started", "query", F.unix_seconds("started").alias("second")
    )
    traces = spans.where(F.col("operation_name") == C.QUERY_OPERATION).select(
        "hostname", F.col("attribute")[C.QUERY_ID_KEY].alias("query_id"),
        F.expr("start_time_us div 1000000").alias("second"), "trace_id",
    )
    traced = hung.join(traces, [*run, "second"], "left").groupBy(*run, "started", "query").agg(
        F.min("trace_id").alias("trace_id")
    )
    place = ["trace_id", "hostname"]
    steps = spans.where(F.col("operation_name") != C.QUERY_OPERATION).join(
        traced.select(*place).distinct(), place, "left_semi"
    ).groupBy(*place).agg(F.min(F.struct((-F.col("finish_time_us")).alias("f"), "operation_name")).alias("last"))
    return traced.join(steps, place, "left").select(
        *run, "started", "query", "trace_id",
        F.col("last.operation_name").alias("last_operation"), (-F.col("last.f")).alias("last_finish_us"),
    )


def run_query_time_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return query_time_by_table(t.span_log(), t.table_access())


def run_workload_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload_by_statement(Tables(spark, data_dir).query_log())


def run_unfinished_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return unfinished_queries(t.query_log(), t.span_log())


# --- DuckDB statements of the same results, over the input tables by name ---

QUERY_TIME_BY_TABLE_SQL = """
WITH q AS (
  SELECT trace_id, span_id, greatest(max(finish_time_us) - min(start_time_us), 0) AS us
  FROM span_log WHERE operation_name = 'query' GROUP BY ALL
),
a AS (SELECT DISTINCT ON (access_id) * FROM table_access),
per AS (
  SELECT database, table_name, trace_id, span_id, any_value(us) AS us,
         sum(coalesce(read_rows, 0)) AS r, sum(coalesce(read_bytes, 0)) AS b
  FROM a JOIN q USING (trace_id, span_id) GROUP BY ALL
)
SELECT database, table_name, count(*), sum(us)::BIGINT, sum(r)::BIGINT, sum(b)::BIGINT FROM per GROUP BY ALL
UNION ALL
SELECT NULL, NULL, count(*), sum(us)::BIGINT, 0, 0 FROM q ANTI JOIN a USING (trace_id, span_id) HAVING count(*) > 0
"""

WORKLOAD_BY_STATEMENT_SQL = r"""
WITH runs AS (
  SELECT *, regexp_replace(query, '''(?:[^''\\]|\\.|'''')*(?:''|\\?\z)', '?', 'gs') AS p
  FROM (SELECT DISTINCT * FROM query_log WHERE type IN (2, 3, 4))
),
named AS (
  SELECT *, translate(trim(regexp_replace(regexp_replace(regexp_replace(p,
           '[0-9]+(\.[0-9]+)?', '?', 'g'), '\?([ \t\r\n]*,[ \t\r\n]*\?)+', '?', 'g'), '[ \t\r\n]+', ' ', 'g')),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS pattern
  FROM runs
)
SELECT pattern, count(*), count(*) FILTER (WHERE type <> 2), count(DISTINCT hostname),
       sum(query_duration_ms)::BIGINT AS total_ms, max(query_duration_ms),
       total_ms / nullif((SELECT sum(query_duration_ms) FROM runs), 0)::DOUBLE
FROM named GROUP BY pattern
"""

UNFINISHED_QUERIES_SQL = """
WITH s AS (
  SELECT hostname, query_id, event_time AS started, min(query) AS query,
         lead(event_time) OVER (PARTITION BY hostname, query_id ORDER BY event_time) AS next_start
  FROM query_log WHERE type = 1 GROUP BY hostname, query_id, event_time
),
hung AS (
  SELECT * FROM s WHERE NOT EXISTS (
    SELECT 1 FROM query_log e WHERE e.type IN (2, 4) AND e.hostname = s.hostname AND e.query_id = s.query_id
      AND e.event_time >= s.started AND (s.next_start IS NULL OR e.event_time < s.next_start))
),
traced AS (
  SELECT h.hostname, h.query_id, h.started, h.query, min(l.trace_id) AS trace_id
  FROM hung h LEFT JOIN span_log l ON l.hostname = h.hostname AND l.operation_name = 'query'
    AND l.attribute['clickhouse.query_id'] = h.query_id AND l.start_time_us // 1000000 = epoch_us(h.started) // 1000000
  GROUP BY ALL
),
steps AS (
  SELECT trace_id, hostname, operation_name, finish_time_us FROM span_log WHERE operation_name <> 'query'
  QUALIFY row_number() OVER (PARTITION BY trace_id, hostname ORDER BY finish_time_us DESC, operation_name) = 1
)
SELECT t.hostname, query_id, started, query, t.trace_id, operation_name, finish_time_us
FROM traced t LEFT JOIN steps s ON s.trace_id = t.trace_id AND s.hostname = t.hostname
"""
