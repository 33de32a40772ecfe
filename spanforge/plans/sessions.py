"""Session analytics: users by their latest state, activity and click totals.

One user (a bot or test account) may hold a large share of all rows, so every
per-user aggregate here combines map-side before the shuffle; the hot user's
rows never travel to one task.

The latest row of a user is the greatest ``(created_at, session_id)``; rows
equal in ``session_id`` are copies, so that key identifies one row's values and
clicks and platform are never mixed across tied rows.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge import config as C
from spanforge.functions.times import ts_literal
from spanforge.operators.sketches import frequent_items
from spanforge.session import ensure_utc, work_dir
from spanforge.sources.tables import Tables, month_of


def _latest():
    return F.max(
        F.struct("created_at", "session_id", "clicks", "platform", "app")
    ).alias("latest")


def users_by_latest_state(
    sessions: DataFrame, clicks: int = C.SAMPLE_CLICKS, platform: str = C.SAMPLE_PLATFORM
) -> DataFrame:
    """Each user's click total, for users whose latest row has ``clicks`` and ``platform``.

    ``total_clicks`` ignores nulls (null when all are null); nulls never match.
    """
    per_user = sessions.groupBy("user_id").agg(
        F.sum("clicks").alias("total_clicks"), _latest()
    )
    return per_user.filter(
        (F.col("latest.clicks") == clicks) & (F.col("latest.platform") == platform)
    ).select("user_id", "total_clicks")


def discard(df: DataFrame) -> None:
    """Run a query in full and drop its rows (the ``noop`` sink)."""
    df.write.format("noop").mode("overwrite").save()


def sample_query_discard(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Run the latest-state query to the ``noop`` sink and describe the run as a span.

    The returned row has the span-log shape: a fresh trace with one ``query``
    span timed around the run, its statement and query id in the attributes,
    so the run can be loaded and explored like any traced query.
    """
    import uuid

    trace_id = str(uuid.uuid4())
    query_id = f"sample-query-{uuid.uuid4().hex[:12]}"
    start_us = time.time_ns() // 1000
    discard(users_by_latest_state(sessions))
    finish_us = time.time_ns() // 1000
    statement = (
        "SELECT user_id, sum(clicks) FROM sessions GROUP BY user_id HAVING "
        f"argMax(clicks, created_at) = {C.SAMPLE_CLICKS} AND "
        f"argMax(platform, created_at) = '{C.SAMPLE_PLATFORM}'"
    )
    span_id = int(uuid.uuid4().hex[:16], 16)
    from spanforge import schemas

    row = (
        "driver",
        trace_id,
        span_id,
        0,
        C.QUERY_OPERATION,
        start_us,
        finish_us,
        _dt.datetime.fromtimestamp(finish_us / 1e6, _dt.timezone.utc).date(),
        {C.QUERY_ID_KEY: query_id, C.STATEMENT_KEY: statement},
    )
    from decimal import Decimal

    row = row[:2] + (Decimal(row[2]), Decimal(0)) + row[4:]
    return spark.createDataFrame([row], schemas.SPAN_LOG)


def latest_state_merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one batch of sessions into the per-user state.

    The state holds, per user, the latest row's values, the total of non-null
    clicks and the row count. Merging unions the batch's per-user partial
    aggregate with the old state and combines again; the combine is
    associative and commutative, so any split of the input into batches, in
    any order, gives the same final table.
    """
    part = batch.groupBy("user_id").agg(
        _latest(),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("total_clicks"),
        F.count(F.lit(1)).alias("sessions"),
    )
    if state is not None:
        part = part.unionByName(state.select(*part.columns)).groupBy("user_id").agg(
            F.max("latest").alias("latest"),
            F.sum("total_clicks").alias("total_clicks"),
            F.sum("sessions").alias("sessions"),
        )
    return part


def latest_state_table(state: DataFrame) -> DataFrame:
    """The per-user state in its published shape."""
    return state.select(
        "user_id",
        F.col("latest.created_at").alias("created_at"),
        F.col("latest.session_id").alias("session_id"),
        F.col("latest.app").alias("app"),
        F.col("latest.platform").alias("platform"),
        F.col("latest.clicks").alias("clicks"),
        "total_clicks",
        "sessions",
    )


def merge_batches(spark: SparkSession, batches: list[DataFrame], path: str) -> DataFrame:
    """Merge batches one by one into a versioned state table under ``path``.

    Each merge reads version ``n`` and writes version ``n + 1`` as a new
    folder, so a failed merge leaves the last good version intact and the
    lineage is cut after every batch.
    """
    state = None
    for n, batch in enumerate(batches):
        merged = latest_state_merge(state, batch)
        out = f"{path}/v={n:06d}"
        merged.write.mode("errorifexists").parquet(out)
        state = spark.read.parquet(out)
    return state


def sessions_daily_active_users(sessions: DataFrame) -> DataFrame:
    """Per app and UTC day: distinct users, distinct sessions and their clicks."""
    one = sessions.dropDuplicates(["session_id"])
    return one.groupBy("app", F.to_date("created_at").alias("day")).agg(
        F.countDistinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
    )


def daily_active_users_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per app and UTC day, a HyperLogLog++ estimate of distinct users.

    Bounded memory per group and mergeable map-side; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return sessions.groupBy("app", F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def clicks_by_app_platform_month(sessions: DataFrame) -> DataFrame:
    """Rows and clicks per app, platform as stored, and month of ``created_at``."""
    return sessions.groupBy("app", "platform", month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("clicks").alias("clicks")
    )


def weekly_user_retention(sessions: DataFrame) -> DataFrame:
    """Per app and week of first use, how many of its users are active in each later week.

    Weeks begin on Monday, UTC. A user is reduced to their set of weeks before the shuffle,
    so neither copies of a session nor a user with very many of them matter.
    """
    week = F.date_trunc("week", "created_at").cast("date")
    users = sessions.groupBy("app", "user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select("app", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy(
        "app", "cohort_week", F.call_function("div", F.datediff("week", "cohort_week"), F.lit(7)).cast("int").alias("weeks_later")
    ).agg(F.count("*").alias("active"))
    cohort = Window.partitionBy("app", "cohort_week")  # one row per later week
    return counts.withColumn("users", F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(cohort)).select(
        "app", "cohort_week", "weeks_later", "users", "active", (F.col("active") / F.col("users")).alias("retention")
    )


def heavy_users(
    sessions: DataFrame, min_share: float = 0.01, counters: int = 2000
) -> DataFrame:
    """Users holding at least ``min_share`` of all rows, in one bounded-memory pass.

    A Misra-Gries summary with ``counters`` counters undercounts each user by
    at most ``N / (counters + 1)`` rows, so every user at ``min_share`` is
    reported and none below half of it; ``est_rows`` is the summary's count.
    """
    summary, total = frequent_items(sessions, "user_id", counters)
    threshold = 0.75 * min_share * total
    return summary.filter(F.col("est") >= F.lit(threshold)).select(
        F.col("item").alias("user_id"),
        F.col("est").alias("est_rows"),
        (F.col("est") / F.lit(float(total))).alias("share"),
    )


def write_sessions(sessions: DataFrame, path: str, mode: str = "insert") -> None:
    """Store sessions partitioned by month of ``created_at``, clustered by
    ``(app, user_id)`` and sorted by ``(app, user_id, session_id, created_at)``.

    Range partitioning on the sort key keeps each user's rows contiguous
    across consecutive files while splitting a hot user over several tasks,
    which hash partitioning on the user would not. ``insert`` appends,
    ``create_or_replace`` replaces the table.
    """
    spark_mode = {"insert": "append", "create_or_replace": "overwrite"}[mode]
    (
        sessions.withColumn("month", month_of("created_at"))
        .repartitionByRange("month", "app", "user_id", "session_id")
        .sortWithinPartitions("month", "app", "user_id", "session_id", "created_at")
        .write.mode(spark_mode)
        .partitionBy("month")
        .parquet(path)
    )


# --- entry points -----------------------------------------------------------


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, data_dir).sessions()


def run_users_by_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_by_latest_state(_sessions(spark, data_dir))


def run_sample_query_discard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_query_discard(spark, _sessions(spark, data_dir))


def run_latest_state_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sessions month by month, as monthly loads arrive, into the state."""
    sessions = _sessions(spark, data_dir)
    months = [
        r[0]
        for r in sessions.select(F.trunc(F.to_date("created_at"), "month").alias("m"))
        .distinct()
        .orderBy("m")
        .collect()
    ]
    batches = [sessions.filter(_month_range("created_at", m)) for m in months]
    state = merge_batches(spark, batches, work_dir(spark, "latest_state"))
    return latest_state_table(state)


def _month_range(column: str, first_day: _dt.date) -> F.Column:
    """``column`` (a UTC timestamp) within the calendar month of ``first_day``,
    as a plain range predicate so that it reaches the Parquet scan."""
    end = (first_day.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    start_ts = _dt.datetime.combine(first_day, _dt.time())
    end_ts = _dt.datetime.combine(end, _dt.time())
    return (F.col(column) >= ts_literal(start_ts)) & (F.col(column) < ts_literal(end_ts))


def run_sessions_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_daily_active_users(_sessions(spark, data_dir))


def run_weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return weekly_user_retention(Tables(spark, data_dir).sessions())


def run_daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_users_approx(_sessions(spark, data_dir))


def run_clicks_by_app_platform_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_by_app_platform_month(_sessions(spark, data_dir))


def run_heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_users(_sessions(spark, data_dir))


def run_write_sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the sessions, then create-or-replace them, and read the table back."""
    sessions = _sessions(spark, data_dir)
    path = work_dir(spark, "sessions_table")
    write_sessions(sessions, path, "insert")
    write_sessions(sessions, path, "create_or_replace")
    return spark.read.parquet(path).select(
        "app", "user_id", "created_at", "platform", "clicks", "session_id", "month"
    )


# --- DuckDB statements of the same results, over the input tables by name ---

USERS_BY_LATEST_STATE_SQL = f"""
WITH per_user AS (
  SELECT user_id, sum(clicks) AS total_clicks,
         arg_max({{'c': clicks, 'p': platform}}, {{'t': created_at, 's': session_id}}) AS latest
  FROM sessions GROUP BY user_id
)
SELECT user_id, total_clicks FROM per_user WHERE latest.c = 16 AND latest.p = 'Rat'
"""

LATEST_STATE_PER_USER_SQL = """
WITH per_user AS (
  SELECT user_id, coalesce(sum(clicks), 0) AS total_clicks, count(*) AS sessions,
         arg_max({'t': created_at, 's': session_id, 'a': app, 'p': platform, 'c': clicks},
                 {'t': created_at, 's': session_id}) AS latest
  FROM sessions GROUP BY user_id
)
SELECT user_id, latest.t AS created_at, latest.s AS session_id, latest.a AS app,
       latest.p AS platform, latest.c AS clicks, total_clicks, sessions
FROM per_user
"""

SESSIONS_DAILY_ACTIVE_USERS_SQL = """
WITH one AS (SELECT DISTINCT * FROM sessions)
SELECT app, CAST(created_at AS DATE) AS day, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, coalesce(sum(clicks), 0) AS clicks
FROM one GROUP BY app, day
"""

WEEKLY_USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT app, user_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM sessions),
cohort AS (SELECT app, user_id, min(week) AS cohort_week FROM active GROUP BY ALL),
size AS (SELECT app, cohort_week, count(*) AS users FROM cohort GROUP BY ALL)
SELECT app, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(users), count(*), count(*) / any_value(users)
FROM active JOIN cohort USING (app, user_id) JOIN size USING (app, cohort_week) GROUP BY ALL
"""

CLICKS_BY_APP_PLATFORM_MONTH_SQL = """
SELECT app, platform, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS month,
       count(*) AS rows, sum(clicks) AS clicks
FROM sessions GROUP BY app, platform, month
"""

WRITE_SESSIONS_TABLE_SQL = """
SELECT *, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS month FROM sessions
"""

LATEST_STATE_STREAM_SQL = USERS_BY_LATEST_STATE_SQL
