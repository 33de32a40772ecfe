"""Forward as-of join: for each left row, the equal-key right row with the
smallest ``right_time >= left_time``.

Spark SQL has no as-of join, and a range join on ``key`` alone would emit every
pair of a key. This composes one from public operators without ever pairing
rows:

1. Both sides get a time bucket ``floor(time / bucket_us)``, so one hot key
   (a query id reused by thousands of traces) is spread over many
   ``(key, bucket)`` window partitions instead of landing in one task.
2. Per ``(key, bucket)`` the earliest right row is found with a partial
   aggregate; a window over the key, on at most one row per bucket, gives every
   bucket the first right row of any *later* bucket.
3. Left rows, right rows and one sentinel per ``(key, bucket)`` carrying that
   later match are unioned and ordered by time descending inside the
   ``(key, bucket)`` window. ``last(payload, ignorenulls)`` over the running
   frame then yields the nearest later-or-equal right row, or the sentinel's.

Right rows sort before left rows at equal times (the match is inclusive), and
equal-time right rows sort by payload descending, so the smallest payload wins a
tie. Left rows whose key or time is null, or that ``eligible`` rules out, never
enter the shuffle: they bypass the window and are unioned back unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforge.functions.times import floor_div

_K, _T, _B, _S, _P = "__asof_key", "__asof_t", "__asof_bucket", "__asof_side", "__asof_p"

DEFAULT_BUCKET_US = 3_600_000_000


def asof_forward_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    left_time: Column,
    right_key: Column,
    right_time: Column,
    payload: list[Column],
    match_col: str = "match",
    eligible: Column | None = None,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Return ``left`` with a struct column ``match_col`` = ``(time, *payload)``
    of the matched right row, or null. Every left row appears exactly once.

    ``left_time`` and ``right_time`` are epoch microseconds (``bigint``).
    Payload fields after the time break ties, smallest first.
    """
    left_cols = left.columns
    keyed = left.withColumn(_K, left_key).withColumn(_T, left_time)
    ok = keyed[_K].isNotNull() & keyed[_T].isNotNull()
    if eligible is not None:
        ok = ok & F.coalesce(eligible, F.lit(False))

    probe = keyed.filter(ok).withColumn(_B, floor_div(_T, bucket_us))
    bypass = keyed.filter(~ok).select(
        *left_cols, F.lit(None).alias(match_col)
    )

    rows = (
        right.select(
            right_key.alias(_K),
            right_time.alias(_T),
            F.struct(right_time.alias("time"), *payload).alias(_P),
        )
        .filter(F.col(_K).isNotNull() & F.col(_T).isNotNull())
        .withColumn(_B, floor_div(_T, bucket_us))
    )

    # Earliest right row per (key, bucket), over every bucket either side uses,
    # in one partial aggregate; then the first one of any later bucket.
    buckets = (
        rows.select(_K, _B, _P)
        .unionByName(
            probe.select(_K, _B, F.lit(None).cast(rows.schema[_P].dataType).alias(_P))
        )
        .groupBy(_K, _B)
        .agg(F.min(_P).alias(_P))
    )
    later = Window.partitionBy(_K).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    sentinels = buckets.select(
        _K,
        _B,
        ((F.col(_B) + 1) * F.lit(bucket_us)).alias(_T),
        F.lit(0).alias(_S),
        F.last(_P, ignorenulls=True).over(later).alias(_P),
    )

    unioned = (
        probe.withColumn(_S, F.lit(1))
        .withColumn(_P, F.lit(None).cast(rows.schema[_P].dataType))
        .unionByName(rows.withColumn(_S, F.lit(0)), allowMissingColumns=True)
        .unionByName(sentinels, allowMissingColumns=True)
    )
    nearest = (
        Window.partitionBy(_K, _B)
        .orderBy(F.col(_T).desc(), F.col(_S).asc(), F.col(_P).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        unioned.withColumn(match_col, F.last(_P, ignorenulls=True).over(nearest))
        .filter(F.col(_S) == 1)
        .select(*left_cols, match_col)
    )
    return matched.unionByName(bypass)
