"""Size-checked broadcast of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table sent whole to every executor.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count reads only the table itself (a topology table, a handful of
    rows); above the bound the caller's join stays a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
