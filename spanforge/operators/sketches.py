"""Frequent items with a mergeable Misra-Gries summary.

Each task streams its Arrow batches through a summary of at most ``k``
counters (pandas, vectorised per batch), so task memory is bounded by ``k``
plus one batch however skewed the data is. The per-task summaries are then
merged by Spark: counters are summed per item and the ``(k+1)``-th largest sum
is subtracted from all of them. Every subtraction of ``d`` removes at least
``(k+1) * d`` from the total count, so each item's final counter lies between
``c - N / (k + 1)`` and its true count ``c`` (Agarwal et al., "Mergeable
Summaries", 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.session import cut_lineage

_SCHEMA = "kind string, item string, est long"


def _summarise(column: str, k: int):
    def run(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            vc = pdf[column].dropna().value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame(
            {"kind": "c", "item": counts.index.astype(str), "est": counts.values}
        )
        yield pd.DataFrame({"kind": ["n"], "item": [None], "est": [n]})

    return run


def frequent_items(df: DataFrame, column: str, k: int) -> tuple[DataFrame, int]:
    """``(summary, N)``: items with their Misra-Gries counts, and the row count.

    ``summary`` has columns ``item`` and ``est``; only the count ``N`` and the
    ``(k+1)``-th largest merged counter come back to the driver. The per-task
    summaries (at most ``k`` rows each) are checkpointed once and read thrice.
    """
    parts = cut_lineage(df.select(column).mapInPandas(_summarise(column, k), _SCHEMA))
    total = parts.filter(F.col("kind") == "n").agg(F.sum("est")).first()[0] or 0
    merged = (
        parts.filter(F.col("kind") == "c")
        .groupBy("item")
        .agg(F.sum("est").alias("est"))
    )
    cut_row = merged.select("est").orderBy(F.col("est").desc()).offset(k).limit(1).first()
    cut = cut_row[0] if cut_row else 0
    summary = merged.select(
        "item", (F.col("est") - F.lit(cut)).cast("long").alias("est")
    ).filter(F.col("est") > 0)
    return summary, int(total)
