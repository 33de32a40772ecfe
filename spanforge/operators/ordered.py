"""Ranks and running maxima over sorted rows without one window over all of them.

Rows are spread by ranges of the sort key, so that a key with very many rows lies in
several ranges. Each range is worked on by itself; what earlier ranges hand on is one
value for each range, which is small. The ranges are written to the checkpoint folder
first: a repeated task would otherwise be free to draw other borders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforge.session import cut_lineage


def ranked(rows: DataFrame, order: str, name: str) -> DataFrame:
    """``rows`` with their rank from 1 by ``order`` as column ``name``; ties in any order."""
    placed = cut_lineage(rows.repartitionByRange(order).sortWithinPartitions(order)).select(
        "*", F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().alias("__row")
    )
    counts = placed.groupBy("__range").count()
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = counts.select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    inside = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))  # the upper bits number the range
    return placed.join(F.broadcast(offsets), "__range").select(
        *rows.columns, (F.col("__offset") + inside + 1).alias(name)
    )


def earlier_maximum(rows: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """``rows`` with the largest ``value`` of the rows of the same ``keys`` that come before, as ``name``.

    ``order`` must differ between the rows of one key.
    """
    placed = cut_lineage(rows.repartitionByRange(*keys, order).withColumn("__range", F.spark_partition_id()))
    handed_on = placed.groupBy(*keys, "__range").agg(F.max(value).alias("__top"))
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = handed_on.select(*keys, "__range", F.max("__top").over(before).alias("__carried")).where("__carried is not null")
    inside = Window.partitionBy("__range", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("__local", F.max(value).over(inside)).join(handed_on, [*keys, "__range"], "left").select(
        *rows.columns, F.greatest("__local", "__carried").alias(name)
    )


def _cell(value: Column) -> Column:
    """A coarse histogram cell of a whole number: sixteen per power of two, in the order of the values."""
    pos = F.floor(F.log2(value.cast("double") + 1.0) * 16).cast("int")
    neg = -1 - F.floor(F.log2((-value).cast("double")) * 16).cast("int")
    return F.when(value >= 0, pos).otherwise(neg)


def values_at_ranks(rows: DataFrame, key: str, value: str, ranks: Callable[[Column], list[Column]]) -> DataFrame:
    """The exact values that hold given ranks (from 1) among all values of a key.

    ``ranks`` gives the ranks from the number of values. Returns ``key``, ``n`` (that
    number), ``i`` (position in the list of ranks) and ``value``.

    Values are counted per histogram cell first. A running sum over the cells of a key, a
    few thousand at most, tells which cell holds a rank; only values of such cells are
    counted one by one and ranked. So no window spans all values of a hot key.
    """
    base = rows.select(key, value, _cell(F.col(value)).alias("cell"))
    cells = base.groupBy(key, "cell").agg(F.count(F.lit(1)).alias("c"))
    so_far = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.select(key, "cell", "c", F.sum("c").over(so_far).alias("cum"), F.sum("c").over(Window.partitionBy(key)).alias("n"))
    wanted = cells.select("*", F.posexplode(F.array(*ranks(F.col("n")))).alias("i", "k"))
    hit = wanted.where((F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("c") < F.col("k"))).select(
        key, "cell", "i", "n", (F.col("k") - (F.col("cum") - F.col("c"))).alias("r")
    )
    values = (
        base.join(hit.select(key, "cell").distinct(), [key, "cell"], "left_semi")
        .groupBy(key, "cell", value)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    inside = Window.partitionBy(key, "cell").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("cum", F.sum("c").over(inside))
    return (
        values.join(hit, [key, "cell"])
        .where((F.col("cum") >= F.col("r")) & (F.col("cum") - F.col("c") < F.col("r")))
        .select(key, "n", "i", value)
    )
