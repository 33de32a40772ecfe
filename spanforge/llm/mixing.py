"""Samples documents so that their tokens meet target shares in several dimensions.

Iterative proportional fitting rakes the token weights of all combinations of, say,
source, language and topic until every marginal matches its target. A document is
then drawn with the probability that its combination's weight implies, at most 1.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spanforge.llm import tokens
from spanforge.operators.lookup import small_side
from spanforge.session import cut_lineage, work_dir

#: Up to so many possible combinations of values are fitted in memory, more by joins.
MAX_VALUES = 300_000
#: Share of all tokens that is drawn if neither a share nor targets are given.
KEPT_SHARE = 0.6
NONE = "(none)"
TOPICS = 8


def with_tokens_and_topic(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``tokens`` (number of words) and ``topic``, for tables without topics.

    The longest word of a text is its most telling one; texts that share it share a
    topic, one of ``TOPICS`` groups by its hash. A text without words has no topic.
    Columns of those names are replaced; all others stay, ``text`` only if asked for.
    """
    docs = docs.drop("tokens", "topic")
    kept = docs.schema if keep_text else docs.drop("text").schema
    names = kept.names

    def measure(batches):
        for batch in batches:
            counts, topics = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, -1)
            for block in tokens.blocks(batch.column("text")):
                found = tokens.words(block)
                sizes = np.minimum(found.ends - found.starts, (1 << 20) - 1).astype(np.uint64)
                hashes = block.hasher(lower=True)(found.starts, found.ends) >> np.uint64(20)
                rank = (sizes << np.uint64(44)) | hashes
                full = np.flatnonzero(found.counts)
                counts[block.first : block.first + block.size] = found.counts
                if len(full):
                    best = np.maximum.reduceat(rank, found.bounds[full])
                    topics[block.first + full] = (best % np.uint64(TOPICS)).astype(np.int64)
            topic = pa.array([f"topic{t}" if t >= 0 else None for t in topics.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(counts), topic], [*names, "tokens", "topic"]
            )

    schema = StructType([*kept, StructField("tokens", LongType()), StructField("topic", StringType())])
    return docs.mapInArrow(measure, schema)


def tempered_targets(weights: dict[str, float], power: float) -> dict[str, float]:
    """Target shares in proportion to ``weight ** power``: below 1, small values gain."""
    raised = {k: v**power for k, v in weights.items() if v > 0}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def rake(
    weights: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-9, most: np.ndarray | float = np.inf
) -> np.ndarray:
    """Scale a table of weights, one axis after the other, until its marginals fit.

    No weight exceeds its place in ``most``: it stays there, and the others make up for
    it. Combinations without weight stay empty. If they or the limits make the targets
    contradict one another, the loop ends once a pass changes nothing more than
    ``tolerance``, or after 1,000 passes, with the last axis fitted best.
    """
    fitted = np.minimum(weights / max(weights.sum(), 1e-300), most)
    for _ in range(1000):
        before = fitted
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(fitted.ndim) if i != axis)
            sums = fitted.sum(axis=others)
            full = np.where((target > sums) & (sums > 0), np.where(fitted >= most, fitted, 0).sum(axis=others), 0)
            free = sums - full
            factor = np.divide(target - full, free, out=np.ones_like(sums), where=free > 1e-15 * sums)
            fitted = np.minimum(fitted * np.expand_dims(factor, others), most)
        if np.abs(fitted - before).max(initial=0) < tolerance:
            break
    return fitted


def within_limits(goal: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares in proportion to ``goal`` that sum to 1, but for those that reach their limit in ``most``."""
    goal, full = goal / max(goal.sum(), 1e-300), np.zeros(len(goal), bool)
    while True:
        rest = goal[~full].sum()
        scaled = np.where(full, most, goal * ((1 - most[full].sum()) / rest if rest > 0 else 0))
        over = ~full & (scaled > most)
        if not over.any():
            return scaled
        full |= over


def mixing_probabilities(
    docs: DataFrame,
    dimensions: list[str],
    power: float = 0.7,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float | None = None,
) -> DataFrame:
    """The probability with which each combination of dimension values is drawn.

    ``docs`` needs ``tokens`` and the dimensions. ``targets`` gives the share of each
    value; a dimension without targets gets tempered ones (see :func:`tempered_targets`).
    ``keep`` is the share of all tokens to draw. Values and combinations that are too
    small for their part of it are kept whole, and the others make up for them, so a rare
    value never decides how much of the rest stays. Without ``keep``, it is the
    largest share at which the given targets can hold, or ``KEPT_SHARE`` if none are given.

    Returns the columns of ``dimensions`` (nulls as ``(none)``), ``tokens`` and ``probability``.
    """
    spark, cells = docs.sparkSession, docs
    for name in dimensions:
        cells = cells.withColumn(name, F.coalesce(F.col(name).cast("string"), F.lit(NONE)))
    cells = cut_lineage(cells.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    distinct = cells.agg(*(F.count_distinct(name) for name in dimensions)).first()
    if math.prod(distinct) > MAX_VALUES:
        return _fitted_by_joins(cells, dimensions, power, targets or {}, keep)
    rows = cells.collect()
    values = [sorted({r[name] for r in rows}) for name in dimensions]
    index = [{v: i for i, v in enumerate(known)} for known in values]
    table = np.zeros([len(v) for v in values])
    places = [tuple(at[r[name]] for at, name in zip(index, dimensions)) for r in rows]
    for place, r in zip(places, rows):
        table[place] = r.tokens
    total = max(table.sum(), 1.0)
    budget = total * (keep if keep is not None else 1.0 if targets else KEPT_SHARE)
    goals, marginals = [], []
    for axis, name in enumerate(dimensions):
        sums = table.sum(axis=tuple(i for i in range(table.ndim) if i != axis))
        given = (targets or {}).get(name)
        goal = given or tempered_targets(dict(zip(values[axis], sums)), power)
        goal = np.array([goal.get(v, 0.0) for v in values[axis]])
        goal /= max(goal.sum(), 1e-300)
        wanted = goal > 0
        if given and wanted.any():
            budget = min(budget, sums[wanted].sum() if keep is not None else (sums[wanted] / goal[wanted]).min())
        goals.append(goal)
        marginals.append(sums)
    goals = [within_limits(goal, sums / budget) for goal, sums in zip(goals, marginals)]
    fitted = rake(table, goals, most=table / budget)
    chance = np.divide(fitted * budget, table, out=np.zeros_like(table), where=table > 0).clip(0, 1)
    found = [(*(r[n] for n in dimensions), r.tokens, float(chance[p])) for p, r in zip(places, rows)]
    schema = ", ".join(f"`{n}` string" for n in dimensions)
    return spark.createDataFrame(found, f"{schema}, tokens long, probability double")


def _fitted_by_joins(
    cells: DataFrame, dimensions: list[str], power: float, targets: dict[str, dict[str, float]], keep: float | None
) -> DataFrame:
    """:func:`mixing_probabilities` of ``cells``, by grouped sums and joins.

    Takes the steps of :func:`within_limits` and :func:`rake` for any number of values.
    It ends once a pass moves less than a millionth of the tokens, or after 100 passes.
    """
    spark = cells.sparkSession
    total = float(cells.agg(F.sum("tokens")).first()[0])
    budget = total * (keep if keep is not None else 1.0 if targets else KEPT_SHARE)
    goals = {}
    for name in dimensions:
        sums = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("most"))
        if given := targets.get(name):
            listed = spark.createDataFrame([(k, float(v)) for k, v in given.items()], f"`{name}` string, goal double")
            sums = sums.join(small_side(listed), name, "left").withColumn("goal", F.coalesce("goal", F.lit(0.0)))
        else:
            sums = sums.withColumn("goal", F.pow("most", F.lit(power)))
        goals[name] = sums = cut_lineage(sums)
        if given:
            wanted = sums.where("goal > 0").agg(F.sum("goal"), F.sum("most"), F.min(F.col("most") / F.col("goal"))).first()
            if wanted[0]:
                budget = min(budget, wanted[1] if keep is not None else wanted[0] * wanted[2])
    for name, sums in goals.items():
        scale = 0.0
        while True:
            over = F.col("goal") * scale >= F.col("most")
            full, rest = sums.agg(
                F.sum(F.when(over, F.col("most")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("goal")))
            ).first()
            wider = (budget - full) / rest if rest > 0 else scale
            if wider <= scale * (1 + 1e-12):
                break
            scale = wider
        goals[name] = sums.select(name, F.least(F.col("goal") * scale, "most").alias("goal"))

    state = cells.withColumn("drawn", F.col("tokens") * (budget / total))
    for _ in range(100):
        state = state.withColumn("before", F.col("drawn"))
        for name in dimensions:
            full = F.when(F.col("drawn") >= F.col("tokens"), F.col("drawn")).otherwise(0.0)
            sums = state.groupBy(name).agg(F.sum("drawn").alias("sum"), F.sum(full).alias("full"))
            fixed = F.when(F.col("goal") > F.col("sum"), F.col("full")).otherwise(0.0)
            free = F.col("sum") - fixed
            factor = F.when(free > 1e-15 * F.col("sum"), (F.col("goal") - fixed) / free).otherwise(1.0)
            factors = sums.join(goals[name], name).select(name, factor.alias("factor"))
            state = cut_lineage(
                state.join(small_side(cut_lineage(factors)), name)
                .withColumn("drawn", F.least(F.col("drawn") * F.col("factor"), F.col("tokens").cast("double")))
                .drop("factor")
            )
        if state.agg(F.sum(F.abs(F.col("drawn") - F.col("before")))).first()[0] < 1e-6 * budget:
            break
    return state.select(*dimensions, "tokens", (F.col("drawn") / F.col("tokens")).alias("probability"))


def draw(docs: DataFrame, probabilities: DataFrame, dimensions: list[str], seed: int = 3) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``, drawn by a seeded hash of ``doc_id``.

    All rows come back; keep those with ``sampled``. Documents without tokens carry no
    weight and are never drawn. Rows with equal ids and equal dimensions share their draw.
    """
    docs, cells = docs.drop("probability", "sampled"), probabilities.drop("tokens")
    for name in dimensions:
        docs = docs.withColumn(f"_{name}", F.coalesce(F.col(name).cast("string"), F.lit(NONE)))
        cells = cells.withColumnRenamed(name, f"_{name}")
    number = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    chance = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(F.lit(0.0))
    keys = [f"_{n}" for n in dimensions]
    return (
        docs.join(small_side(cells), keys, "left").drop(*keys)
        .withColumn("probability", chance)
        .withColumn("sampled", number < F.col("probability"))
    )


def run_mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sampling probability by source, language and topic, and its draw."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").drop("n_chars")
    folder = work_dir(spark, "mixing")
    with_tokens_and_topic(docs, keep_text=False).write.parquet(folder)
    docs, dimensions = spark.read.parquet(folder), ["source", "lang", "topic"]
    return draw(docs, mixing_probabilities(docs, dimensions), dimensions)
