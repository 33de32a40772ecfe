"""Hard negatives: rows of another label that score nearly as high as true matches.

Every anchor is compared with all rows, in blocks of anchors of a fixed size. Most
pairs are settled by summaries. For each segment of a vector these are the mean and the
deviation (length of what remains after subtracting the mean), and

    size * mean(x) * mean(y)  -/+  deviation(x) * deviation(y)

bounds the inner product of two segments from below and above. Segments are halved from
level to level, and only pairs that a level cannot rule out reach the next. Those left
after the last level are scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge.operators.lookup import small_side
from spanforge.session import work_dir

#: Anchors that are sent to all executors at once; more of them take further passes.
ANCHOR_BLOCK = 16_384
#: Segments of each level of summaries.
LEVELS = (1, 4, 16)
#: Rows compared with all anchors of a slice at a time, and anchors of a slice.
ROW_SLICE, ANCHOR_SLICE = 512, 1024
#: Pairs whose finer summaries and vectors are fetched at a time.
PAIRS_AT_ONCE = 1 << 14


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of whole numbers, of the rows that can be compared.

    Components become ``floor(scale * x)``. Rows without a label, or with a null or
    non-finite component, are left out. Of rows that share a ``vec_id``, the one with the
    smallest label and then vector stays.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", "label", scaled.alias("vector")
    )
    repeated = small_side(usable.groupBy("vec_id").count().where("count > 1").select("vec_id"))
    one_each = usable.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")
    )
    return usable.join(repeated, "vec_id", "left_anti").union(one_each.select("vec_id", "row.label", "row.vector"))


def segment_summaries(vectors: DataFrame, length: int) -> DataFrame:
    """``vectors`` with the summaries of every level.

    Vectors are padded with zeros to ``length``, which leaves inner products as they are.
    ``summary`` lists, level after level, the means of all segments (times the root of
    their size) and then their deviations.
    """

    def summarise(batches):
        for batch in batches:
            dense = _dense(batch.column(2), length).astype(np.float64)
            parts = []
            for segments in LEVELS:
                cut = dense.reshape(len(dense), segments, length // segments)
                mean = cut.mean(axis=2)
                deviation = np.sqrt(((cut - mean[:, :, None]) ** 2).sum(axis=2))
                parts += [mean * math.sqrt(length // segments), deviation]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _lists(dense.astype(np.int64)), _lists(np.concatenate(parts, axis=1))],
                ["vec_id", "label", "vector", "summary"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(summarise, f"vec_id long, label {label}, vector array<long>, summary array<double>")


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def _dense(column: pa.Array, length: int) -> np.ndarray:
    """A list column as a matrix, short lists padded with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == length).all():
        return values.reshape(len(column), length)
    dense = np.zeros((len(column), length), values.dtype)
    dense[np.arange(length) < sizes[:, None]] = values
    return dense


class _Rows:
    """Some vectors with their summaries, ready to be compared."""

    def __init__(self, table: pa.Table | pa.RecordBatch, length: int):
        def column(name):
            found = table.column(name)
            return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found

        self.ids = column("vec_id").to_numpy(zero_copy_only=False)
        self.labels = column("label").to_numpy(zero_copy_only=False)
        self.vectors = _dense(column("vector"), length)
        self.levels = np.split(_dense(column("summary"), 2 * sum(LEVELS)), np.cumsum(LEVELS[:-1]) * 2, axis=1)


def _within(middle, spread, low, high) -> np.ndarray:
    """Whether ``middle`` plus or minus ``spread`` can lie between ``low`` and ``high``."""
    spread = spread + 1 + 1e-9 * (np.abs(middle) + spread)  # far above what rounding can lose
    return (middle + spread >= low) & (middle - spread <= high)


def scored_pairs(
    rows: _Rows, anchors: _Rows, wanted: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and exact score of the ``wanted`` pairs that score within the anchor's bounds.

    ``wanted`` is a matrix of rows by anchors; ``low`` and ``high`` hold one bound per anchor.
    """
    n, x, y = LEVELS[0], rows.levels[0], anchors.levels[0]
    open_ = wanted & _within(x[:, :n] @ y[:, :n].T, x[:, n:] @ y[:, n:].T, low, high)
    all_rows, all_anchors = np.nonzero(open_)
    found = []
    for start in range(0, max(len(all_rows), 1), PAIRS_AT_ONCE):
        row, anchor = (x[start : start + PAIRS_AT_ONCE] for x in (all_rows, all_anchors))
        for n, of_rows, of_anchors in zip(LEVELS[1:], rows.levels[1:], anchors.levels[1:]):
            x, y = of_rows[row], of_anchors[anchor]
            middle = np.einsum("ij,ij->i", x[:, :n], y[:, :n])
            spread = np.einsum("ij,ij->i", x[:, n:], y[:, n:])
            open_ = _within(middle, spread, low[anchor], high[anchor])
            row, anchor = row[open_], anchor[open_]
        score = np.einsum("ij,ij->i", rows.vectors[row], anchors.vectors[anchor])
        fits = (score >= low[anchor]) & (score <= high[anchor])
        found.append((row[fits], anchor[fits], score[fits]))
    return tuple(np.concatenate(x) for x in zip(*found))


class _Best:
    """The first ``count`` rows of every list, by falling score and rising id."""

    def __init__(self, lists: int, count: int):
        self.count = count
        self.list, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.last = np.full(lists, -np.inf)  # score that a further row of a full list must reach

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(lists):
            return
        lists, scores, ids = (
            np.concatenate(x) for x in ((self.list, lists), (self.score, scores), (self.id, ids))
        )
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        kept = rank < self.count
        self.list, self.score, self.id = lists[kept], scores[order][kept], ids[order][kept]
        full = rank[kept] == self.count - 1
        self.last[self.list[full]] = self.score[full]


def _each_slice(batches, anchors: _Rows, length: int) -> Iterator[tuple[_Rows, slice, _Rows]]:
    """Slices of the rows against slices of the anchors."""
    parts = []
    for start in range(0, len(anchors.ids), ANCHOR_SLICE):
        part = object.__new__(_Rows)
        cut = slice(start, start + ANCHOR_SLICE)
        part.ids, part.labels, part.vectors = anchors.ids[cut], anchors.labels[cut], anchors.vectors[cut]
        part.levels = [level[cut] for level in anchors.levels]
        parts.append((cut, part))
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_SLICE):
            rows = _Rows(batch.slice(start, ROW_SLICE), length)
            for cut, part in parts:
                yield rows, cut, part


def _positives(anchors: Callable[[], _Rows], length: int, count: int):
    """Task function: the first rows of every anchor's own label."""

    def search(batches):
        block = anchors()
        best = _Best(len(block.ids), count)
        for rows, cut, part in _each_slice(batches, block, length):
            wanted = (rows.labels[:, None] == part.labels) & (rows.ids[:, None] != part.ids)
            row, anchor, score = scored_pairs(rows, part, wanted, best.last[cut], np.full(len(part.ids), np.inf))
            best.add(anchor + cut.start, score, rows.ids[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best.list]), pa.array(best.id), pa.array(best.score)],
            ["anchor_id", "positive_id", "positive_score"],
        )

    return search


def _negatives(anchors: Callable[[], _Rows], found: Callable, length: int, count: int, percent: int):
    """Task function: for every anchor and positive, the first rows of other labels in its range."""

    def search(batches):
        block = anchors()
        anchor_ids, positive_ids, top = found()
        by_id = np.argsort(block.ids)
        owner = by_id[np.searchsorted(block.ids, anchor_ids, sorter=by_id)]
        order = np.argsort(owner, kind="stable")
        owner, positive_ids, top = owner[order], positive_ids[order], top[order]
        bottom = -(-top * percent // 100)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        best = _Best(len(owner), count)
        low, high = np.full(len(block.ids), np.inf), np.full(len(block.ids), -np.inf)
        np.maximum.at(high, owner, top)
        for rows, cut, part in _each_slice(batches, block, length):
            low.fill(np.inf)
            np.minimum.at(low, owner, np.maximum(bottom, best.last))
            wanted = rows.labels[:, None] != part.labels
            row, anchor, score = scored_pairs(rows, part, wanted, low[cut], high[cut])
            anchor = anchor + cut.start
            first = np.searchsorted(owner, anchor)
            for nth in range(int(place.max(initial=-1)) + 1):
                pair = np.minimum(first + nth, len(owner) - 1)
                fits = (owner[pair] == anchor) & (score >= bottom[pair]) & (score <= top[pair])
                best.add(pair[fits], score[fits], rows.ids[row[fits]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (block.ids[owner[best.list]], positive_ids[best.list], top[best.list], best.id, best.score)],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
        )

    return search


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key; every task already sends no more than that."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
    scale: int = 256, anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """Hard negatives of every anchor and each of its best matches.

    ``rows`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Anchors are the rows whose ``vec_id`` is divisible by ``every``. A score is the inner
    product with the anchor, of vectors in steps of ``1 / scale``; higher scores come
    first, ties by smaller ``vec_id``. An anchor's positives are its first ``positives``
    other rows of the same label. The negatives of a positive are the first rows of other
    labels that score at most as high as it and at least ``percent`` hundredths of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; nothing for positives without negatives.
    See :func:`whole_vectors` for rows that take no part and for repeated ids. Vectors of
    different lengths are compared over the components that both have. Scores are exact
    while they fit 64 bits.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "hard-negatives")
    vectors = whole_vectors(rows, scale)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(-(-longest // LEVELS[-1]), 1) * LEVELS[-1]
    segment_summaries(vectors, length).write.parquet(f"{folder}/vectors")
    table = spark.read.parquet(f"{folder}/vectors")
    anchors = table.where(F.col("vec_id") % every == 0)
    blocks = max(math.ceil(anchors.count() / anchor_block), 1)
    for number in range(blocks):
        # One block of a bounded number of anchors is held at a time, here and by the tasks.
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        sent = spark.sparkContext.broadcast(block)

        def held(sent=sent):
            return _Rows(sent.value, length)

        best = table.mapInArrow(_positives(held, length, positives), "anchor_id long, positive_id long, positive_score long")
        chosen = _first(best, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").toArrow()
        matches = spark.sparkContext.broadcast([chosen.column(k).to_numpy() for k in range(3)])

        def found(matches=matches):
            return matches.value

        near = table.mapInArrow(
            _negatives(held, found, length, negatives, percent),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        _first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
        ).write.mode("append").parquet(f"{folder}/negatives")
        sent.destroy()
        matches.destroy()
    return spark.read.parquet(f"{folder}/negatives")
