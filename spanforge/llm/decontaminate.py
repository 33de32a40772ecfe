"""Finds benchmark passages in documents by hashing spaced seeds.

A plain n-gram match breaks at the first changed word. A spaced seed hashes only
some positions of a window, so a match survives substitutions at the others. All
windows of the benchmark are hashed under a few fixed masks; every window of every
document is looked up in those hashes. A hit fixes how the two texts line up, and
the aligned words around it are then compared one by one.

The masks are chosen so that none of the allowed overlaps escapes: wherever the changed
words of an overlap lie, one mask fits between them. Items too short for that are looked
up by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import tokens

#: Word positions that count in a window; the others may differ.
MASKS = ("111011", "110100011", "10010111", "111001001")
#: Items with fewer words must occur word for word: one other word makes them another phrase.
MASKED_WORDS = 11
#: Items with fewer words are everyday phrases, which tell nothing about where a text is from.
LEAST_WORDS = 4
#: An overlap is this many aligned words in a row, or the whole item if it is shorter,
OVERLAP_WORDS = 13
#: of which this share is equal.
MIN_EQUAL = 0.75
#: Benchmark words that are matched at a time; larger benchmarks take several passes.
PASS_WORDS = 2_000_000

RESULT = "doc_id long, item_id long, doc_word long, n_words long, n_equal long"


def _hashed(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in tokens.blocks(column):
        found = tokens.words(block)
        yield block.first, block.hasher(lower=True)(found.starts, found.ends), found.bounds


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the marked words of each window, by the window's first word."""
    n = max(len(hashes) - len(mask) + 1, 0)
    total = np.full(n, int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return tokens.mix(total)


class SeedIndex:
    """Sorted seed hashes of some benchmark items, with a small table of their low bits."""

    def __init__(self, items: list[int], texts: list[str]):
        parts = list(_hashed(pa.array(texts, pa.string())))
        self.items = np.array(items, np.int64)
        self.hashes = np.concatenate([h for _, h, _ in parts])
        lengths = np.concatenate([np.diff(b) for _, _, b in parts])
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        owner = np.repeat(np.arange(len(lengths)), lengths)
        short = [n for n in np.unique(lengths).tolist() if LEAST_WORDS <= n < MASKED_WORDS]
        self.tables = []
        for mask, chosen in [(m, lengths >= MASKED_WORDS) for m in MASKS] + [("1" * n, lengths == n) for n in short]:
            seeds = _seeds(self.hashes, mask)
            first = owner[: len(seeds)]
            inside = np.flatnonzero((first == owner[len(self.hashes) - len(seeds) :]) & chosen[first])
            seeds = seeds[inside]
            order = np.argsort(seeds, kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[(seeds & np.uint64(len(seen) - 1)).astype(np.int64)] = True
            self.tables.append((mask, seeds[order], inside[order], seen))

    def hits(self, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) of all seed matches of a block of documents."""
        found = []
        for mask, seeds, places, seen in self.tables:
            own = _seeds(hashes, mask)
            at = np.flatnonzero(seen[(own & np.uint64(len(seen) - 1)).astype(np.int64)])
            at = at[text[at] == text[at + len(mask) - 1]]
            low = np.searchsorted(seeds, own[at], side="left")
            count = np.searchsorted(seeds, own[at], side="right") - low
            at, low, count = at[count > 0], low[count > 0], count[count > 0]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = places[np.repeat(low, count) + nth]
            at = np.repeat(at, count)
            item = np.searchsorted(self.bounds, place, side="right") - 1
            found.append(np.stack([text[at], item, at - (place - self.bounds[item])]))
        return np.unique(np.concatenate(found, axis=1), axis=1).T

    def overlap(self, hashes: np.ndarray, low: int, high: int, item: int, shift: int):
        """The best aligned stretch: first word in the document, words, equal words; or None."""
        start, end = self.bounds[item], self.bounds[item + 1]
        need = min(OVERLAP_WORDS, int(end - start))
        first, last = max(low, shift), min(high, shift + int(end - start))
        if last - first < need:
            return None
        equal = hashes[first:last] == self.hashes[start + first - shift : start + last - shift]
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(sums[need:] - sums[:-need] >= MIN_EQUAL * need)
        if not len(good):
            return None
        a, b = int(good[0]), int(good[-1]) + need
        return first + a - low, b - a, int(sums[b] - sums[a])


def _passes(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes of whole items of about ``PASS_WORDS`` words each."""
    items, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    for item, text in rows.orderBy("item_id", "text").toLocalIterator():
        items.append(-1 if item is None else item)
        texts.append(text)
        size += text.count(" ") + 1
        if size >= PASS_WORDS:
            yield SeedIndex(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield SeedIndex(items, texts)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. A passage is shared when, lined up without
    gaps, ``OVERLAP_WORDS`` successive words (or the whole item if it is shorter)
    are equal but for a quarter of them; items under ``MASKED_WORDS`` words must be
    equal throughout. A-Z compare in lower case. Items under ``LEAST_WORDS`` words, null
    and empty texts match nothing; repeated rows each count; a null ``item_id`` is given as -1.

    Returns ``doc_id``, ``item_id``, ``doc_word`` (position of the overlap's first
    word), ``n_words`` and ``n_equal``. The benchmark is the query set of the search:
    it is looked up in passes of bounded size, each over all documents.
    """
    spark, found = docs.sparkSession, None
    for index in _passes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            for batch in batches:
                ids, rows = batch.column(0), []
                for first, hashes, bounds in _hashed(batch.column(1)):
                    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                    best = {}
                    for t, item, shift in index.hits(hashes, text).tolist():
                        got = index.overlap(hashes, int(bounds[t]), int(bounds[t + 1]), item, shift)
                        if got and got[2] > best.get((t, item), (0, 0, 0))[2]:
                            best[t, item] = got
                    rows += [
                        (ids[first + t].as_py(), int(index.items[item]), *got)
                        for (t, item), got in best.items()
                    ]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "doc_word", "n_words", "n_equal"],
                )

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RESULT)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], RESULT) if found is None else found


def run_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark table, with the items."""
    return benchmark_overlaps(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
