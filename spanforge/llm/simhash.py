"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes one vote per word shingle and bit, so texts that share most of
their shingles differ in few bits. All fingerprints within ``errors`` bits of one
another are linked by a self-join of binary tries:

1. Equal fingerprints are one leaf. The 64 bits are parted into ``errors + 1`` blocks;
   linked fingerprints agree in at least one of them. So there is one trie for each
   block, which reads that block first, and links lie below one node of some trie.
2. The subtries below these nodes are dealt to tasks. A task visits pairs of nodes
   together, one bit at a time, counts the bits in which they differ and drops a pair
   that exceeds the budget. It allows one error first, then two, and so on, and skips
   pairs of nodes whose leaves are all tied together already, so that a dense group of
   near copies is never listed as pairs.
3. A subtrie with more leaves than a task should hold is cut further down by Spark into
   pairs of deeper nodes, under the same budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm.components import connected_components
from spanforge.operators.lookup import small_side
from spanforge.session import cut_lineage, work_dir

SEED = 42
#: Most leaves of a pair of nodes that one task holds at once.
TILE_LEAVES = 1 << 17
#: Bits by which Spark cuts larger pairs of nodes at a time.
CUT_BITS = 8
#: Most pairs of nodes that a task visits side by side.
FRONTIER = 1 << 19
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a UTF-8 text over runs of ``words`` words, repeats included; 0 without words.

    A text with fewer words is one run. A-Z count as lower case.
    """
    found = text.lower().split()  # on bytes, both treat ASCII only
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(len(found) - words + 1, 1)]
    ends = ends[min(words, len(found)) - 1 :]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _VOTES_AT_ONCE):
        places = zip(starts[i : i + _VOTES_AT_ONCE].tolist(), ends[i : i + _VOTES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in places], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (as a signed long) of every row of ``docs``."""

    def sign(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
            values = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


class _Trie:
    """The subtries of some tiles: leaves in order, and the classes that links tie them into."""

    def __init__(self, leaves: np.ndarray):
        self.leaves = leaves
        self.root = np.arange(len(leaves))  # class of each leaf, named by its first leaf
        self._ones: dict[int, np.ndarray] = {}

    def halves(self, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
        """Where the leaves with a 1 at ``depth`` begin in each node ``[start, end)``."""
        if depth not in self._ones:
            bit = (self.leaves >> np.uint64(63 - depth)) & np.uint64(1)
            self._ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
        ones = self._ones[depth]
        return end - (ones[end] - ones[start])

    def tie(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the classes of linked leaves."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            upper = np.arange(len(self.root))
            np.minimum.at(upper, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(upper, upper[upper]):
                upper = upper[upper]
            self.root = upper[self.root]

    def link(self, pairs: tuple[np.ndarray, ...], depth: int, budget: int) -> None:
        """Tie all leaves below ``pairs`` of nodes that differ in at most ``budget`` bits.

        ``pairs`` holds start and end of both nodes and their differing bits so far.
        """
        changes = np.cumsum(np.append(0, self.root[1:] != self.root[:-1]))
        links = []
        waiting = [(depth, pairs)]
        while waiting:
            depth, (a, a_end, b, b_end, errors) = waiting.pop()
            open_ = (a < a_end) & (b < b_end) & (errors <= budget)
            a, a_end, b, b_end, errors = (x[open_] for x in (a, a_end, b, b_end, errors))
            tied = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (self.root[a] == self.root[b])
            single = ~tied & (a_end - a == 1) & (b_end - b == 1)
            near = np.bitwise_count(self.leaves[a[single]] ^ self.leaves[b[single]]) <= budget
            links.append((a[single][near], b[single][near]))
            a, a_end, b, b_end, errors = (x[~tied & ~single] for x in (a, a_end, b, b_end, errors))
            if not len(a):
                continue
            a_mid, b_mid = self.halves(a, a_end, depth), self.halves(b, b_end, depth)
            other = a != b  # a node paired with itself has one mixed pair of children, not two
            below = (
                np.concatenate([a, a_mid, a, a_mid[other]]),
                np.concatenate([a_mid, a_end, a_mid, a_end[other]]),
                np.concatenate([b, b_mid, b_mid, b[other]]),
                np.concatenate([b_mid, b_end, b_end, b_mid[other]]),
                np.concatenate([errors, errors, errors + 1, errors[other] + 1]),
            )
            for i in range(0, len(below[0]), FRONTIER):
                waiting.append((depth + 1, tuple(x[i : i + FRONTIER] for x in below)))
        self.tie(*(np.concatenate(x) for x in zip(*links)))


def _whole_tiles(batches) -> Iterator[np.ndarray]:
    """Columns of the sorted batches as rows of one array, cut only between tiles."""
    held, size = [], 0
    for batch in batches:
        part = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4)])
        held, size = [*held, part], size + part.shape[1]
        if size >= TILE_LEAVES:
            rows = np.concatenate(held, axis=1)
            cut = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0))
            if len(cut):
                yield rows[:, : cut[-1] + 1]
                rows = rows[:, cut[-1] + 1 :]
            held, size = [rows], rows.shape[1]
    if size:
        yield np.concatenate(held, axis=1)


def _links(errors: int, width: int, depth: int):
    """Task function: rows ``(trie, low, mask, leaf)`` of whole tiles to star-shaped links of fingerprints."""

    def link(batches):
        for rows in _whole_tiles(batches):
            tile, (low, mask, leaf) = rows[0], rows[1:].view(np.uint64)
            first = np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))
            start = np.flatnonzero(first)
            end = np.append(start[1:], len(leaf))
            # The leaves of the second node of a pair follow those of the first.
            side = (leaf >> np.uint64(64 - depth)) != (low >> np.uint64(64 - depth))
            middle = end - np.add.reduceat(side.astype(np.int64), start)
            alone = mask[start] == 0
            pairs = (
                start, np.where(alone, end, middle), np.where(alone, start, middle), end,
                np.bitwise_count(mask[start]).astype(np.int64),
            )
            trie = _Trie(leaf)
            for budget in range(1, errors + 1):
                trie.link(pairs, depth, budget)
            tied = np.flatnonzero(trie.root != np.arange(len(leaf)))
            turn = (tile[tied] * width).astype(np.uint64)
            back = np.uint64(64) - turn
            ends = []
            for leaves in (leaf[tied], leaf[trie.root[tied]]):
                turned = np.where(turn == 0, leaves, (leaves >> turn) | (leaves << (back % np.uint64(64))))
                ends.append(pa.array(turned.view(np.int64)))
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return link


def _first_bits(leaf: Column, depth: int) -> Column:
    return leaf.bitwiseAND(F.lit(-1 << (64 - depth)))


def _node_pairs(tiles: DataFrame, errors: int, depth: int) -> DataFrame:
    """The same leaves among pairs of nodes ``CUT_BITS`` further down, as far as the budget allows."""
    masks = [m << (64 - depth - CUT_BITS) for m in range(1 << CUT_BITS) if m.bit_count() <= errors]
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    lower = tiles.select("trie", "leaf", "mask", F.explode(signed).alias("more")).select(
        "trie", "leaf", F.col("mask").bitwiseOR(F.col("more")).alias("mask")
    ).where(F.bit_count("mask") <= errors)
    own = _first_bits(F.col("leaf"), depth + CUT_BITS)
    other = own.bitwiseXOR(F.col("mask"))
    sign = F.lit(-1 << 63)  # longs are signed, nodes are not
    low = F.when(own.bitwiseXOR(sign) <= other.bitwiseXOR(sign), own).otherwise(other)
    return lower.select("trie", low.alias("low"), "mask", "leaf")


def near_fingerprints(values: DataFrame, errors: int = 3, tile_leaves: int = TILE_LEAVES) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``values(fingerprint)`` within ``errors`` bits.

    The links have the connected classes of all such pairs, but are at most as many
    in each tile as it has leaves.
    """
    width = 64 // (errors + 1)
    turned = [
        F.shiftleft("fingerprint", i * width).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - i * width))
        if i else F.col("fingerprint")
        for i in range(errors + 1)
    ]
    depth, links = width, None
    tiles = values.select(F.posexplode(F.array(*turned)).alias("trie", "leaf")).select(
        "trie", _first_bits(F.col("leaf"), depth).alias("low"), F.lit(0).cast("long").alias("mask"), "leaf"
    )
    node = ["trie", "low", "mask"]
    while True:
        large = None
        if depth + CUT_BITS < 64:
            crowded = cut_lineage(tiles.groupBy(*node).count().where(F.col("count") > tile_leaves).select(*node))
            if crowded.limit(1).count():
                large = cut_lineage(_node_pairs(tiles.join(crowded, node, "left_semi"), errors, depth))
                tiles = tiles.join(crowded, node, "left_anti")
        placed = tiles.repartition(*node).sortWithinPartitions(*node, F.col("leaf").bitwiseXOR(F.lit(-1 << 63)))
        found = placed.select(*node, "leaf").mapInArrow(_links(errors, width, depth), "a long, b long")
        links = found if links is None else links.union(found)
        if large is None:
            return links
        tiles, depth = large, depth + CUT_BITS


def near_duplicates(docs: DataFrame, words: int = 3, errors: int = 3) -> DataFrame:
    """Classes of documents whose fingerprints differ in few bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents link
    when their fingerprints differ in at most ``errors`` bits; null, empty and blank
    texts have fingerprint 0 and link like any other. Texts of any length are read whole.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links reach. Rows that share a
    ``doc_id`` are compared one by one; a null ``doc_id`` names no class, so a class that
    has no other gets null.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    fingerprints(docs, words).write.parquet(folder)
    rows = spark.read.parquet(folder)
    values = cut_lineage(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    )
    classes = connected_components(near_fingerprints(values, errors)).select(
        F.col("node").alias("fingerprint"), "component"
    )
    named = cut_lineage(classes.join(values, "fingerprint"))
    linked = named.select("fingerprint", "component").join(
        named.groupBy("component").agg(F.min("least").alias("component_id")), "component"
    ).select("fingerprint", "component_id")
    repeated = values.where("rows > 1").join(named, "fingerprint", "left_anti").select(
        "fingerprint", F.col("least").alias("component_id")
    )
    shared = small_side(cut_lineage(linked.union(repeated)))
    return rows.join(shared, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the documents table by three-word shingles, at most three bits apart."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
