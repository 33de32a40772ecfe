"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. All links count, but the result is the connected classes,
so no group of copies is ever written out as pairs:

1. Every document gets the size of its shingle set, a fingerprint of the set and
   min-hash values. Documents with equal sets collapse into one.
2. Sets that agree on one of several bands of min-hash values meet in a bucket.
   There they gather around a few hubs if their min-hash values agree at least
   loosely, which ties likely partners into clusters without listing pairs.
3. Clusters are cut into tiles of bounded size. Inside a tile, sets are ordered
   by size and compared only within the size band that can reach the threshold;
   hashed bitmaps bound the overlap from above, and what passes is settled by an
   exact intersection of sorted arrays. Sets already tied together are skipped.

The number of bands follows from the threshold, so that a pair right at the
threshold shares no bucket with a probability below one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import tokens
from spanforge.llm.components import connected_components
from spanforge.operators.lookup import small_side
from spanforge.session import work_dir

BAND_ROWS = 3
MISS_RATE = 1e-6
BUCKET_ROWS = 4096
TILE_SHINGLES = 1 << 21
BITMAP_BITS = 4096
HUB_LINK, HUB_COVER = 0.4, 0.8


def band_count(similarity: float) -> int:
    """Bands needed for pairs at the threshold to be missed at most at ``MISS_RATE``."""
    return max(1, math.ceil(math.log(MISS_RATE) / math.log(1 - min(similarity, 0.999) ** BAND_ROWS)))


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingle set of every text."""
    for block in tokens.blocks(column):
        found = tokens.words(block)
        hashes = block.hasher(lower=True)(found.starts, found.ends)
        shingles, cuts = tokens.shingles(hashes, found.bounds, words)
        for i in range(block.size):
            yield block.first + i, np.unique(shingles[cuts[i] : cuts[i + 1]])


def shingle_signatures(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, two-part fingerprint, min-hash values."""
    count = band_count(similarity) * BAND_ROWS
    factors = np.random.Generator(np.random.PCG64(10)).integers(1, 1 << 63, count, dtype=np.uint64) * 2 + 1

    def sign(batches):
        for batch in batches:
            n = batch.num_rows
            sizes, prints = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            least = np.zeros((n, count), np.uint64)
            for i, found in _sets(batch.column(1), words):
                sizes[i] = len(found)
                if len(found):
                    prints[0, i] = found.sum()
                    prints[1, i] = tokens.mix(found ^ factors[0]).sum()
                    for j in range(0, len(found), 4096):
                        part = (found[j : j + 4096] * factors[:, None]).min(axis=1)
                        least[i] = part if j == 0 else np.minimum(least[i], part)
            values = (least >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                 pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * count, pa.array(values))],
                ["doc_id", "n_shingles", "print_a", "print_b", "minhash"],
            )

    schema = "doc_id long, n_shingles long, print_a long, print_b long, minhash array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _whole_groups(batches, keys: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal leading ``keys`` columns is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            values = batch.column(k).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            if held:
                changed[0] |= values[0] != held[-1].column(k)[-1].as_py()
        cuts = np.flatnonzero(changed)
        if len(cuts):
            if held or cuts[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _hub_edges(batches):
    """Tie the sets of each bucket to hubs whose min-hash values agree loosely.

    A set stays open for further hubs until it agrees closely with one. So of two
    similar sets, the hub that closes one of them is also tied to the other.
    """
    for table in _whole_groups(batches, 2):
        bucket, salt, doc = (table.column(k).to_numpy() for k in range(3))
        values = table.column(3).combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
        sketch = values.flatten().to_numpy().reshape(len(doc), -1)
        new = np.ones(len(doc), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (salt[1:] != salt[:-1])
        group = np.cumsum(new) - 1
        tree = np.arange(len(doc))  # what earlier hubs have tied together needs no further edge
        left, out = np.arange(len(doc)), []
        while len(left):
            first = np.ones(len(left), bool)
            first[1:] = group[left[1:]] != group[left[:-1]]
            hub = left[np.flatnonzero(first)[np.cumsum(first) - 1]]
            alike = (sketch[left] == sketch[hub]).mean(axis=1)
            tied = (alike >= HUB_LINK) & (tree[left] != tree[hub])
            rows, hubs = left[tied], hub[tied]
            _, once = np.unique(tree[rows], return_index=True)
            rows, hubs = rows[once], hubs[once]
            joined = np.arange(len(doc))
            joined[tree[rows]] = tree[hubs]
            tree = joined[tree]
            rows, hubs = np.append(rows, left[first]), np.append(hubs, left[first])
            out.append((bucket[rows], doc[rows], doc[hubs]))
            left = left[(alike < HUB_COVER) & ~first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in zip(*out)], ["bucket", "a", "b"]
        )


def _tie_buckets(rows: DataFrame) -> DataFrame:
    placed = rows.repartition("bucket", "salt").sortWithinPartitions("bucket", "salt")
    return placed.select("bucket", "salt", "doc_id", "minhash").mapInArrow(
        _hub_edges, "bucket long, a long, b long"
    )


def likely_clusters(sets: DataFrame, similarity: float) -> DataFrame:
    """Clusters (``doc_id``, ``cluster``) that hold every pair at the threshold together."""
    bands = band_count(similarity)
    keys = sets.select(
        "doc_id",
        F.explode(F.array(*(
            F.xxhash64(F.lit(b), *(F.col("minhash")[b * BAND_ROWS + i] for i in range(BAND_ROWS)))
            for b in range(bands)
        ))).alias("bucket"),
    )
    shared = keys.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("rows") / BUCKET_ROWS))
    met = keys.join(shared, "bucket").select("bucket", "doc_id", salt.alias("salt"), "rows")
    folder = work_dir(sets.sparkSession, "ngram-hubs")
    _tie_buckets(met.join(sets.select("doc_id", "minhash"), "doc_id")).write.parquet(folder)
    edges = sets.sparkSession.read.parquet(folder)
    # Hubs of buckets that were dealt out in parts meet once more, without the rest.
    dealt = shared.where(F.col("rows") > BUCKET_ROWS).select("bucket")
    hubs = edges.where("a = b").join(dealt, "bucket", "left_semi").select(
        "bucket", F.col("a").alias("doc_id"), F.lit(0).cast("long").alias("salt")
    )
    again = _tie_buckets(hubs.join(sets.select("doc_id", "minhash"), "doc_id"))
    found = connected_components(edges.union(again).select("a", "b").where("a <> b"))
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets of a tile which links connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    order = order[sum(len(s) == 0 for s in sets) :]
    sets, ids = [sets[i] for i in order], ids[order]
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITMAP_BITS // 8), np.uint8)
    for i, found in enumerate(sets):
        bits = np.zeros(BITMAP_BITS, np.uint8)
        bits[(found % np.uint64(BITMAP_BITS)).astype(np.int64)] = 1
        bitmaps[i] = np.packbits(bits)
    bitmaps = bitmaps.view(np.uint64)
    group, edges = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        # 100 * |x and y| >= percent * |x or y| needs |y| <= 100 / percent * |x|.
        last = int(np.searchsorted(sizes * percent, sizes[i] * 100, side="right"))
        near = np.arange(i + 1, last)
        near = near[group[near] != group[i]]
        if not len(near):
            continue
        own, other = bitmaps[i], bitmaps[near]
        most = np.minimum(
            sizes[i] - np.bitwise_count(own & ~other).sum(axis=1, dtype=np.int64),
            sizes[near] - np.bitwise_count(other & ~own).sum(axis=1, dtype=np.int64),
        )
        for j in near[most * (100 + percent) >= percent * (sizes[i] + sizes[near])]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            same = int((sets[j][np.minimum(at, sizes[j] - 1)] == sets[i]).sum())
            if same * (100 + percent) >= percent * (sizes[i] + sizes[j]):
                edges.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return edges


def verified_links(docs: DataFrame, clusters: DataFrame, words: int, similarity: float) -> DataFrame:
    """Exact links (``a``, ``b``) inside the clusters, as many as connect each class.

    A cluster with more shingles than a tile holds is dealt into parts, and each
    pair of parts is one tile, so that memory stays bounded and no pair is lost.
    """
    percent = round(100 * similarity)

    def compare(batches):
        for table in _whole_groups(batches, 2):
            keys = np.stack([table.column(k).to_numpy() for k in range(2)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(keys[0])]
            edges = []
            for low, high in zip(cuts, cuts[1:]):
                part = table.slice(low, high - low)
                found = [s for _, s in _sets(part.column(3).combine_chunks(), words)]
                edges += _links(part.column(2).to_numpy(), found, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[k] for e in edges], pa.int64()) for k in range(2)], ["a", "b"]
            )

    load = clusters.groupBy("cluster").agg(
        F.ceil(2 * F.sum("n_shingles") / TILE_SHINGLES).cast("long").alias("parts")
    )
    members = clusters.join(load, "cluster").select("doc_id", "cluster", "parts")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts")
    low, high = F.least(part, F.col("other")), F.greatest(part, F.col("other"))
    tiles = (
        docs.select("doc_id", "text").join(small_side(members), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("cluster", (low * F.col("parts") + high).alias("tile"), "doc_id", "text")
    )
    placed = tiles.repartition("cluster", "tile").sortWithinPartitions("cluster", "tile")
    return placed.mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Classes of documents that links of shingle similarity connect.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    compared with A-Z in lower case. A document's set holds its distinct runs of
    ``words`` words, or its whole word sequence if it is shorter. Documents
    without words link with nothing. ``similarity`` counts in whole percent.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` of the class. Rows that share a
    ``doc_id`` count as one document; a null ``doc_id`` joins the class of an equal
    set and is null otherwise.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-signatures")
    shingle_signatures(docs, words, similarity).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    prints = ["print_a", "print_b", "n_shingles"]
    rows.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(
        F.min("doc_id").alias("doc_id"), F.first("minhash").alias("minhash")
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    clusters = likely_clusters(sets, similarity).join(sets.select("doc_id", "n_shingles"), "doc_id")
    links = verified_links(docs, clusters, words, similarity)
    same_id = rows.where("n_shingles > 0").join(
        rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"), "doc_id", "left_semi"
    ).select(*prints, F.col("doc_id").alias("a")).join(sets.select(*prints, F.col("doc_id").alias("b")), prints)
    classes = connected_components(links.union(same_id.select("a", "b")))
    named = sets.join(classes, sets.doc_id == classes.node, "left").select(
        *prints, F.coalesce("component", "doc_id").alias("component_id")
    )
    rows.join(named, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).write.parquet(f"{folder}/classes")
    return spark.read.parquet(f"{folder}/classes")


def one_per_class(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without near duplicates: of each class, the smallest ``doc_id`` stays.

    Of rows that share that id, one stays. Documents without words all stay.
    """
    classes = similar_documents(docs, words, similarity).where("n_shingles > 0 and doc_id is not null")
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = small_side(classes.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    left = docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    )


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the documents table by 4-word shingles at a similarity of 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs, words=4, similarity=0.85)
