"""Interpolated modified Kneser-Ney word model, counted in Spark and scored from mapped files.

Training counts words and word pairs. Tasks count what they read, pack the counts by
key range, and one task per range merges them into sorted arrays in the shared folder.
Scoring tasks map these arrays into memory, so a machine loads only the pages it
touches and its tasks share them; the model may be larger than memory.

Words are 64-bit hashes with A-Z in lower case. Every text ends in an end token.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import tokens
from spanforge.llm.shared_files import shared_folder
from spanforge.session import work_dir

#: Training text per key range; one range is merged in memory at a time.
RANGE_BYTES = 24 << 20
#: Tokens that a task counts before it passes the counts on.
CHUNK_TOKENS = 2_000_000

_END = np.uint64(0x5851F42D4C957F2D)
_U = np.uint64


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys as steps, and counts, in byte planes that compress well."""
    both = np.concatenate([np.diff(keys, prepend=_U(0)), counts.astype(np.uint64)])
    return both.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(both[: len(both) // 2], dtype=np.uint64), both[len(both) // 2 :]


def _parts(keys: np.ndarray, counts: np.ndarray, ranges: np.ndarray) -> pa.RecordBatch:
    """One packed row per key range; ``ranges`` gives the range of every (sorted) key."""
    numbers, first = np.unique(ranges, return_index=True)
    cuts = [*first.tolist(), len(keys)]
    data = [_pack(keys[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), pa.array(data, pa.binary())], ["range", "data"])


def _merged(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    parts = [_unpack(d) for d in group.column("data").to_pylist()]
    return group.column("range")[0].as_py(), *_summed(*(np.concatenate(p) for p in zip(*parts)))


def _save(path: str, values: np.ndarray) -> None:
    """Write a file whole or not at all; a repeated task writes the same bytes again."""
    own = f"{path}.{os.getpid()}"
    with open(own, "wb") as f:
        np.save(f, values)
    os.replace(own, path)


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from the numbers of keys counted 1 to 4 times."""
    y = n[0] / max(n[0] + 2 * n[1], 1)
    raw = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))])


@dataclass
class WordModel:
    """Where the arrays lie, and the few numbers that belong to all of them."""

    folder: str
    ranges: int
    starts: np.ndarray  # first word id of each key range
    words: int = 0
    total: int = 0
    pairs: int = 0
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    unseen: float = 1.0  # share of the word level that is spread evenly
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def array(self, name: str, part: int) -> np.ndarray:
        if (name, part) not in self._open:
            path = f"{self.folder}/{name}-{part}.npy"
            found = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
            self._open[name, part] = found
        return self._open[name, part]

    def _search(self, name: str, keys: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key in its range (-1 if absent) and its count."""
        place, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        order = np.argsort(keys)
        cuts = np.searchsorted(ranges[order], np.arange(self.ranges + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[part] : cuts[part + 1]]
            known = self.array(name, part)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                hit = known[at] == keys[own]
                place[own[hit]] = at[hit]
                count[own[hit]] = self.array(f"{name}-counts", part)[at[hit]]
        return place, count

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids (-1 if unknown) and training counts."""
        ranges = _hash_range(hashes, self.ranges)
        place, count = self._search("words", hashes, ranges)
        return np.where(place >= 0, place + self.starts[ranges], -1), count

    def pair_range(self, first: np.ndarray) -> np.ndarray:
        return first * self.ranges // (self.words + 1)

    def per_word(self, name: str, ids: np.ndarray) -> np.ndarray:
        """Values of the dense arrays ``name`` at the given word ids."""
        ranges, out = self.pair_range(ids), None
        for part in np.unique(ranges):
            own = ranges == part
            values = self.array(name, part)  # missing if no pair falls into the range
            at = ids[own] - _first_id(part, self.ranges, self.words)
            values = values[at] if len(values) else np.zeros((len(at), 4) if name == "contexts" else len(at), np.uint32)
            out = np.zeros((len(ids), *values.shape[1:]), values.dtype) if out is None else out
            out[own] = values
        return np.zeros(0) if out is None else out

    def log10(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each word (-1: unknown) after the word before it."""
        follows = np.full(len(word), self.unseen / (self.words + 1))
        seen = word >= 0
        kinds = self.per_word("kinds", word[seen]).astype(np.float64)
        kept = kinds - self.word_discounts[np.minimum(kinds, 3).astype(int)]
        follows[seen] += np.maximum(kept, 0) / max(self.pairs, 1)
        chance = follows.copy()
        known = np.flatnonzero(before >= 0)
        context = self.per_word("contexts", before[known]).astype(np.float64).reshape(-1, 4)
        used = context[:, 0] > 0
        known, context = known[used], context[used]
        first, second = before[known], word[known]
        keys = (first.astype(np.uint64) << _U(32)) | np.maximum(second, 0).astype(np.uint64)
        _, count = self._search("pairs", keys, self.pair_range(first))
        count = np.where(second >= 0, count, 0)
        kept = count - self.pair_discounts[np.minimum(count, 3)]
        spread = context[:, 1:] @ self.pair_discounts[1:]
        chance[known] = (np.maximum(kept, 0) + spread * follows[known]) / context[:, 0]
        return np.log10(chance)


def _hash_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (((hashes >> _U(32)) * _U(ranges)) >> _U(32)).astype(np.int64)


def _first_id(part: int, ranges: int, words: int) -> int:
    """The least id of a range, so that ``id * ranges // (words + 1) == part``."""
    return -(-int(part) * (words + 1) // ranges)


def _sequences(column: pa.Array):
    """Per block: its first row, hashes of all tokens with an end per text, and their bounds."""
    for block in tokens.blocks(column):
        found = tokens.words(block)
        hashes = np.insert(block.hasher(lower=True)(found.starts, found.ends), found.bounds[1:], _END)
        yield block.first, hashes, found.bounds + np.arange(len(found.bounds))


def _before(ids: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """The id before each token; ``start`` before the first one of a text."""
    before = np.concatenate([[start], ids[:-1]])[: len(ids)]
    before[bounds[:-1]] = start
    return before


def _counted(texts: DataFrame, keys_of, range_of) -> DataFrame:
    """Packed counts of the keys of all texts, by key range."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for _, hashes, bounds in _sequences(batch.column(0)):
                held.append(keys_of(hashes, bounds))
                size += len(hashes)
                if size >= CHUNK_TOKENS:
                    keys, counts = np.unique(np.concatenate(held), return_counts=True)
                    yield _parts(keys, counts, range_of(keys))
                    held, size = [], 0
        if held:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            yield _parts(keys, counts, range_of(keys))

    return texts.mapInArrow(count, "range long, data binary").groupBy("range")


def train(docs: DataFrame) -> WordModel:
    """Count ``docs(text)`` and write the model to the session's shared folder.

    Nulls count as empty texts. All documents count; the number of key ranges follows
    the size of the texts. Only a row of totals per range comes to the driver.
    """
    spark, texts = docs.sparkSession, docs.select("text")
    folder = shared_folder(spark, "word-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(size // RANGE_BYTES) + 1

    def save_words(group: pa.Table) -> pa.Table:
        part, keys, counts = _merged(group)
        _save(f"{folder}/words-{part}.npy", keys)
        _save(f"{folder}/words-counts-{part}.npy", counts)
        return pa.table({"range": [part], "words": [len(keys)], "total": [int(counts.sum())]})

    found = _counted(texts, lambda hashes, _: hashes, lambda keys: _hash_range(keys, ranges))
    rows = found.applyInArrow(save_words, "range long, words long, total long").collect()
    sizes = np.zeros(ranges, np.int64)
    for r in rows:
        sizes[r["range"]] = r["words"]
    model = WordModel(folder, ranges, np.cumsum(sizes) - sizes, int(sizes.sum()), sum(r["total"] for r in rows))
    shared = spark.sparkContext.broadcast(model)

    def pair_keys(hashes, bounds):
        ids = shared.value.ids(hashes)[0]
        return (_before(ids, bounds, shared.value.words).astype(np.uint64) << _U(32)) | ids.astype(np.uint64)

    def save_pairs(group: pa.Table) -> pa.Table:
        model = shared.value
        part, keys, counts = _merged(group)
        _save(f"{folder}/pairs-{part}.npy", keys)
        _save(f"{folder}/pairs-counts-{part}.npy", counts.astype(np.uint32))
        low, high = (_first_id(p, ranges, model.words) for p in (part, part + 1))
        first = (keys >> _U(32)).astype(np.int64) - low
        contexts = np.zeros((high - low, 4), np.int64)  # tokens, then pairs seen once, twice, more often
        contexts[:, 0] = np.bincount(first, counts, high - low)
        for k in (1, 2, 3):
            contexts[:, k] = np.bincount(first[np.minimum(counts, 3) == k], minlength=high - low)
        _save(f"{folder}/contexts-{part}.npy", contexts.astype(np.uint32))
        second, kinds = np.unique(keys & _U(0xFFFFFFFF), return_counts=True)
        out = _parts(second, kinds, model.pair_range(second.astype(np.int64)))
        seen = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()
        return pa.table({
            "range": out.column(0), "data": out.column(1), "pairs": [len(keys) if i == 0 else 0 for i in range(len(out))],
            "seen": pa.array([seen if i == 0 else [0] * 4 for i in range(len(out))], pa.list_(pa.int64())),
        })

    def save_kinds(group: pa.Table) -> pa.Table:
        part, words, kinds = _merged(group)
        low, high = (_first_id(p, ranges, shared.value.words) for p in (part, part + 1))
        dense = np.zeros(high - low, np.uint32)
        dense[words.astype(np.int64) - low] = kinds
        _save(f"{folder}/kinds-{part}.npy", dense)
        return pa.table({"seen": pa.array([np.bincount(np.minimum(dense, 5), minlength=6)[1:].tolist()], pa.list_(pa.int64()))})

    table = work_dir(spark, "word-kinds")
    found = _counted(texts, pair_keys, lambda keys: shared.value.pair_range((keys >> _U(32)).astype(np.int64)))
    found.applyInArrow(save_pairs, "range long, data binary, pairs long, seen array<long>").write.parquet(table)
    kinds = spark.read.parquet(table)
    sums = kinds.agg(F.sum("pairs"), *(F.sum(F.col("seen")[k]) for k in range(4))).first()
    rows = kinds.select("range", "data").groupBy("range").applyInArrow(save_kinds, "seen array<long>").collect()
    seen = np.sum([r.seen for r in rows], axis=0) if rows else np.zeros(5)
    model.pairs = sums[0] or 0
    model.pair_discounts = _discounts(np.array([s or 0 for s in sums[1:]], float))
    model.word_discounts = _discounts(seen[:4].astype(float))
    often = np.array([seen[0], seen[1], seen[2:].sum()])
    model.unseen = float(often @ model.word_discounts[1:] / model.pairs) if model.pairs else 1.0
    return model


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``; null texts count as empty.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``base_score`` (additively smoothed single words), ``score`` (log10
    probability of the text under the model) and ``perplexity`` per token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches):
        model = shared.value
        for batch in batches:
            out = np.zeros((4, batch.num_rows))
            for first, hashes, bounds in _sequences(batch.column(1)):
                ids, counts = model.ids(hashes)
                base = np.log10((counts + 0.1) / (model.total + 0.1 * (model.words + 1)))
                own = model.log10(_before(ids, bounds, model.words), ids)
                for k, values in enumerate((np.ones(len(ids)), counts > 0, base, own)):
                    out[k, first : first + len(bounds) - 1] = np.add.reduceat(values.astype(float), bounds[:-1])
            n, known, base, own = out
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)),
                 pa.array(base), pa.array(own), pa.array(10 ** np.minimum(-own / np.maximum(n, 1), 300))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, schema)


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    bucket = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    held_out = F.coalesce(bucket == 0, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )
