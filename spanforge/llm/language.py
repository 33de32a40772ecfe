"""Language identification from hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its letter groups (byte trigrams and
five-grams, hashed into a fixed table), followed by a linear softmax. Embeddings and
output layer are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled texts; a temperature fitted on held-back texts calibrates
the probabilities, and a threshold on them rejects texts in no known language. For
prediction the two layers fold into one table, so whole texts cost one lookup per
letter group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import tokens

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Texts per language in the training sample.
SAMPLE_PER_LANGUAGE = 600
#: A calibrated probability below that of all but this share of known texts is rejected.
REJECTED_SHARE = 0.001


def _groups(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all letter groups of a block, for each group size, with each text's first and end.

    Groups that run on from one text into the next lie between these bounds.
    """
    folded = np.where((data >= 65) & (data <= 90), data + 32, data)
    folded = np.where(folded < 65, 32, folded).astype(np.uint32)  # digits and signs tell no language
    out = []
    for size in (3, 5):
        n = max(len(folded) - size + 1, 0)
        total = np.zeros(n, np.uint32)
        for i in range(size):
            total = total * np.uint32(0x01000193) + folded[i : i + n]
        total = (total * np.uint32(0x9E3779B1)) >> np.uint32(17)
        first = np.minimum(offsets[:-1], n)
        out.append((total + np.uint32((size == 5) * BUCKETS // 2), first, np.maximum(offsets[1:] - size + 1, first)))
    return out


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and their shares."""
    data = np.frombuffer(text.encode(), np.uint8)
    parts = [g for g, _, _ in _groups(data, np.array([0, len(data)]))]
    found, counts = np.unique(np.concatenate(parts), return_counts=True)
    return found.astype(np.int64), counts / max(counts.sum(), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` gives each letter group's say for each language, already calibrated."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        out = np.zeros((len(column), len(self.languages)))
        for block in tokens.blocks(column):
            total, count = np.zeros((block.size, len(self.languages))), np.zeros(block.size)
            for groups, first, end in _groups(block.data, block.offsets):
                for k in range(len(self.languages)):
                    sums = np.concatenate([[0.0], np.cumsum(self.table[k][groups], dtype=np.float64)])
                    total[:, k] += sums[end] - sums[first]
                count += end - first
            mean = total / np.maximum(count, 1)[:, None]
            out[block.first : block.first + block.size] = _softmax(mean + self.bias)
        return out


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 9) -> LanguageModel:
    """Fit embeddings, output layer, temperature and rejection threshold."""
    languages = sorted(set(labels))
    rng = np.random.Generator(np.random.PCG64(seed))
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    data = [(*_features(t), languages.index(y)) for t, y in zip(texts, labels) if t]
    order = rng.permutation(len(data))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for i in rng.permutation(used):
            found, share, label = data[i]
            hidden = share @ embed[found]
            error = _softmax(hidden @ layer + bias)
            error[label] -= 1
            back = layer @ error
            layer -= 0.05 * rate * np.outer(hidden, error)
            bias -= 0.001 * rate * error
            embed[found] -= rate * share[:, None] * back
    table = embed @ layer
    scores = np.array([data[i][1] @ table[data[i][0]] + bias for i in held]).reshape(-1, len(languages))
    truth = np.array([data[i][2] for i in held], int)
    heats = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(scores / h)[np.arange(len(truth)), truth] + 1e-12).mean() for h in heats]
    heat = heats[int(np.argmin(losses))] if len(truth) else 1.0
    best = _softmax(scores / heat).max(axis=1) if len(truth) else np.zeros(1)
    floor = float(np.quantile(best, REJECTED_SHARE))
    return LanguageModel(languages, (table / heat).T.astype(np.float32).copy(), bias / heat, floor)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list:
    """About ``per_language`` rows (``text``, ``lang``) of each language, chosen by hash."""
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for lang, count in sorted(counts.items()):
        share = F.when(F.col("lang") == lang, min(1.0, per_language / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return docs.where(draw < share).select("text", "lang").orderBy("doc_id", "text").collect()


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    Uses ``text`` alone. Texts that are null or have no letter are ``und`` with score
    0, as is every text if there is no model. ``rejected`` marks texts whose best
    language is less sure than nearly all texts of known languages are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        for batch in batches:
            lettered = np.array(batch.column(2).to_pylist(), bool) & (model is not None)
            names, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            rejected = np.ones(batch.num_rows, bool)
            if model is not None:
                chances = model.probabilities(batch.column(1))
                names[lettered] = np.array(model.languages, object)[chances.argmax(axis=1)][lettered]
                score[lettered] = chances.max(axis=1)[lettered]
                rejected = ~lettered | (score < model.reject_below)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    rows = labelled_sample(docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    model = train([r.text for r in rows], [r.lang for r in rows]) if rows else None
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
