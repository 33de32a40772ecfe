"""Document quality rules and the removal of lines that a host repeats everywhere.

Menus, footers and notices appear in many documents of one host. Lines are hashed
after normalisation (A-Z in lower case, white space collapsed), and the distinct
documents that hold a line are counted per host. Lines above the limits are removed;
a document that loses nearly all its words is rejected.

Long passages also repeat from host to host, as quotations or syndicated texts. Those
stay in one document and are removed from all others.

Copies of one document are not evidence of boilerplate: they share all their lines.
So documents with the same words count once, and so do near copies of a text that has
exact copies: they share a line with it and most of their other words too. Pages that
share a menu differ in the rest and count one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm import tokens
from spanforge.operators.lookup import small_side
from spanforge.session import cut_lineage, work_dir

#: A line is boilerplate in at least so many distinct documents of a host.
MIN_DOCUMENTS = 10
#: Texts are near copies if so many of their min-hash values over words agree.
MIN_HASHES, NEAR_COPY = 16, 10
#: A line of so many words is a passage, which is counted over all hosts
PASSAGE_WORDS = 50
#: and repeats if it is in at least so many distinct documents.
PASSAGE_DOCUMENTS = 3
#: A document with a smaller share of its words left is depleted.
MIN_WORDS_LEFT = 0.2

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Rows without an id count as one document.
_DOC = "coalesce(doc_id, -1 - 9223372036854775807)"
_FAILED = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"

_FACTORS = np.random.Generator(np.random.PCG64(2)).integers(1, 1 << 63, MIN_HASHES, dtype=np.uint64) * 2 + 1
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "print")


def _marked(bounds: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Per text, the number of marked words."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _min_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the least of its mixed word hashes for each of several mixes; 0 without words."""
    out = np.zeros((len(bounds) - 1, MIN_HASHES), np.int32)
    worded = np.flatnonzero(np.diff(bounds))
    if len(worded):
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat((hashes ^ factor) * factor >> np.uint64(32), bounds[worded])
            out[worded, k] = least.astype(np.uint32).view(np.int32)
    return out


def _repeated(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """In an order that groups equal hashes of a text: (rows, equals the one before)."""
    keys = tokens.mix(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _measure(block: tokens.Block) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each text; then of each line with a word: its text, hash and words; then min-hashes of the texts."""
    found = tokens.words(block)
    exact = block.hasher(lower=False)
    hashes, text = exact(found.starts, found.ends), found.text
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[found.starts] += 1
    inside[found.ends] -= 1
    letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((block.data & 0xC0) != 0x80)

    triples, cuts = tokens.windows(hashes, found.bounds, 3)
    owner = np.repeat(np.arange(block.size), np.diff(cuts))
    order, same = _repeated(owner, triples)
    twice = np.zeros(len(triples), bool)
    twice[order[same]] = True
    twice[order[np.flatnonzero(same) - 1]] = True
    begin = found.bounds[owner] + np.arange(len(triples)) - cuts[owner]
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[begin[twice] + i] = True

    breaks = np.union1d(np.flatnonzero(block.data == 10) + 1, block.offsets)
    line = np.searchsorted(breaks, found.starts, side="right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    last = np.append(first[1:], len(line))
    starts = breaks[line[first]]
    ends = np.append(breaks, len(block.data))[line[first] + 1]
    ends = ends - (block.data[ends - 1] == 10)
    order, same = _repeated(text[first], exact(starts, ends))
    again = np.zeros(len(first), bool)
    again[order[same]] = True
    ranges = tokens.RangeHash(block.hasher(lower=True)(found.starts, found.ends))
    normal, whole = ranges(first, last), ranges(found.bounds[:-1], found.bounds[1:])

    measures = [
        found.counts, block.count(letters), block.count(_SYMBOLS[block.data]),
        np.bincount(text[first][again], minlength=block.size), _marked(found.bounds, covered),
        whole.view(np.int64),
    ]
    return measures, text[first], normal.view(np.int64), last - first, _min_hashes(hashes, found.bounds)


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, host, text)`` measured: counts, a hash of all words, hash and words of each line, and min-hashes."""

    def measure(batches):
        for batch in batches:
            for block in tokens.blocks(batch.column(2)):
                measures, text, hashes, sizes, least = _measure(block)
                cuts = np.searchsorted(text, np.arange(block.size + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(block.first, block.size) for k in range(2)]
                    + [pa.array(m.astype(np.int64)) for m in measures]
                    + [pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int64))) for v in (hashes, sizes)]
                    + [pa.ListArray.from_arrays(np.arange(block.size + 1, dtype=np.int32) * MIN_HASHES, pa.array(least.ravel()))],
                    ["doc_id", "host", *_MEASURES, "lines", "line_words", "least"],
                )

    schema = f"doc_id long, host string, {', '.join(f'{m} long' for m in _MEASURES)}, lines array<long>, line_words array<long>, least array<int>"
    return docs.select(F.col("doc_id").cast("long"), F.col("host").cast("string"), "text").mapInArrow(measure, schema)


def gather_near_copies(measured: DataFrame) -> DataFrame:
    """``measured`` with the ``print`` of near copies replaced by that of the text they copy."""
    copied = cut_lineage(
        measured.groupBy("print").agg(F.count("*").alias("copies"), F.first("lines").alias("lines"), F.first("least").alias("of_least"))
        .where("copies > 1")
    )
    lines = (
        copied.select("print", "copies", F.explode("lines").alias("line"))
        .groupBy("line").agg(F.max(F.struct("copies", "print")).alias("most"))
        .select("line", F.col("most.print").alias("of"))
    )
    shared = (
        measured.select("print", F.explode(F.array_distinct("lines")).alias("line"))
        .join(small_side(cut_lineage(lines)), "line").where("print <> of").select("print", "of").distinct()
    )
    agree = F.size(F.filter(F.zip_with("least", "of_least", lambda a, b: a == b), lambda same: same))
    near = (
        shared.join(small_side(copied.select(F.col("print").alias("of"), "of_least")), "of")
        .join(measured.select("print", "least"), "print").where(agree >= NEAR_COPY)
        .groupBy("print").agg(F.min("of").alias("of"))
    )
    return measured.join(small_side(cut_lineage(near)), "print", "left").withColumn("print", F.coalesce("of", "print")).drop("of")


def _repeated_by(held: DataFrame, keys: list[str], documents: int) -> DataFrame:
    """``keys`` of the lines in ``held`` that enough distinct documents share, and the least ``doc`` with each."""
    return (
        held.groupBy(*keys, "print").agg(F.min("doc").alias("doc"))
        .groupBy(*keys).agg(F.count("*").alias("distinct_docs"), F.min("doc").alias("keeper"))
        .where(F.col("distinct_docs") >= documents)
        .select(*keys, "keeper")
    )


def repeated_lines(measured: DataFrame) -> DataFrame:
    """Lines above the limits: ``host`` and ``line`` (hash of the normalised line)."""
    held = measured.select("host", "print", F.expr(_DOC).alias("doc"), F.explode(F.array_distinct("lines")).alias("line"))
    return _repeated_by(held, ["host", "line"], MIN_DOCUMENTS).select("host", "line")


def repeated_passages(measured: DataFrame, repeated: DataFrame) -> DataFrame:
    """Passages that documents of any host share: ``line`` and ``keeper``, the document in which it stays.

    Documents that fail the quality rules keep none, nor do hosts that repeat the line (``repeated``).
    """
    long = F.filter(F.arrays_zip("lines", "line_words"), lambda x: x["line_words"] >= PASSAGE_WORDS)
    held = measured.where(f"NOT {_FAILED}").select(
        "host", "print", F.expr(_DOC).alias("doc"), F.explode(F.array_distinct(long["lines"])).alias("line")
    )
    return _repeated_by(held.join(repeated, ["host", "line"], "left_anti"), ["line"], PASSAGE_DOCUMENTS)


def document_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs(doc_id, host, text)``.

    Returns ``doc_id``; ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in three-word windows that occur again); ``base_failed`` (under 50 words, or
    over half of them repeated); ``n_removed_words`` and ``removed_lines`` (hashes) of
    lines that the host repeats, or of passages that stay in another document; and
    ``kept``. Null and empty texts have no words and fail. A null host counts as one
    host. Rows with equal ids are judged one by one.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "line-quality")
    docs = docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"), "text")
    text_measures(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    measured = spark.read.parquet(folder)
    lines = measured.select("row", "host", F.expr(_DOC).alias("doc"), F.explode(F.arrays_zip("lines", "line_words")).alias("at"))
    lines = lines.select("row", "host", "doc", F.col("at.lines").alias("line"), F.col("at.line_words").alias("words"))
    gathered = gather_near_copies(measured)
    repeated = small_side(cut_lineage(repeated_lines(gathered)))
    shared = small_side(cut_lineage(repeated_passages(gathered, repeated)))
    passages = (
        lines.where(F.col("words") >= PASSAGE_WORDS).join(shared, "line")
        .join(repeated, ["host", "line"], "left_anti")
        .select("row", "line", "words", (F.col("doc") == F.col("keeper")).alias("stays"))
    )
    removed = (
        lines.join(repeated, ["host", "line"]).select("row", "line", "words", F.lit(False).alias("stays")).union(passages)
        .groupBy("row").agg(
            F.sum(F.when(~F.col("stays"), F.col("words"))).alias("gone"),
            F.collect_set(F.when(~F.col("stays"), F.col("line"))).alias("removed_lines"),
            F.bool_or("stays").alias("keeps_passage"),
        )
    )
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        measured.join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("gone", F.lit(0).cast("long")))
        .withColumn("base_failed", F.expr(_FAILED))
        .withColumn("kept", ~F.col("base_failed") & ((left >= MIN_WORDS_LEFT * F.col("n_words")) | F.coalesce("keeps_passage", F.lit(False))))
        .select("doc_id", *_MEASURES[:-1], "base_failed", "kept", "n_removed_words", "removed_lines")
    )


def clean_documents(docs: DataFrame, host: str) -> DataFrame:
    """The documents that :func:`document_quality` keeps, without the lines that it removes.

    ``host`` names the column that holds the host. All columns come back unchanged but
    for ``text``, which only changes where lines are removed. Rows that share a
    ``doc_id`` stay together: they go only if all of them are rejected.
    """
    names = docs.columns
    verdict = document_quality(docs.select("doc_id", F.col(host).alias("host"), "text"))
    verdict = verdict.groupBy(F.col("doc_id").alias("_id")).agg(
        F.bool_or("kept").alias("_kept"), F.flatten(F.collect_set("removed_lines")).alias("_lines")
    ).where("_kept")

    def cut(batches):
        for batch in batches:
            texts = batch.column("text")
            gone = batch.column("_lines")
            changed = np.flatnonzero(np.diff(np.append(gone.offsets.to_numpy(), 0)[: len(gone) + 1]))
            if len(changed):
                texts = texts.to_pylist()
                for i in changed.tolist():
                    texts[i] = _without(texts[i], set(gone[i].as_py() or ()))
                texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == "text" else batch.column(n) for n in names], names)

    return (
        docs.join(verdict, docs.doc_id.eqNullSafe(verdict["_id"])).select(*names, "_lines").mapInArrow(cut, docs.schema)
    )


def _without(text: str | None, lines: set[int]) -> str | None:
    """``text`` without the lines whose normalised hash is in ``lines``."""
    if not text or not lines:
        return text
    parts = text.split("\n")
    hashes = iter(_measure(next(tokens.blocks(pa.array([text]))))[2].tolist())
    return "\n".join(p for p in parts if not p.strip(" \t\v\f\r") or next(hashes) not in lines)


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a document's source is its host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return document_quality(docs.select("doc_id", F.col("source").alias("host"), "text")).drop("removed_lines")
