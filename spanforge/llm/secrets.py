"""Finds secrets in texts: by known forms, and by how random a string looks.

Known forms are assignments to names like ``password``, access key ids and long
hexadecimal strings. Other tokens are judged by two character Markov models, one of
random strings and one of ordinary identifiers: a token is a secret if its
log-likelihood ratio speaks clearly for the random one. Everything is built from
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds with their patterns, in the order in which equal starts are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Tokens that the Markov models judge.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Share of labelled samples of either class that is left aside as untypical when the limit is drawn.
UNTYPICAL = 0.001
#: Documents whose words serve as samples of ordinary identifiers.
TRAINING_DOCUMENTS = 500
#: A random token has at least so many different characters; a ruled line or a repeated pattern has fewer.
MIN_DIFFERENT = 8
#: Ids of this form are random, but no secrets.
UUID = "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
#: Matches whose positions are added up at a time.
_BLOCK = 256

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost matches as structs ``start``, ``kind``, ``end``, ``value``; ends exclusive.

    The text between the matches and the matches themselves, taken in turn, add up to
    the text, so their lengths give the positions.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == 0 else 0))
    step = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit"), value.alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(state: Column, at: Column) -> Column:
        start = state["at"] + F.length(at["gap"])
        end = start + F.length(at["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), at["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # An array is copied whenever it grows, so spans are gathered in short ones that are joined at the end.
    def add_block(state: Column, first: Column) -> Column:
        start = F.struct(state["at"].alias("at"), empty.alias("spans"))
        block = F.aggregate(F.slice(step, first, _BLOCK), start, add)
        return F.transform(F.array(block), lambda b: F.struct(
            b["at"].alias("at"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")
        ))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,kind:int,end:int,value:string>>>").alias("blocks"))
    firsts = F.sequence(F.lit(1), F.size(found), F.lit(_BLOCK))
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(firsts, start, add_block, lambda s: s["blocks"]))).otherwise(empty)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training samples (``value``, ``is_random``) from the words of some documents.

    Ordinary identifiers are words of eight letters or more, and runs of three words
    written as names in code, paths and dated files are. Digests of the words, in base64
    and in hexadecimal, are as random as keys and passwords, and labelled so.
    """
    share = TRAINING_DOCUMENTS / max(docs.count(), 1)
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    words = drawn.select(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0)).alias("words"))
    threes = words.where(F.size("words") > 2).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - 2, F.lit(3)), lambda i: F.slice("words", i, F.lit(3))
    )).alias("words")).distinct()
    number = F.pmod(F.xxhash64("words"), F.lit(10_000)).cast("string")
    first, capitals = F.col("words")[0], F.transform("words", F.initcap)
    names = [
        F.array_join("words", "_"), F.array_join("words", "-"), F.array_join("words", "/"), F.array_join(capitals, ""),
        F.concat_ws("/", first, F.array_join(capitals, "")), F.upper(F.array_join("words", "_")),
        F.concat_ws("-", F.array_join("words", "_"), number), F.concat(F.array_join(capitals, ""), F.lit("V"), number),
    ]
    single = words.select(F.explode(F.filter("words", lambda w: F.length(w) >= 8)).alias("word")).distinct()
    digest = F.sha2("word", 256)
    random = F.explode(F.array(F.base64(F.unhex(digest)), F.substring(digest, 1, 32)))
    return (
        threes.select(F.explode(F.array(*names)).alias("value"), F.lit(False).alias("is_random"))
        .union(single.select("word", F.lit(False)))
        .union(single.select(random, F.lit(True)))
    )


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from ``samples(value, is_random)``.

    Each model gives the chance of a character after the one before it, add-one smoothed.
    Pairs are in the order of ``_ALPHABET``; others are skipped. Only the pair counts, a
    few thousand rows, leave the executors.
    """
    pair = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    pairs = samples.where(F.length("value") > 1).select("is_random", F.explode(pair).alias("pair"))
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$")).groupBy("is_random", "pair").count()
    counts = {(r["is_random"], r["pair"]): r["count"] for r in known.collect()}
    ratios = []
    for a in _ALPHABET:
        random, ordinary = ([counts.get((kind, a + b), 0) + 1 for b in _ALPHABET] for kind in (True, False))
        ratios += [math.log(r / sum(random)) - math.log(o / sum(ordinary)) for r, o in zip(random, ordinary)]
    return ratios


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of ``value``."""
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")

    def place(i: Column) -> Column:
        return F.instr(F.lit(_ALPHABET), F.substring(value, i, F.lit(1))) - 1

    pairs = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(pairs, F.lit(0.0), lambda s, i: s + table[place(i) * len(_ALPHABET) + place(i + 1)])
    return total / (F.length(value) - 1)


def fit_models(samples: DataFrame) -> tuple[list[float], float]:
    """The pair ratios, and the mean ratio from which a token counts as random.

    A quarter of the samples takes no part in the training. The limit lies midway between the
    highest ratio of the ordinary and the lowest of the random ones among them, but for the
    share ``UNTYPICAL`` of each. If the classes overlap, the ordinary ones decide.
    """
    held_back = F.pmod(F.xxhash64("value"), F.lit(4)) == 0
    ratios = train_markov(samples.where(~held_back))
    judged = samples.where(held_back & F.col("value").rlike(f"^{TOKEN}")).withColumn("ratio", mean_ratio(F.col("value"), ratios))
    ordinary, random = judged.agg(
        F.percentile_approx(F.when(~F.col("is_random"), F.col("ratio")), 1 - UNTYPICAL, 10_000),
        F.percentile_approx(F.when(F.col("is_random"), F.col("ratio")), UNTYPICAL, 10_000),
    ).first()
    if ordinary is None or random is None:
        return ratios, 0.0
    return ratios, max(ordinary, (ordinary + random) / 2)


def find_secrets(docs: DataFrame, ratios: list[float], min_ratio: float = 0.0) -> DataFrame:
    """``doc_id`` and ``found`` for every row of ``docs(doc_id, text)``.

    ``found`` lists structs ``start``, ``kind`` (place in ``KINDS``), ``end`` and ``value``
    by start and kind. Positions count characters, ends are exclusive. Random tokens are
    listed only where no known form lies. Null texts count as empty.
    """
    text = F.col("text")
    known = F.concat(
        F.filter(_spans(text, ASSIGN, 0), lambda s: F.length(s["value"]) >= 8),
        _spans(text, ACCESS, 1),
        _spans(text, HEX, 2),
    )
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", known.alias("known"), _spans(text, TOKEN, 3).alias("tokens"))

    def fresh(token: Column) -> Column:
        apart = F.forall("known", lambda k: (k["end"] <= token["start"]) | (k["start"] >= token["end"]))
        value = token["value"]
        varied = F.size(F.array_distinct(F.split(value, ""))) >= MIN_DIFFERENT
        return varied & ~value.rlike(UUID) & (mean_ratio(value, ratios) >= min_ratio) & apart

    return rows.select("doc_id", F.array_sort(F.concat("known", F.filter("tokens", fresh))).alias("found"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by known form, their digest, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, *fit_models(labelled_strings(docs)))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    base = _listed(F.filter("found", lambda s: s["kind"] < 3))
    return found.select(
        "doc_id", *counts[:3], F.sha2(base, 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), counts[3]
    )
