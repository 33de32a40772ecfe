"""Spelling variants: words one edit apart, each tied to its usual form.

Words are compared through their bigrams. Sorted from rare to frequent, a word's first
three bigrams are its prefix. Two of them that do not overlap are its pivots, chosen by
dynamic programming for the fewest words that have them. One edit leaves at least one of
two pivots intact, so of two words one edit apart, the one whose prefix ends with the
rarer bigram has a pivot in the other's prefix. Position and length must fit as well: a
replaced letter moves nothing, an inserted or deleted one moves what follows by one.
Bigram, position and length together make the join key, and what meets is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanforge.operators.lookup import small_side
from spanforge.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Length of the other word less this one's, and how far a pivot has moved in it.
_MOVES = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]
#: Fewer letters do not always hold two bigrams that do not overlap among the first three.
SHORTEST = 4


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """``word`` and ``n`` (occurrences) of all whole runs of at least ``shortest`` letters.

    Only A-Z are put in lower case.
    """
    runs = F.regexp_extract_all(
        F.translate("text", _UPPER, _UPPER.lower()), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0)
    )
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _pivots(prefix: Column) -> Column:
    """Two bigrams ``(words, gram, at)`` of ``prefix`` that do not overlap, with the smallest sum of ``words``.

    For each possible later pivot, the best earlier one is the cheapest that ends before it.
    """

    def ending_with(later: Column) -> Column:
        earlier = F.array_min(F.filter(prefix, lambda g: g["at"] + 2 <= later["at"]))
        return F.when(
            earlier.isNotNull(),
            F.struct((earlier["words"] + later["words"]).alias("cost"), earlier.alias("earlier"), later.alias("later")),
        )

    best = F.array_min(F.transform(prefix, ending_with))
    return F.array(best["earlier"], best["later"])


def bigram_prefixes(words: DataFrame) -> DataFrame:
    """``word``, its ``prefix`` (rarest bigrams, ties of the last included), ``pivots`` and ``last`` bigram."""
    places = F.sequence(F.lit(0), F.length("word") - 2)
    grams = words.select("word", F.explode(places).alias("at")).select(
        "word", "at", F.expr("substring(word, at + 1, 2)").alias("gram")
    )
    common = cut_lineage(grams.groupBy("gram").agg(F.count("*").alias("words")))
    ranked = grams.join(small_side(common), "gram").groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("words", "gram", "at"))).alias("grams")
    )
    rank = F.struct(F.col("grams")[2]["words"].alias("words"), F.col("grams")[2]["gram"].alias("gram"))
    prefix = F.filter("grams", lambda g: F.struct(g["words"].alias("words"), g["gram"].alias("gram")) <= F.col("last"))
    return ranked.select("word", rank.alias("last"), "grams").select("word", "last", prefix.alias("prefix")).select(
        "word", "last", "prefix", _pivots(F.col("prefix")).alias("pivots")
    )


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct ``words(word)`` that one inserted, deleted or replaced letter parts."""
    known = cut_lineage(bigram_prefixes(words))
    size = F.length("word")
    index = known.select("word", "last", size.alias("size"), F.explode("prefix").alias("g")).select(
        F.col("word").alias("b"), F.col("last").alias("b_last"), "size", "g.gram", "g.at"
    )
    moves = F.array(*(F.struct(F.lit(longer).alias("longer"), F.lit(shift).alias("shift")) for longer, shift in _MOVES))
    probes = known.select("word", "last", F.explode("pivots").alias("g"), size.alias("own")).withColumn(
        "move", F.explode(moves)
    ).select(
        F.col("word").alias("a"), F.col("last").alias("a_last"), (F.col("own") + F.col("move.longer")).alias("size"),
        "g.gram", (F.col("g.at") + F.col("move.shift")).alias("at"),
    )
    met = probes.join(index, ["gram", "at", "size"]).where("a <> b and a_last <= b_last")
    near = met.where(F.levenshtein("a", "b", 1) == 1)
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms(word, form)`` to the end: ``word`` and ``root``.

    Every round doubles the distance covered. ``forms`` must not run in circles.
    """
    state = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not state.join(further, "root", "left_semi").limit(1).count():
            return state
        state = cut_lineage(state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """All words of ``docs(text)`` with their usual spelling.

    Words are runs of letters (see ``LETTERS``) with A-Z in lower case, of at least
    ``shortest`` letters and ``least`` occurrences. A word's form is the most frequent word
    one edit away (ties: the first in code-point order) if it occurs at least ``times`` as
    often. Null and empty texts have no words, texts of any length are read whole, repeated
    rows count again, and other columns are ignored.

    Returns ``word``, ``form`` (or null), ``root`` (the last form that forms lead to, or the
    word itself), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    if shortest < SHORTEST or times < 2:
        raise ValueError(f"words need at least {SHORTEST} letters, and a form must be more frequent")
    words = cut_lineage(count_words(docs, shortest).where(F.col("n") >= least))
    pairs = cut_lineage(one_edit_pairs(words.select("word")))
    both = pairs.toDF("word", "other").union(pairs.toDF("other", "word").select("word", "other"))
    near = both.join(words.toDF("other", "other_n"), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("top")
    )
    usual = -F.col("top.rank") >= times * F.col("n")
    known = cut_lineage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, F.col("top.other")).alias("form"), F.when(usual, -F.col("top.rank")).alias("form_n"),
        )
    )
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
