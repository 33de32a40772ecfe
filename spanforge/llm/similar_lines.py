"""Classes of lines within a small edit distance of one another.

A line that differs from another by at most ``t`` edits must share one of ``t + 1``
segments with it, shifted by no more than ``t`` characters. So every distinct line is
cut into ``t + 1`` segments (short lines have a smaller ``t``), which are indexed together with the line's length, and
every line probes the index with only those of its substrings that can match. Pairs
that meet are verified by a banded bit-parallel edit distance. All steps are DataFrame
expressions.

Where many lines share a segment, as near copies of one text do, they do not all meet.
Each is compared with one model line instead, and only lines that leave the model at the
same place, or do so after an edit that follows the model, are looked at further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforge.llm.components import connected_components
from spanforge.operators.lookup import small_side
from spanforge.session import cut_lineage

#: A pair may differ by one edit for so many characters of its shorter line, up to the
#: limit asked for. Nearly all words of a few letters are within two edits of one another.
CHARACTERS_PER_EDIT = 8
#: Up to so many line ids (8 bytes each) are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000
#: Lines that share a segment with more than so many others are told apart by models.
CROWD = 16
#: A model is chosen by so many beginnings of each line, or up to twice as few.
BEGINNINGS = 16
#: Stands for a character that two lines may have different. Were it in a text, more pairs would be verified.
ANY = "\0"


def _lines(docs: DataFrame) -> DataFrame:
    """All lines with text: ``doc_id``, ``line`` (from 0), ``line_id`` (hash), ``text``, trimmed."""
    # Trimming is part of the split: expressions on lines would run again at every use of them.
    whole = F.btrim("text", F.lit(" \t\r\f\v"))
    parts = F.split(whole, r"[ \t\r\f\x0B]*\n[ \t\r\f\x0B]*")
    rows = docs.select("doc_id", F.posexplode(parts).alias("line", "text")).where("text <> ''")
    return rows.withColumn("line_id", F.xxhash64("text"))


def _keys(places: list[tuple[int, int, int]], edits: int) -> Column:
    """Hashes of substrings of ``text`` (of length ``size``), each with the segment and line length that it may equal.

    ``places`` lists ``(segment, shorter, shift)``: that segment of a line shorter by so
    many characters, looked for so many characters further on. The list is data, not one
    expression per place, which keeps the generated code small enough to be compiled.
    """
    listed = F.from_json(
        F.lit(str([{"i": i, "d": d, "s": s} for i, d, s in places]).replace("'", '"')), "array<struct<i:int,d:int,s:int>>"
    )

    def key(p: Column) -> Column:
        length = F.col("size") - p["d"]
        start = F.floor(length * p["i"] / (edits + 1)).cast("int")
        end = F.floor(length * (p["i"] + 1) / (edits + 1)).cast("int")
        return F.xxhash64(length, p["i"], F.substring("text", start + p["s"] + 1, end - start))

    return F.transform(listed, key)


def _index_keys(edits: int) -> Column:
    """The segments of a line."""
    return _keys([(i, 0, 0) for i in range(edits + 1)], edits)


def _probe_keys(edits: int) -> Column:
    """Substrings that may equal a segment of a line shorter by 0 to ``edits`` characters.

    Up to ``i`` edits lie before segment ``i`` and up to ``edits - i`` behind it, or an
    earlier or later segment matches too; that bounds its shift from both sides.
    """
    places = [
        (i, shorter, shift)
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)
    ]
    return _keys(places, edits)


def _by_limit(keys, edits: int, longer: int) -> Column:
    """``keys(limit)`` for every limit that the length of a line, or of one up to ``longer * limit`` shorter, gives."""
    parts = []
    for limit in range(1, edits + 1):
        fits = F.col("size") >= CHARACTERS_PER_EDIT * limit
        if limit < edits:
            fits &= F.col("size") < CHARACTERS_PER_EDIT * (limit + 1) + longer * limit
        parts.append(F.when(fits, keys(limit)).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*parts)


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _common(limit: Column, same) -> Column:
    """The largest number up to ``limit`` for which ``same`` holds, if it holds for all smaller ones."""
    halves = F.sequence(F.floor(F.log2(limit + 1)).cast("int"), F.lit(0), F.lit(-1))

    def longer(n: Column, k: Column) -> Column:
        more = n + F.pow(F.lit(2), k).cast("int")
        return F.when((more <= limit) & same(more), more).otherwise(n)

    return F.aggregate(halves, F.lit(0), longer)


def _shared_start(x: Column, y: Column) -> Column:
    """How many characters two strings have in common at the start."""
    return _common(F.least(F.length(x), F.length(y)), lambda n: F.left(x, n) == F.left(y, n))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``edits``.

    What both have in common at the start and at the end is skipped. Over the rest runs
    a band of ``2 * edits + 1`` diagonals: for each number of errors, the bits of one
    integer tell which diagonals are reached, and a character advances all of them.
    """

    def without_start(x: Column, y: Column) -> Column:
        return _named(_shared_start(x, y), lambda n: F.struct(F.substr(x, n + 1).alias("x"), F.substr(y, n + 1).alias("y")))

    def without_end(x: Column, y: Column) -> Column:
        shared = _common(F.least(F.length(x), F.length(y)), lambda n: F.right(x, n) == F.right(y, n))
        return _named(
            shared, lambda n: F.struct(F.left(x, F.length(x) - n).alias("x"), F.left(y, F.length(y) - n).alias("y"))
        )

    width, middle = 2 * edits + 1, edits

    def run(x: Column, y: Column) -> Column:
        def step(reached: Column, i: Column) -> Column:
            letter = F.substring(x, i, F.lit(1))
            match = F.lit(0)
            for k in range(width):
                at = i + (k - middle)
                match = match + F.when((at > 0) & (F.substring(y, F.greatest(at, F.lit(1)), F.lit(1)) == letter), 1 << k).otherwise(0)
            now = [reached[0].bitwiseAND(match)]
            for d in range(1, edits + 1):
                skipped = reached[d - 1].bitwiseOR(F.shiftright(reached[d - 1], 1)).bitwiseOR(F.shiftleft(now[-1], 1))
                now.append(reached[d].bitwiseAND(match).bitwiseOR(skipped).bitwiseAND(F.lit((1 << width) - 1)))
            # Once no diagonal is reached, none ever will be: the remaining characters cost nothing.
            return F.when(reached[edits] == 0, reached).otherwise(F.array(*now))

        first = F.array(*(F.lit(((2 << d) - 1) << middle & ((1 << width) - 1)) for d in range(edits + 1)))
        steps = F.when(F.length(x) > 0, F.sequence(F.lit(1), F.length(x))).otherwise(F.array().cast("array<int>"))
        end = F.pow(F.lit(2), F.length(y) - F.length(x) + middle).cast("int")
        return F.aggregate(steps, first, step, lambda r: r[edits].bitwiseAND(end) > 0)

    rest = _named(without_start(a, b), lambda p: without_end(p["x"], p["y"]))
    near = _named(rest, lambda p: run(p["x"], p["y"]))
    return F.when(F.abs(F.length(a) - F.length(b)) <= edits, near).otherwise(F.lit(False))


def _models(lines: DataFrame) -> DataFrame:
    """For each ``crowd`` of more than ``CROWD`` lines the text whose beginnings most of the others share."""
    large = lines.groupBy("crowd").agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
    lines = lines.join(large.select("crowd"), "crowd")
    step = F.pow(F.lit(2), F.greatest(F.ceil(F.log2(F.length("text") / BEGINNINGS)), F.lit(0))).cast("int")
    ends = F.sequence(step, F.greatest(F.length("text"), step), step)
    starts = lines.select(
        "crowd", "line_id", F.explode(F.transform(ends, lambda end: F.xxhash64("crowd", F.left("text", end)))).alias("start")
    )
    shared = starts.join(starts.groupBy("start").agg(F.count("*").alias("n")), "start")
    typical = shared.groupBy("crowd", "line_id").agg(F.sum("n").alias("n"))
    chosen = typical.groupBy("crowd").agg(F.max_by("line_id", F.struct("n", "line_id")).alias("line_id"))
    return lines.join(chosen, ["crowd", "line_id"]).select("crowd", F.col("text").alias("model"))


def _edited(rows: DataFrame) -> DataFrame:
    """Each text after one edit where it leaves its ``model``: following the model, or with any character there."""
    head, letter = F.left("text", F.col("left_at")), F.substr("model", F.col("left_at") + 1, F.lit(1))
    rest, after = F.substr("text", F.col("left_at") + 1), F.substr("text", F.col("left_at") + 2)
    following = F.array_distinct(F.array(F.concat(head, letter, after), F.concat(head, after), F.concat(head, letter, rest)))
    ways = F.concat(
        F.transform(following, lambda text: F.struct(text.alias("text"), F.lit(1).alias("own"), F.lit(0).alias("shared"))),
        F.array(F.struct(F.concat(head, F.lit(ANY), after).alias("text"), F.lit(0).alias("own"), F.lit(1).alias("shared"))),
    )
    nearer = rows.where("text <> model").select("crowd", "line_id", "model", "own", "shared", F.explode(ways).alias("way"))
    return nearer.select(
        "crowd", "line_id", "model", (F.col("own") + F.col("way.own")).alias("own"),
        (F.col("shared") + F.col("way.shared")).alias("shared"), "way.text",
        _shared_start(F.col("way.text"), F.col("model")).alias("left_at"),
    )


def _pairs_in_crowds(members: DataFrame, edits: int) -> DataFrame:
    """Candidates ``a``, ``b`` among ``members(crowd, line_id, text)``: all pairs of a crowd within ``edits``, and few others.

    Take two lines of a crowd and its model. If one leaves the model earlier, that is where
    the two differ first, and one edit that follows the model brings it nearer to the other.
    If both leave it at the same place, they go on with the same character, or one of them
    has a character more there, or both have any character there. So every line is taken
    along with all texts that up to ``edits`` such edits make of it. Then both lines of a
    pair either become equal, which a join on hashes finds, or go on in the same smaller
    crowd, which has a model of its own. ``own`` counts edits of one line, ``shared`` those
    that both lines of a pair have made.
    """
    spare = F.lit(edits) - F.col("own") - F.col("shared")
    rows = members.withColumns({"own": F.lit(0), "shared": F.lit(0)})
    made = [members.select("line_id", F.xxhash64("text").alias("made"), F.lit(0).alias("own"), F.lit(0).alias("shared")).distinct()]
    found = []
    rows = cut_lineage(rows)
    while True:
        models = cut_lineage(_models(rows.where("own = 0")))
        rows = rows.join(small_side(models), "crowd", "left")
        few = rows.where("model is null").select("crowd", "line_id", "own", F.length("text").alias("size"), spare.alias("spare"))
        a = few.where("own = 0").select("crowd", F.col("line_id").alias("a"), F.col("size").alias("a_size"))
        once = F.when(F.col("own") == 0, F.col("a") < F.col("line_id")).otherwise(F.col("a") != F.col("line_id"))
        near = F.abs(F.col("a_size") - F.col("size")) <= F.col("spare")
        found.append(a.join(few, "crowd").where(once & near).select("a", F.col("line_id").alias("b")))
        if models.isEmpty():
            break
        left_at = _shared_start(F.col("text"), F.col("model")).alias("left_at")
        steps = [rows.where("model is not null").select("crowd", "line_id", "model", "own", "shared", "text", left_at)]
        for _ in range(edits):
            steps.append(_edited(steps[-1].where(spare > 0)))
        smaller = F.xxhash64("crowd", "left_at", F.substr("text", F.col("left_at") + 1, F.lit(1))).alias("crowd")
        text = F.when(spare > 0, F.col("text")).alias("text")
        moved = cut_lineage(
            reduce(DataFrame.union, steps).select(smaller, "line_id", "own", "shared", text, F.xxhash64("text").alias("made"))
        )
        made.append(moved.where(F.col("own") + F.col("shared") > 0).select("line_id", "made", "own", "shared"))
        rows = moved.where("text is not null").drop("made")
    made = reduce(DataFrame.union, made).distinct()
    partner = F.explode(F.sequence(F.lit(0), F.least("own", spare))).alias("own")
    a = made.where((F.col("own") + F.col("shared") > 0) & (spare >= 0)).select(F.col("line_id").alias("a"), "made", "shared", partner)
    found.append(a.join(made, ["made", "shared", "own"]).where("a <> line_id").select("a", F.col("line_id").alias("b")))
    return reduce(DataFrame.union, found)


def similar_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``lines(line_id, text)`` within ``edits`` edits.

    Short lines have a lower limit, see ``CHARACTERS_PER_EDIT``.

    Only hashes go through the join that finds candidates; texts are fetched for the
    lines that have one. Equal lines are in the index once.
    """
    long = lines.where(F.length("text") >= CHARACTERS_PER_EDIT).select("line_id", "text")
    sized = long.withColumn("size", F.length("text"))
    index = sized.select(F.col("line_id").alias("a"), F.explode(_by_limit(_index_keys, edits, 0)).alias("key"))
    probes = sized.select(F.col("line_id").alias("b"), F.explode(_by_limit(_probe_keys, edits, 1)).alias("key"))
    index = index.repartition("key").distinct()  # so that one shuffle serves this, the count and the join
    # A crowded segment stays in the index once, without a line. All its lines probe it too.
    sharing = Window.partitionBy("key")
    index = index.select("key", "a", F.count("*").over(sharing).alias("n"), F.min("a").over(sharing).alias("first"))
    index = index.where((F.col("n") <= CROWD) | (F.col("a") == F.col("first"))).select(
        "key", F.when(F.col("n") <= CROWD, F.col("a")).alias("a")
    )
    met = index.join(probes, "key").where("a is null or a <> b")
    met = cut_lineage(met.select(F.when(F.col("a").isNull(), F.col("key")).alias("key"), "a", "b").distinct())
    apart = met.where("a is not null").select("a", "b")
    crowded = met.where("a is null").select("key", F.col("b").alias("line_id"))
    wanted = small_side(apart.select("a").union(met.select("b")).distinct().toDF("line_id"), MAX_BROADCAST_IDS)
    texts = cut_lineage(long.join(wanted, "line_id", "left_semi").distinct())
    if not crowded.isEmpty():
        # Segments of the same lines make one crowd, named after the line that has most of them.
        weighed = crowded.join(crowded.groupBy("line_id").agg(F.count("*").alias("n")), "line_id")
        names = weighed.groupBy("key").agg(F.max_by("line_id", F.struct("n", "line_id")).alias("crowd"))
        members = crowded.join(names, "key").select("crowd", "line_id").distinct()
        apart = apart.union(_pairs_in_crowds(members.join(texts, "line_id"), edits))
    apart = cut_lineage(apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs = apart.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    near = within_edits(F.col("a_text"), F.col("b_text"), edits)
    for limit in range(edits - 1, 0, -1):
        short = F.least(F.length("a_text"), F.length("b_text")) < CHARACTERS_PER_EDIT * (limit + 1)
        near = F.when(short, within_edits(F.col("a_text"), F.col("b_text"), limit)).otherwise(near)
    return pairs.where(near).select("a", "b")


def similar_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """Every line of ``docs(doc_id, text)`` with the class of lines that it belongs to.

    Lines are trimmed; blank ones are left out, so null and empty texts have none. Lines
    link when at most ``edits`` insertions, deletions or substitutions part them, and no
    more than one for each ``CHARACTERS_PER_EDIT`` characters of the shorter line.

    Returns ``doc_id``, ``line`` (from 0), ``line_id`` (equal for equal lines), ``class_id``
    (least ``line_id`` that links reach) and ``n_links`` (different lines linked directly).
    """
    lines = _lines(docs)
    pairs = cut_lineage(similar_pairs(lines.select("line_id", "text"), edits))
    links = pairs.select("a").union(pairs.select("b")).groupBy("a").agg(F.count("*").alias("links"))
    classes = connected_components(pairs).join(links.withColumnRenamed("a", "node"), "node")
    found = lines.select("doc_id", "line", "line_id").join(
        small_side(cut_lineage(classes.withColumnRenamed("node", "line_id"))), "line_id", "left"
    )
    return found.select(
        "doc_id", "line", "line_id", F.coalesce("component", "line_id").alias("class_id"),
        F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
    )


def run_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of all lines of the documents table within two edits."""
    return similar_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
