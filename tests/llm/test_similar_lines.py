"""The edit join of lines against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from spanforge.llm import similar_lines


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text) or 1)
        text = text[:at] + rng.choice(["", "é", text[at : at + 1] + "b"]) + text[at + 1 :]
    return text


def test_distance_equals_builtin(spark):
    rng = random.Random(2)
    rows = [("", ""), ("a", ""), ("", "abc"), ("abc", "abc"), ("aaaa", "aa"), ("abab", "baba")]
    for _ in range(400):
        a = "".join(rng.choices("abc", k=rng.choice([1, 2, 5, 30])))
        rows.append((a, edited(rng, a, rng.randrange(4)) if rng.random() < 0.8 else "".join(rng.choices("abc", k=5))) if a else (a, a))
    pairs = spark.createDataFrame(rows, "a string, b string")
    for edits in (1, 2, 3):
        own = similar_lines.within_edits(F.col("a"), F.col("b"), edits)
        assert pairs.where(own != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    lines = ["", "  ", "short line", "short lime"]
    for _ in range(50):
        base = "".join(rng.choices("abcde ", k=rng.choice([7, 8, 15, 16, 24, 30, 33, 60, 150]))).strip() or "x"
        lines += [base] + [edited(rng, base, rng.choice([0, 1, 2, 3, 4])) for _ in range(5)]
    docs = [(i, "\n".join(lines[i * 7 : i * 7 + 7]), 0) for i in range(len(lines) // 7 + 1)] + [(99, None, 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, line int")
    distinct = similar_lines._lines(docs).select("line_id", "text").distinct().persist()
    a, b = distinct.toDF("a", "x"), distinct.toDF("b", "y")
    for edits in (1, 2):
        limit = F.least(F.lit(edits), F.floor(F.least(F.length("x"), F.length("y")) / 8))
        near = (F.levenshtein("x", "y") <= limit) & (F.col("a") < F.col("b"))
        expected = {frozenset(r) for r in a.crossJoin(b).where(near).select("a", "b").collect()}
        assert {frozenset(r) for r in similar_lines.similar_pairs(distinct, edits).collect()} == expected and expected
    got = similar_lines.similar_lines(docs).collect()
    assert len(got) == sum(bool(x.strip()) for x in lines)
    linked = {x for p in expected for x in p}
    assert {r.line_id for r in got if r.n_links} == linked
    classes = {r.line_id: r.class_id for r in got}
    assert all(len({classes[x] for x in p}) == 1 for p in expected)
    assert similar_lines.similar_lines(docs.limit(0)).count() == 0


def near_copies(rng, n):
    """Made-up text: copies of one line, each with up to three words or characters changed."""
    base = "".join(rng.choices("abcde ", k=150)).strip()
    lines = {base}
    while len(lines) < n:
        line = edited(rng, base, rng.choice([0, 0, 1, 2]))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            at = rng.choice([0, 40, 41, 149, rng.randrange(150)])
            line = line[:at] + "".join(rng.choices("abcde", k=4)) + line[at + rng.choice([3, 4, 4, 5]) :]
        lines.add(line.strip())
    return sorted(lines)


def test_near_copies_do_not_all_meet(spark):
    lines = spark.createDataFrame([(x,) for x in near_copies(random.Random(5), 300)], "text string")
    lines = lines.select(F.xxhash64("text").alias("line_id"), "text").persist()
    a, b = lines.toDF("a", "x"), lines.toDF("b", "y")
    for edits in (1, 2):
        near = (F.col("a") < F.col("b")) & F.levenshtein("x", "y", edits).between(0, edits)
        expected = {frozenset(r) for r in a.crossJoin(b).where(near).select("a", "b").collect()}
        assert {frozenset(r) for r in similar_lines.similar_pairs(lines, edits).collect()} == expected and expected
        met = similar_lines._pairs_in_crowds(lines.withColumn("crowd", F.lit(1).cast("long")), edits)
        met = {frozenset(r) for r in met.collect()}
        assert met >= expected and len(met - expected) < similar_lines.CROWD * 300
