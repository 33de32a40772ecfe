"""Spelling variants against all pairs of words compared in plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanforge.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, shortest, least, times):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            counts[word] += len(word) >= shortest
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= times * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def misspelt_texts(seed):
    """Made-up words of few letters, so that bigrams repeat inside words, with misspelt copies."""
    rng = random.Random(seed)
    letters = "abÉé" if seed % 2 else "abcdefgxyzßØ"
    words = []
    for _ in range(30):
        word = "".join(rng.choices(letters, k=rng.choice([4, 5, 6, 7, 12])))
        words += [word] * rng.choice([5, 60, 400])
        for _ in range(rng.choice([0, 1, 5])):
            i = rng.randrange(len(word))
            other = word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1 :]
            words += [other] * rng.choice([1, 5, 30])
            word = rng.choice([word, other])
    rng.shuffle(words)
    texts = [None, "", "12 34", "banana " * 20000, "Banane;" * 30]
    return texts + [rng.choice([" ", "\n", "1", "-"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]


@pytest.mark.parametrize("seed, shortest, times", [(1, 6, 5), (2, 6, 5), (3, 4, 2), (4, 4, 2)])
def test_matches_all_pairs(spark, seed, shortest, times):
    texts = misspelt_texts(seed)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("word", F.lit("own")).repartition(3)
    found = spelling.spelling_variants(docs, shortest, 5, times).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(texts, shortest, 5, times)


def test_empty_table_and_bad_limits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, shortest=3)
