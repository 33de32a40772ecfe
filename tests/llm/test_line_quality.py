"""Quality measures against plain Python, and the removal of lines that a host repeats."""

import random
import re
from collections import Counter

import pytest

from spanforge.llm import line_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    found = WORD.findall(text or "")
    triples = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    count, covered = Counter(triples), set()
    for i, t in enumerate(triples):
        if count[t] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", "\n", "a", "a\n a\na\r\na\na ", "é#é é#é é#é é#é", "x\n\nx\n"]
    texts += ["".join(rng.choice("ab é\n\t#") for _ in range(rng.choice([5, 40, 300]))) for _ in range(200)]
    rows = [(i, f"h{i % 3}", t, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string, lines string")
    for r in line_quality.document_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)


def test_menus_go_and_copies_stay(spark):
    rng = random.Random(5)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu, copied = prose(60), [prose(12) for _ in range(8)]
    rows = [(i, "host", f"{menu}\n{prose(80)}") for i in range(40)]  # mostly text of their own
    rows += [(100 + i, "host", f"{menu.upper()}\n{prose(5)}") for i in range(40)]  # hardly any
    rows += [(200 + i, "host", "\n".join(copied)) for i in range(60)]  # copies of one document
    rows += [(300 + i, "host", "\n".join(copied[:i % 8] + [prose(12)] + copied[i % 8 + 1:])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    got = {r.doc_id: r for r in line_quality.document_quality(docs).collect()}
    assert {d for d, r in got.items() if not r.kept} == set(range(100, 140))
    assert all(got[i].n_removed_words == 60 for i in range(40))
    texts = {r.doc_id: r.text for r in line_quality.clean_documents(docs, "host").collect()}
    assert texts == {d: t.split("\n")[1] if d < 200 else t for d, _, t in rows if not 100 <= d < 140}


@pytest.mark.parametrize("copies", [0, 30, 900])
def test_copies_of_a_page_do_not_protect_its_menu(spark, copies):
    rng = random.Random(6)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu, page = prose(15), prose(90)
    rows = [(i, "host", f"{menu}\n{prose(90)}") for i in range(500)]
    rows += [(1000 + i, "host", f"{menu}\n{page}") for i in range(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    got = line_quality.document_quality(docs).collect()
    assert len(got) == 500 + copies and all(r.kept and r.n_removed_words == 15 for r in got)


def test_stub_pages_are_distinct_by_their_few_own_words(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = [prose(25) for _ in range(8)]
    rows = [(i, "host", "\n".join([*menu, prose(10)])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    got = line_quality.document_quality(docs).collect()
    assert all(r.n_removed_words == 200 and not r.kept for r in got)


def test_large_hosts_and_passages_of_many_hosts(spark):
    rng = random.Random(9)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    notice, passage = prose(12), prose(70)
    rows = [(i, "large", f"{notice}\n{prose(60)}" if i < 12 else prose(60)) for i in range(3000)]
    rows += [(5000 + i, f"h{i}", f"{passage}\n{prose(60 if i else 5)}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    got = {r.doc_id: r for r in line_quality.document_quality(docs).collect()}
    assert {d: r.n_removed_words for d, r in got.items() if r.n_removed_words} == (
        dict.fromkeys(range(12), 12) | dict.fromkeys(range(5001, 5005), 70)
    )
    assert all(r.kept for r in got.values())
    texts = [r.text for r in line_quality.clean_documents(docs, "host").collect()]
    assert sum(passage in t for t in texts) == 1 and not any(notice in t for t in texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, host string, text string")
    assert line_quality.document_quality(docs).count() == 0
