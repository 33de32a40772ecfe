"""Archives give back every page, and the index finds every capture of a URL."""

import hashlib
from base64 import b32encode

from spanforge.llm import warc


def test_url_key():
    assert warc.url_key("https://User@WWW.Example.com:80/a?b#c") == "com,example)/a?b"
    assert warc.url_key(None) == ")/"


def test_round_trip_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 7)
    html = {0: None, 1: "", 2: "<p>é\r\n\r\n</p>", 3: "same", 4: "same", 5: "x" * 500_000}
    rows = [(i, f"http://h{i % 3}.org/{i % 20}", html.get(i, f"page {i % 60}"), 1) for i in range(200)]
    rows += [(None, None, "no id", 1), (7, "http://h1.org/7", "page 7", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, length int").repartition(4)
    captures = warc.write_archives(pages)
    directory = warc.build_index(captures)
    got = warc.read_captures(warc.lookup(directory, captures)).collect()
    assert len(got) == len(rows)
    least = {}
    for i, _, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        least.setdefault(text or "", i)
    texts = {r[0]: r[2] or "" for r in rows}
    for r in got:
        payload = texts[r.page_id].encode()
        first = least[texts[r.page_id]]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
    one = spark.createDataFrame([("org,h1)/1",), ("org,none)/",), (None,)], "key string")
    assert {r.page_id for r in warc.lookup(directory, one).collect()} == {i for i in range(200) if i % 3 == 1 and i % 20 == 1}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    captures = warc.write_archives(pages)
    assert warc.read_captures(warc.lookup(warc.build_index(captures), captures)).count() == 0
