"""WARC archives of captured pages, with a two-level index for reading single captures.

Captures are written as gzip members, so each can be read alone. Their index has two
levels: entries sorted by reversed-host URL key, in compressed blocks, and a sparse
directory with the first key of every block. A lookup searches the directory, reads
the one or two blocks that can hold the key, and then reads only the ranges of the
archives that the entries name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforge.llm.shared_files import new_file, shared_folder
from spanforge.session import work_dir

#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 256 << 20
BLOCK_ENTRIES = 1000
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``http://www.example.com/a?b#c`` becomes ``com,example)/a?b``."""
    rest = (url or "").strip().split("#", 1)[0].split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    host = host.rsplit("@", 1)[-1].split(":", 1)[0].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")/" + path


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP headers but not its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    target = "".join(c for c in url or "" if c not in "\r\n")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(body)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


@dataclass
class Capture:
    """A record read back from an archive."""

    page_id: int | None
    url: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def _page(field: str) -> int | None:
    name = field.strip("<>").removeprefix(_ID)
    return None if name in ("", "None") else int(name)


def parse_record(member: bytes) -> Capture:
    """Read one gzip member; the payload of a response must match its digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return Capture(
        _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI", ""), fields["WARC-Type"], None if revisit else payload,
        int(_headers(http)["Content-Length"]), digest, _page(fields.get("WARC-Refers-To", "")),
    )


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files; returns where each capture lies.

    A null html is an empty payload. Of pages with equal payloads, the one with the
    smallest ``page_id`` is stored as response, the others as revisits that name it
    (rows that repeat that smallest id are responses too, as are pages without an id).
    Returns ``key`` (see :func:`url_key`), ``page_id``, ``file``, ``start`` and ``length``.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    print_of = (F.sha1(F.col("html").cast("binary")), F.octet_length("html"))
    first = pages.groupBy(print_of[0].alias("sha"), print_of[1].alias("size")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).where((F.col("n") > 1) & (F.col("size") >= MIN_REVISIT_BYTES)).select("sha", "first")
    folder, table = shared_folder(spark, "warc"), work_dir(spark, "captures")

    def write(batches):
        name, out = None, None
        for batch in batches:
            found = []
            for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    out = open(name := new_file(folder, ".warc.gz"), "wb")
                payload = html.encode()
                refers = first if page_id is not None and first != page_id else None
                member = gzip.compress(_record(page_id, url, payload, payload_digest(payload), refers), 6, mtime=0)
                found.append((url_key(url), page_id, name, out.tell(), len(member)))
                out.write(member)
            out and out.flush()
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["key", "page_id", "file", "start", "length"],
            )
        if out:
            out.close()

    marked = pages.withColumn("sha", print_of[0]).join(first, "sha", "left").select("page_id", "url", "html", "first")
    marked.mapInArrow(write, "key string, page_id long, file string, start long, length long").write.parquet(table)
    return spark.read.parquet(table)


def build_index(captures: DataFrame) -> DataFrame:
    """Write the sorted entries of all captures in compressed blocks; returns the directory.

    The directory has one row per block of ``BLOCK_ENTRIES`` captures: ``first`` and
    ``last`` key, ``file``, ``start``, ``length`` and ``entries``.
    """
    spark = captures.sparkSession
    folder, table = shared_folder(spark, "warc-index"), work_dir(spark, "warc-directory")

    def pack(batches):
        entries = (e for b in batches for e in zip(*(c.to_pylist() for c in b.columns)))
        name = new_file(folder, ".idx.gz")
        with open(name, "wb") as out:
            while block := list(islice(entries, BLOCK_ENTRIES)):
                data = gzip.compress("\n".join(json.dumps(e) for e in block).encode(), 6, mtime=0)
                row = [[block[0][0]], [block[-1][0]], [name], [out.tell()], [len(data)], [len(block)]]
                out.write(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in row], ["first", "last", "file", "start", "length", "entries"]
                )

    order = ["key", "page_id", "file", "start"]
    ranged = captures.select("key", "page_id", "file", "start", "length").repartitionByRange(*order)
    schema = "first string, last string, file string, start long, length long, entries long"
    ranged.sortWithinPartitions(*order).mapInArrow(pack, schema).write.parquet(table)
    return spark.read.parquet(table)


def _block(file: str, start: int, length: int) -> list[list]:
    with open(file, "rb") as f:
        f.seek(start)
        return [json.loads(line) for line in gzip.decompress(f.read(length)).splitlines()]


def lookup(directory: DataFrame, keys: DataFrame) -> DataFrame:
    """Captures of the URL keys in ``keys(key)``: ``key``, ``page_id``, ``file``, ``start``, ``length``.

    Each task searches the sparse directory for its keys, and each block that some key
    may lie in is read once.
    """
    spark = keys.sparkSession
    blocks = sorted(tuple(r) for r in directory.drop("entries").collect())  # one row per BLOCK_ENTRIES captures
    shared = spark.sparkContext.broadcast(([b[0] for b in blocks], sorted(b[1] for b in blocks), blocks))

    def search(batches):
        firsts, lasts, _ = shared.value
        for batch in batches:
            found = [
                (key, i) for key in batch.column(0).to_pylist()
                for i in range(bisect_left(lasts, key), bisect_right(firsts, key))
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())], ["key", "block"]
            )

    def read(batches):
        blocks, held, entries = shared.value[2], None, {}
        for batch in batches:
            found = []
            for number, key in zip(*(c.to_pylist() for c in batch.columns)):
                if number != held:
                    held, entries = number, {}
                    for entry in _block(*blocks[number][2:]):
                        entries.setdefault(entry[0], []).append(entry)
                found += entries.get(key, ())
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["key", "page_id", "file", "start", "length"],
            )

    placed = keys.select("key").where("key is not null").distinct().mapInArrow(search, "key string, block long")
    placed = placed.repartition("block").sortWithinPartitions("block").select("block", "key")
    return placed.mapInArrow(read, "key string, page_id long, file string, start long, length long")


def read_captures(places: DataFrame) -> DataFrame:
    """Read the records at ``places(file, start, length)``, in archive order, by range."""

    def read(batches):
        name, source = None, io.BytesIO()
        for batch in batches:
            found = []
            for file, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    source.close()
                    name, source = file, open(file, "rb")
                source.seek(start)
                c = parse_record(source.read(length))
                found.append((c.page_id, c.payload_bytes, c.payload_digest, c.record_type, c.refers_to, c.url))
            columns = list(zip(*found)) or [[]] * 6
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"],
            )
        source.close()

    ordered = places.select("file", "start", "length").repartitionByRange("file", "start")
    return ordered.sortWithinPartitions("file", "start").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )


def run_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, look every URL up in the index, and read the captures back."""
    captures = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return read_captures(lookup(build_index(captures), captures))
