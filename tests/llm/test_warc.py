"""Web archives: exact round trip of payloads, revisits and assembly through identifiers."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections import Counter

from logis.llm import warc
from logis.llm.warc import RECORD, assemble, parse_records, read_records, write_archives

BIG = "é<p>text</p>\r\n\r\nWARC/1.1\r\n" * 60
PAGES = [
    (1, "http://a.example/1", BIG, "x"),
    (2, "http://a.example/2", BIG, None),
    (3, None, BIG, "x"),
    (4, "http://a.example/4\r\nInjected: header", "small", "x"),
    (5, "http://a.example/5", "small", "x"),
    (6, "http://a.example/6", None, "x"),
    (7, "", "", "x"),
    (8, "http://a.example/8", "\n\nlines\r\n\r\n\r\n", "x"),
    (9, "http://a.example/9", "z" * 300_000, "x"),
]


def test_round_trip(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string"), f"{scratch}/w")
    got = {r.record_id: r for r in assemble(read_records(spark, f"{scratch}/w")).collect()}
    assert len(got) == len(PAGES)
    for page_id, url, html, _ in PAGES:
        row, payload = got[f"<urn:page:{page_id}:capture>"], (html or "").encode()
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.payload_bytes == len(payload)
        if page_id in (1, 2):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "<urn:page:3:capture>", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        assert row.request.content.startswith("GET ")
        assert [m.content for m in row.metadata] == [f"page: {page_id}\r\n"]


def test_every_record_is_a_gzip_member(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string, x string"), f"{scratch}/w")
    kinds = []
    for file in spark.read.format("binaryFile").load(f"{scratch}/w").collect():
        rest = bytes(file.content)
        while rest:
            member = zlib.decompressobj(wbits=31)
            data = member.decompress(rest)
            assert member.eof and data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
            (record,) = parse_records(io.BytesIO(data))
            kinds.append(record["record_type"])
            rest = member.unused_data
    assert Counter(kinds) == {"response": 7, "revisit": 2, "request": 9, "metadata": 9}


def test_a_file_holds_a_limited_number_of_pages(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "PAGES_PER_FILE", 2)
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string, x string"), f"{scratch}/w")
    records = read_records(spark, f"{scratch}/w").count()
    files = [bytes(f.content) for f in spark.read.format("binaryFile").load(f"{scratch}/w").collect()]
    pages = [gzip.decompress(f).count(b"WARC-Type: metadata") for f in files]
    assert records == 3 * len(PAGES) and sum(pages) == len(PAGES) and max(pages) <= 2


def test_a_page_longer_than_16_megabytes(spark, scratch):
    page = spark.range(1).selectExpr("id AS page_id", "'http://a.example/' AS url", "repeat('0123456789abcdef', 1100000) AS html")
    write_archives(page, f"{scratch}/w")
    got = assemble(read_records(spark, f"{scratch}/w")).selectExpr("payload_bytes", "sha1(payload) = payload_digest").first()
    assert tuple(got) == (17_600_000, True)


def test_companions_join_in_any_direction(spark):
    record = lambda i, kind, to: (i, kind, None, None, to, None, None, None, None)
    rows = [
        record("r1", "response", ["q1"]),
        record("q1", "request", []),
        record("m1", "metadata", ["q1"]),
        record("m1", "metadata", ["q1"]),
        record("r2", "revisit", []),
        record("q2", "request", ["r2"]),
        record("m2", "metadata", ["r2"]),
        record("m3", "metadata", ["q2", "r2"]),
        record("r3", "response", None),
        record("m9", "metadata", ["gone"]),
        record("info", "warcinfo", []),
    ]
    got = {
        r.record_id: (r.request and r.request.record_id, [m.record_id for m in r.metadata])
        for r in assemble(spark.createDataFrame(rows, RECORD)).collect()
    }
    assert got == {"r1": ("q1", ["m1"]), "r2": ("q2", ["m2", "m3"]), "r3": (None, [])}


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert assemble(read_records(spark, f"{scratch}/w")).count() == 0
