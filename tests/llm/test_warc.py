"""Archives give back the pages that were written, over small made-up pages."""

from __future__ import annotations

import hashlib

import pytest

from tillstar.llm import hot_keys, warc
from tillstar.sources.tables import scratch_path

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 3000
# Made-up pages: copies of long, short and empty payloads, a payload that looks like an archive,
# line breaks in an address, a repeated row, and copies without an id.
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2\r\nX: y", LONG), (9, None, LONG), (3, "http://a/3", "short"), (4, "http://a/4", "short"),
    (5, "", None), (6, "http://a/6", ""), (7, "http://a/7", "z" * 999), (8, "http://a/8", "z" * 999), (10, "http://a/10", "z" * 1000),
    (11, "http://a/11", "z" * 1000), (11, "http://a/11", "z" * 1000), (None, "http://a/n", "z" * 1000), (None, "u", "q" * 2000),
    (None, "u", "q" * 2000), (12, "http://a/12", "ü" * 40_000),
]


def _expected() -> list[tuple]:
    out = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        alike = [p for p, _, h in PAGES if h == html and p is not None]
        stored = max(alike) if len(data) >= 1000 and alike else page
        kept = page == stored
        out.append((None if page is None else str(page), len(data), hashlib.sha1(data).hexdigest(), "response" if kept else "revisit", None if kept else str(stored), data if kept else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_sent", [200_000, 0])
def test_pages_come_back(spark, monkeypatch, most_sent):
    monkeypatch.setattr(hot_keys, "MOST_BROADCAST", most_sent)
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string").repartition(4)
    path = scratch_path(spark, "archives-test")
    warc.write_archives(pages, path)
    found = warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert sorted(((*r[:5], None if r.payload is None else bytes(r.payload)) for r in found.collect()), key=str) == _expected()


def test_no_pages(spark):
    path = scratch_path(spark, "archives-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_chunks_and_damaged_records():
    assert warc.unchunked(b"4;name=value\r\nWiki\r\n5\r\npedia\r\n0\r\nTrailer: x\r\n\r\n") == b"Wikipedia"
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nplain") == b"plain"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [block for _, block in warc.read_records(record * 2)] == [b"abc", b"abc"]
    with pytest.raises(ValueError):
        list(warc.read_records(record.replace(b"abc", b"abcd")))


def test_a_missing_segment_fails_the_read(spark):
    block = warc.HTTP_HEAD + warc.END + warc.chunked(b"x" * 50_000)
    digest = hashlib.sha1(b"x" * 50_000).hexdigest()
    records = list(warc.page_records(1, "http://a/1", b"x" * 50_000, digest, None))
    assert len(records) == -(-len(block) // warc.SEGMENT_BYTES)
    path = scratch_path(spark, "archives-test")
    lines = [(r.decode(),) for i, r in enumerate(records) if i != 1]
    spark.createDataFrame(lines, "value string").write.option("lineSep", "\r\n\r\n").text(path)
    with pytest.raises(Exception, match="lacks a segment"):
        warc.read_archives(spark, path).collect()
