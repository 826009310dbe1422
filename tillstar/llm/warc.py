"""Web archives (WARC 1.1) of pages: written by Spark tasks, read back with segments put together.

A page is a `response` record that holds an HTTP answer in chunked transfer coding. Of pages with
equal payloads only one is stored; the others are `revisit` records that refer to it. A record
longer than `SEGMENT_BYTES` is cut into segments: the first is the response itself, the others
are `continuation` records. That bounds the size of a record and, with the number of records in a
file, the size of a file, however long a page is.

Reading takes records one after the other by their declared lengths. Those that stand alone are
decoded at once. Segments are grouped by the record they continue, put in order, and checked
against the total length that the last one declares. Every payload is checked against its digest.

Spark's text writer stores the records: the blank lines that end a record are its line separator.
So archives can lie in any store that Spark writes to."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.hot_keys import join_groups
from tillstar.llm.words import byte_slices, ship_library
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
FILE_RECORDS = 2048
# Shorter payloads are stored each time: a reference would take as much room.
LEAST_SHARED_BYTES = 1000

END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[i : i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding. Extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk doesn't end where its length says")
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP answer, whatever its transfer coding."""
    head, _, body = block.partition(END)
    coding = [line.split(b":", 1)[1] for line in head.lower().split(b"\r\n") if line.startswith(b"transfer-encoding:")]
    return unchunked(body) if any(b"chunked" in c for c in coding) else body


def _record(fields: dict, block: bytes) -> bytes:
    named = {"WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), **fields, "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {''.join(c if c.isprintable() else ' ' for c in str(v))}" for k, v in named.items() if v is not None)]
    return "\r\n".join(lines).encode() + END + block


def _id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def page_records(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> Iterator[bytes]:
    """The records of a page: a revisit if it refers to another page, else a response and as many
    continuations as its length takes."""
    fields = {"WARC-Record-ID": _id(), "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}", "Page-Id": page_id, "Payload-Length": len(payload)}
    http = {"Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Profile": SAME_PAYLOAD, "Refers-To-Page-Id": refers_to, **http}, HTTP_HEAD + END)
        return
    block = HTTP_HEAD + END + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response", **fields, **http}, block)
        return
    yield _record({"WARC-Type": "response", **fields, **http, "WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        total = len(block) if at + SEGMENT_BYTES >= len(block) else None
        part = {"WARC-Type": "continuation", "WARC-Record-ID": _id(), "WARC-Segment-Origin-ID": fields["WARC-Record-ID"]}
        yield _record({**part, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, block[at : at + SEGMENT_BYTES])


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes every row of `pages` (`page_id`, `url`, `html`) to archives in the new folder `path`.

    Of rows with equal payloads of `LEAST_SHARED_BYTES` or more, the one with the greatest
    `page_id` is stored and the others refer to it. A null `html` is an empty payload. Rows that
    repeat a page whole are each stored, and so are copies that all lack an id. Other columns are
    ignored."""
    spark = pages.sparkSession
    digested = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    alike = digested.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
    stored = scratch_path(spark, "shared-payloads")
    alike.agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("members")).where("members > 1").write.parquet(stored)
    referring = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id")).alias("refers_to")
    placed = join_groups(digested, spark.read.parquet(stored), "digest", "left").select("page_id", "url", "html", "digest", referring)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "html"):
            ids, urls, digests, others = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to"))
            payloads = (p.as_py() or b"" for p in batch.column("html").cast(pa.binary()))
            found = [r for page in zip(ids, urls, payloads, digests, others) for r in page_records(*page)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).view(pa.string())], names=["value"])

    ship_library(spark)
    lines = placed.mapInArrow(records, "value string").write.option("lineSep", END.decode()).option("compression", "gzip")
    lines.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and the block of each record of an archive, compressed or
    not."""
    data, at = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive, 0
    while at < len(data):
        head = data.index(END, at)
        version, *lines = data[at:head].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("no record where the one before it ends")
        fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
        begin = head + len(END)
        at = begin + int(fields["content-length"])
        if data[at : at + len(END)] != END:
            raise ValueError("a record doesn't end where its length says")
        yield fields, data[begin:at]
        at += len(END)


PAGE = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
SEGMENT = "origin string, segment int, total long, page_id string, url string, payload_digest string, block binary"


def _page(fields: dict, payload: bytes | None, with_payload: bool) -> dict:
    """The row of a page; the payload, unless it is stored with another page, must have the digest
    that the record names."""
    digest = fields["payload_digest"]
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {fields['page_id']} doesn't have its digest")
    size = fields["payload_bytes"] if payload is None else len(payload)
    return {**fields, "payload_bytes": size, "payload": payload if with_payload else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each page of the archives in `path`: `page_id` and `refers_to` as text, `url`,
    `record_type` (`response` or `revisit`), `payload_digest` (SHA-1 in hexadecimal digits) and
    `payload_bytes` of the full payload, and the `payload` itself (null for a revisit). Damaged
    records, missing segments and wrong lengths fail the read. An empty folder gives no row."""
    files = spark.read.format("binaryFile").load(path).select("content")
    page_names, segment_names = ([c.split()[0] for c in ddl.split(", ")] for ddl in (PAGE, SEGMENT))
    page_schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in page_names])
    kinds = {"segment": pa.int32(), "total": pa.int64(), "block": pa.binary()}
    segment_schema = pa.schema([(n, kinds.get(n, pa.string())) for n in segment_names])

    def named(fields: dict) -> dict:
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        return {"page_id": fields.get("page-id"), "url": fields.get("warc-target-uri"), "payload_digest": digest}

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            rows = []
            for fields, block in read_records(content.as_py()):
                if "warc-segment-number" not in fields and fields["warc-type"] in ("response", "revisit"):
                    revisit = fields["warc-type"] == "revisit"
                    found = named(fields) | {"record_type": fields["warc-type"], "refers_to": fields.get("refers-to-page-id")}
                    found["payload_bytes"] = int(fields.get("payload-length", 0))
                    rows.append(_page(found, None if revisit else http_payload(block), with_payload))
            yield pa.RecordBatch.from_pylist(rows, schema=page_schema)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            rows = []
            for fields, block in read_records(content.as_py()):
                if "warc-segment-number" in fields:
                    total = fields.get("warc-segment-total-length")
                    place = {"segment": int(fields["warc-segment-number"]), "total": total and int(total), "block": block}
                    rows.append(named(fields) | place | {"origin": fields.get("warc-segment-origin-id", fields["warc-record-id"])})
            yield pa.RecordBatch.from_pylist(rows, schema=segment_schema)

    def reassembled(group: pa.Table) -> pa.Table:
        parts = group.sort_by("segment").to_pylist()
        block = b"".join(p["block"] for p in parts)
        if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
            raise ValueError(f"record {parts[0]['origin']} lacks a segment or has another length than declared")
        first = {"page_id": parts[0]["page_id"], "url": parts[0]["url"], "payload_digest": parts[0]["payload_digest"]}
        return pa.Table.from_pylist([_page(first | {"record_type": "response", "refers_to": None}, http_payload(block), with_payload)], schema=page_schema)

    ship_library(spark)
    joined = files.mapInArrow(segments, SEGMENT).groupBy("origin").applyInArrow(reassembled, PAGE)
    return files.mapInArrow(whole, PAGE).union(joined)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives and returns what the archives hold of each."""
    pages, path = read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    ids = {c: F.col(c).cast(kind) for c in ("page_id", "refers_to")}
    return read_archives(spark, path, with_payload=False).withColumns(ids).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
