"""Web archives: writing captures as WARC files and assembling them again.

A capture is spread over several records: the request, the response (or a
revisit, when the same payload was stored before) and metadata. They name
each other by identifier in ``WARC-Concurrent-To`` headers, in any order and
in any file. :func:`assemble` joins them into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.llm.arrays import small_batches
from logis.sources.store import materialize

# Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 1000
# Bytes of pages compressed at a time; a longer page is a batch of its own.
BATCH_BYTES = 1 << 23
# A file is read as one row of at most 2 GB, which leaves 2 MB for each compressed page.
PAGES_PER_FILE = 1000

_END = "\r\n"
_CAPTURES = ("response", "revisit")
RECORD = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, payload_bytes long, block binary"
)


def _record(kind: str, record_id: F.Column, headers: dict[str, F.Column], block: F.Column) -> F.Column:
    """A whole record as text; null headers are left out."""
    headers = {"WARC-Type": F.lit(kind), "WARC-Record-ID": F.concat(F.lit("<"), record_id, F.lit(">"))} | headers
    headers["Content-Length"] = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_END)) for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{_END}"), F.concat_ws("", *lines), F.lit(_END), block, F.lit(_END * 2))


def _one_line(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"[\r\n]+", " ")


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of a page as gzip members, one each, without the last byte of the last member."""
    columns = ("capture", "request", "metadata")
    for batch in small_batches(batches, "capture", BATCH_BYTES):
        records = zip(*(batch.column(name).cast(pa.binary()) for name in columns))
        members = [b"".join(gzip.compress(r.as_buffer(), 6, mtime=0) for r in page)[:-1] for page in records]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["members"])


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    date: str | None = None,
) -> None:
    """Write a response, a request and a metadata record per page into gzipped WARC files.

    Every record is a gzip member of its own, so a reader can start at any
    record. A file holds at most ``PAGES_PER_FILE`` pages, and its name ends in
    ``.txt``. Payloads are shuffled once, to find their copies, and are written
    from there.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    one with the largest id is stored as response and the others as revisits
    of it, without payload. A null payload is stored as an empty one, a null
    address as none. Page ids should be unique; records of a repeated id
    share their identifiers and are read back as one capture.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("none")).alias("name"),
        F.col(id_col).alias("id"),
        _one_line(F.col(uri_col)).alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    stored = (
        pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("id").alias("kept_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    pages = pages.join(stored, "digest", "left")
    name = lambda part, page=F.col("name"): F.concat(F.lit("urn:page:"), page, F.lit(f":{part}"))
    angled = lambda value: F.concat(F.lit("<"), value, F.lit(">"))
    about = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("uri")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    beside = {"WARC-Concurrent-To": angled(name("capture"))}
    http = {"Content-Type": F.lit("application/http")}
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_END * 2),
    )
    request = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{_END * 2}"))
    revisit = {
        "WARC-Refers-To": angled(name("capture", F.col("kept_id").cast("string"))),
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    }
    capture = F.when(
        F.col("kept_id") != F.col("id"), _record("revisit", name("capture"), about | digest | revisit | http, head)
    ).otherwise(_record("response", name("capture"), about | digest | http, F.concat(head, "payload")))
    fields = {"Content-Type": F.lit("application/warc-fields")}
    records = pages.select(
        capture.alias("capture"),
        _record("request", name("request"), about | beside | http, request).alias("request"),
        _record(
            "metadata", name("metadata"), about | beside | fields, F.concat(F.lit("page: "), "name", F.lit(_END))
        ).alias("metadata"),
    )
    # A member ends with the length of its record in four bytes. Metadata is short, so the last one is always
    # zero, and a text file whose lines end with a zero byte is a sequence of whole members.
    members = records.mapInArrow(_compressed, "members binary").select(F.col("members").cast("string"))
    members.write.options(lineSep="\0", maxRecordsPerFile=PAGES_PER_FILE).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one uncompressed WARC stream, one at a time.

    For HTTP responses ``block`` is the payload, and digest and length are
    computed from it; a revisit has both from its headers.
    """
    while line := file.readline():
        if not line.strip():
            continue
        headers: dict[str, list[str]] = {}
        while (line := file.readline()) and line.strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(key.strip().lower(), []).append(value.strip())
        block = file.read(int(headers["content-length"][0]))
        first = lambda key: headers.get(key, [None])[0]
        kind, digest, size = first("warc-type"), (first("warc-payload-digest") or "").removeprefix("sha1:") or None, None
        if kind in _CAPTURES:
            head, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                block, digest, size = payload, hashlib.sha1(payload).hexdigest(), len(payload)
            else:
                sizes = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                block, size = None, int(sizes[0]) if sizes else None
        yield {
            "record_id": first("warc-record-id"),
            "record_type": kind,
            "target_uri": first("warc-target-uri"),
            "date": first("warc-date"),
            "concurrent_to": headers.get("warc-concurrent-to", []),
            "refers_to": first("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": size,
            "block": block,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzipped WARC files in a folder; files are unpacked as a stream."""
    arrow = pa.schema(
        [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
         ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
         ("payload_bytes", pa.int64()), ("block", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in parse_records(gzip.open(pa.BufferReader(content.as_buffer()))):
                    held.append(record)
                    size += len(record["block"] or b"")
                    if size > 1 << 23 or len(held) >= 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema=arrow)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=arrow)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with its ``request`` and ``metadata`` records.

    A companion belongs to the capture that it names, that names it, or that
    another companion leads to (metadata of a request, say). Captures without
    companions stay, with an empty list; companions that lead to no capture
    are left out. Records that repeat an identifier count once.
    """
    is_capture = F.col("record_type").isin(*_CAPTURES)
    captures = records.where(is_capture)
    # All but the payloads is read once and kept, as unpacking archives is dear and the joins below use it several times.
    content = F.when(~is_capture, F.col("block").cast("string"))
    named = materialize(
        records.select(
            "record_id", "record_type", "date", "concurrent_to", is_capture.alias("capture"), content.alias("content")
        )
    )
    links = named.select("record_id", "capture", F.explode("concurrent_to").alias("other")).distinct()
    names = named.where("capture").select(F.col("record_id").alias("other")).distinct()
    direct = (
        links.where("not capture").join(names, "other").select("record_id", F.col("other").alias("capture_id"))
    ).unionByName(links.where("capture").select(F.col("other").alias("record_id"), F.col("record_id").alias("capture_id")))
    through = links.where("not capture").join(
        direct.select(F.col("record_id").alias("other"), "capture_id"), "other"
    )
    leads = direct.unionByName(through.select("record_id", "capture_id")).distinct()
    companion = F.struct("record_id", "record_type", "date", "content")
    beside = (
        named.where("not capture")
        .dropDuplicates(["record_id"])
        .join(leads, "record_id")
        .groupBy("capture_id")
        .agg(F.sort_array(F.collect_list(companion)).alias("companions"))
    )
    of_kind = lambda kind: F.filter(F.coalesce("companions", F.array()), lambda c: c["record_type"] == kind)
    return (
        captures.dropDuplicates(["record_id"])
        .join(beside, F.col("record_id") == F.col("capture_id"), "left")
        .select(
            "record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest", "payload_bytes",
            F.col("block").alias("payload"),
            F.get(of_kind("request"), F.lit(0)).alias("request"),
            of_kind("metadata").alias("metadata"),
        )
    )
