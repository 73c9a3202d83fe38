"""Writing web pages as WARC archives, and reading archives that may be damaged.

The writer stores each payload once: later records with an equal payload become
revisits that refer to the first. The reader checks every record (or gzip
member) as it goes. After a failed check it searches for the next version line
or member that passes, goes on from there, and reports the bytes between as a
gap, so one damaged record costs no other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm.storage import written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
OUTPUT_BYTES = 8 << 20  # payload bytes handed over together

_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_GZIP = b"\x1f\x8b\x08"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of ``payload`` in upper-case base32, as WARC headers state it."""
    digest = F.sha1(payload)  # 40 hex digits: eight groups of 20 bits, four base32 digits each
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
               min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into archives below ``path``, which must not exist.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the smallest
    id is stored as a response and the others as revisits of it; smaller
    payloads are all stored. A null html is an empty payload, and a null URL or
    id leaves its header out. ``date`` is the capture time stated in all records.
    """
    pages = pages.select(F.col(id).alias("id"), F.regexp_replace(url, r"[\x00-\x20\x7f]", "").alias("url"),
                         F.coalesce(html, F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    repeated = (pages.filter(F.octet_length("html") >= min_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null"))
    pages = pages.join(written(repeated.select("digest", "first"), "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(RECORD_END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.col(name).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("id")), header("WARC-Date", F.lit(date)), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, urn("first"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"),
        F.lit(RECORD_END), "block")
    # Spark ends each row with the separator that ends a record, so its text files are plain WARC archives.
    pages.withColumn("block", block).select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in data.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record whose version line stands at ``at``, and where it ends; ``ValueError`` if a check fails."""
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise ValueError("no end of headers")
    headers = _headers(data[at:body - 4])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = body + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload, size = data[body:end], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(http).get("content-length", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers.get("warc-type") == "revisit":
        payload = None
    elif digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError("payload does not match its digest")
    return {"type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"), "uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"), "digest": digest or None, "payload": payload,
            "payload_bytes": int(size) if size and size.isdecimal() else None if payload is None else len(payload)}, end + 4


def parse_member(data: bytes, at: int) -> tuple[dict, int]:
    """The record in the gzip member at ``at``, and where the member ends."""
    inflate, out, end = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof and end < len(data):
            out.append(inflate.decompress(data[end:end + 65536]))
            end += 65536
    except zlib.error as error:
        raise ValueError(f"damaged member: {error}") from error
    if not inflate.eof:
        raise ValueError("member is cut off")
    record, size = parse_record(b"".join(out), 0)
    if size != sum(map(len, out)):
        raise ValueError("member holds more than a record")
    return record, min(end, len(data)) - len(inflate.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and a ``gap`` for every stretch of bytes between them."""
    at, gap, reason = 0, None, None
    while at < len(data):
        start = _START.match(data, at)
        try:
            if not start:
                raise ValueError("no record starts here")
            record, end = (parse_member if start[0] == _GZIP else parse_record)(data, at)
        except ValueError as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            found = _START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"type": "gap", "start": gap, "end": at, "reason": reason}
            gap = None
        yield record | {"start": at, "end": end}
        at = end
    if gap is not None:
        yield {"type": "gap", "start": gap, "end": len(data), "reason": reason}


_SCHEMA = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("type", pa.string()), ("record_id", pa.string()),
    ("uri", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("reason", pa.string())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1)):
            rows, size = [], 0
            for row in salvage(content.as_py()):
                rows.append(row | {"file": file.as_py()})
                size += len(row.get("payload") or b"") + 500
                if size >= OUTPUT_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every damaged gap of the archives below ``path``, plain or with a gzip member per record.

    Columns: ``file``, ``start`` and ``end`` (byte offsets), ``type`` (a WARC
    type or ``gap``), ``record_id``, ``uri``, ``refers_to``, ``digest``,
    ``payload_bytes`` (as the record states it, so also for revisits),
    ``payload`` and, for gaps, ``reason``. A task reads an archive whole, so
    archives are best kept near 1 GB and must stay below 2 GB.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        _read, "file string, start long, end long, type string, record_id string, uri string, refers_to string, "
               "digest string, payload_bytes long, payload binary, reason string")
