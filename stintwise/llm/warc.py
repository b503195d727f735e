"""WARC archives: write pages as compressed records, and read archives back even where they are damaged.

Every record is a gzip member of its own, so a reader can start again at any of them. The salvage
reader checks each record: the member unpacks, the version line and headers are there, the block has
its stated length and the payload its stated digest. Where a check fails, it searches for the next
place that holds a valid record, a gzip member or a plain version line, goes on from there, and reports
the bytes between as a gap. In a damaged member it does the same with all bytes that still unpack.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.tables import read_table
from stintwise.session import fresh_path

RECORDS_PER_ARCHIVE = 2000
# Pages of fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 0
CAPTURED_AT = "1970-01-01T00:00:00Z"

VERSION = b"WARC/1.1\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
# An empty gzip member. It stands between records, where Spark's text writer wants a separator.
_EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"


@dataclass
class Record:
    """A valid record, or with no headers a gap of damaged bytes."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(headers: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None).encode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, sha1: str, size: int, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which names its payload but does not hold it."""
    name = "" if page_id is None else page_id
    http = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": size}) + b"\r\n"
    block = http if refers_to is not None else http + payload
    safe_url = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": CAPTURED_AT,
        "WARC-Target-URI": safe_url,
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(VERSION + _lines(headers) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes, start: int) -> tuple[Record, int] | None:
    """The record whose version line is at ``start`` and where it ends, or None if a check fails."""
    version = _START.match(data, start)
    end = data.find(b"\r\n\r\n", start)
    if not version or data[start : start + 1] != b"W" or end < 0:
        return None
    headers = _headers(data[version.end() : end])
    size = headers.get("content-length", "")
    if not size.isdecimal() or "warc-type" not in headers:
        return None
    close = end + 4 + int(size)
    if data[close : close + 4] != b"\r\n\r\n":
        return None
    block, http = data[end + 4 : close], {}
    if headers.get("content-type", "").startswith("application/http"):
        lines, _, block = block.partition(b"\r\n\r\n")
        http = _headers(lines)
    stated = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and stated.startswith("sha1:") and stated != f"sha1:{digest(block)}":
        return None
    return Record(start, close + 4 - start, headers, http, block), close + 4


_STEP = 1 << 16


def _unpack(data: bytes, start: int) -> tuple[bytes, int | None, bool]:
    """All that the gzip member at ``start`` yields, where it ends, and whether the data ran out before its end.

    A damaged member has no end. The step that fails yields nothing at once, so it is fed again byte by byte.
    """
    unpack, parts = zlib.decompressobj(31), []
    for at in range(start, len(data), _STEP):
        before, piece = unpack.copy(), data[at : at + _STEP]
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error:
            try:
                for i in range(len(piece)):
                    parts.append(before.decompress(piece[i : i + 1]))
            except zlib.error:
                return b"".join(parts), None, False
        if unpack.eof:
            return b"".join(parts), at + len(piece) - len(unpack.unused_data), False
    return b"".join(parts), None, True


def _member(data: bytes, start: int) -> tuple[list[Record], int | None, bool]:
    """The valid records of the gzip member at ``start``, where it ends, and whether all of it is valid.

    Damaged records are passed over inside the unpacked bytes. If the member's checksum fails although every
    record is valid, the damage sits in headers, which no digest covers, and none of them counts. Records of a
    member that isn't wholly valid have no length of their own: its bytes are reported as a gap.
    """
    plain, end, cut = _unpack(data, start)
    found, at, valid = [], 0, True
    while at < len(plain):
        record = _parse(plain, at)
        if record:
            found.append(record[0])
            at = record[1]
        else:
            valid = False
            following = _START.search(plain, at + 1)
            at = following.start() if following else len(plain)
    if end is None and valid and not cut:
        return [], None, False
    intact = valid and end is not None
    length = end - start if intact else 0
    return [Record(start, length, r.headers, r.http, r.payload) for r in found], end, intact


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive in order, and a gap for every run of bytes that isn't wholly valid.

    The records found inside a damaged gzip member come before its gap. Where such a member stored them
    uncompressed, the search inside its bytes meets them again and passes over them.
    """
    at = damaged = 0
    recovered: set[str | None] = set()
    while at < len(data):
        records, end, intact = [], None, False
        if data[at : at + 3] == b"\x1f\x8b\x08":
            records, end, intact = _member(data, at)
        elif plain := _parse(data, at):
            records, end = [plain[0]], plain[1]
            intact = plain[0].headers.get("warc-record-id") not in recovered
        if intact:
            if damaged < at:
                yield Record(damaged, at - damaged)
            yield from records
            at = damaged = end
            recovered.clear()
            continue
        for record in records:
            name = record.headers.get("warc-record-id")
            if name not in recovered:
                recovered.add(name)
                yield record
        if end is None:
            following = _START.search(data, at + 1)
            end = following.start() if following else len(data)
        at = end
    if damaged < len(data):
        yield Record(damaged, len(data) - damaged)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for every row of ``pages (page_id, url, html)`` to archives in the new folder ``path``.

    Of records with equal payloads, the one with the largest ``page_id`` is a response and the others
    revisit it; payloads under ``least_revisit_bytes`` are all responses. A null ``html`` is an empty
    payload. Rows that repeat the largest id, and rows without an id, are responses. Other columns
    are not read.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Responses for all rows, compressed before the shuffle."""
        for batch in batches:
            ids, urls = batch.column("page_id").to_pylist(), batch.column("url").to_pylist()
            payloads = [x or b"" for x in batch.column("html").to_pylist()]
            names = [digest(x) for x in payloads]
            records = [record_bytes(i, u, x, s, len(x), None) for i, u, x, s in zip(ids, urls, payloads, names)]
            hexes = [base64.b32decode(s).hex() for s in names]
            columns = [pa.array(hexes, pa.string()), pa.array(list(map(len, payloads)), pa.int64()), pa.array(records, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", "sha1_hex", "size", "record"]
            )

    def revisited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                r["record"]
                or record_bytes(
                    r["page_id"], r["url"], b"", base64.b32encode(bytes.fromhex(r["sha1_hex"])).decode(), r["size"], r["latest"]
                )
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    records = rows.mapInArrow(packed, "page_id long, url string, sha1_hex string, size long, record binary")
    digests = rows.select("page_id", F.sha1(F.coalesce("html", F.lit(b""))).alias("sha1_hex"), F.length(F.coalesce("html", F.lit(b""))).alias("bytes"))
    latest = digests.where(F.col("bytes") >= least_revisit_bytes).groupBy("sha1_hex").agg(F.max("page_id").alias("latest"))
    # A page may come with several payloads, and each has a latest page of its own.
    older = digests.join(latest, "sha1_hex").where("page_id < latest").select("page_id", "sha1_hex", "latest").distinct()
    stored = records.join(older, ["page_id", "sha1_hex"], "left").withColumn("record", F.when(F.col("latest").isNull(), F.col("record")))
    (
        stored.mapInArrow(revisited, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", _EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(path)
    )


_ROW = (
    "archive string, offset long, length long, record_type string, page_id long, url string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records that can be recovered from the archives under ``path``, one per row.

    Damaged stretches are rows with ``record_type`` gap, their offset and length. A revisit has no
    payload; its size and digest are those of the payload it stands for.
    """

    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string())]
            + [("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64())]
            + [("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for r in salvage(content.as_py()):
                    if r.headers or r.length:
                        h = r.headers
                        size = r.http.get("content-length", "")
                        rows.append(
                            {
                                "archive": archive,
                                "offset": r.offset,
                                "length": r.length,
                                "record_type": h.get("warc-type", "gap"),
                                "page_id": page(h.get("warc-record-id")),
                                "url": h.get("warc-target-uri"),
                                "refers_to": page(h.get("warc-refers-to")),
                                "payload_bytes": int(size) if size.isdecimal() else len(r.payload),
                                "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                "payload": r.payload if h.get("warc-type") != "revisit" else None,
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, _ROW)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and say how each page is stored."""
    path = fresh_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path).where("record_type <> 'gap'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
