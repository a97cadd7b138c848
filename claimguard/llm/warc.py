"""Web archives packed in ZIP files, written and read by Spark jobs.

An archive is a ZIP file with two stored members: the WARC records, each
compressed on its own as usual, and an index with the place of each record. A reader needs only the
end of the file, its central directory and the index to fetch any record by
its byte range; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.llm.text import small_batches

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
ARCHIVE_BYTES = 16 << 20
READ_BYTES = 8 << 20  # neighbouring records fetched together
# Payloads below this size are always stored, even if equal to another.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ReadAt = Callable[[int, int], bytes]  # offset, length


def members(read_at: ReadAt, size: int) -> dict[str, tuple[int, int]]:
    """Name to (offset, length) of each stored member, from the central
    directory of a ZIP or ZIP64 file of ``size`` bytes."""
    tail_at = max(0, size - 65557)
    tail = read_at(tail_at, size - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        signature, _, end64, _ = struct.unpack("<IIQI", read_at(tail_at + at - 20, 20))
        if signature != 0x07064B50:
            raise ValueError("ZIP64 locator is missing")
        count, length, start = struct.unpack_from("<QQQ", read_at(end64, 56), 32)
    directory, pos, found = read_at(start, length), 0, {}
    for _ in range(count):
        if directory[pos:pos + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        method, = struct.unpack_from("<H", directory, pos + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, pos + 20)
        header, = struct.unpack_from("<I", directory, pos + 42)
        name = directory[pos + 46:pos + 46 + n_name].decode()
        extra = directory[pos + 46 + n_name:pos + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", read_at(header + 26, 4))
            found[name] = header + 30 + local_name + local_extra, full
        pos += 46 + n_name + n_extra + n_comment
    return found


def stored_records(read_at: ReadAt, size: int, read_bytes: int = READ_BYTES) -> Iterator[bytes]:
    """The records of an archive of ``size`` bytes in order. One read fetches a
    stretch of about ``read_bytes``; a longer record is fetched whole."""
    found = members(read_at, size)
    (start, length), (base, total) = found[INDEX], found[RECORDS]
    held, held_at = b"", 0
    for line in read_at(start, length).splitlines():
        at, n = map(int, line.split())
        if at + n > held_at + len(held):
            held, held_at = read_at(base + at, min(max(n, read_bytes), total - at)), at
        yield held[at - held_at:at - held_at + n]


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["refers_to"] is not None
    url = "".join(c if " " < c else f"%{ord(c):02X}" for c in page["url"] or "urn:none")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda page_id: f"<urn:page:{'none' if page_id is None else page_id}>"
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page['page_id'])}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{page['digest']}",
        *([f"WARC-Refers-To: {name(page['refers_to'])}", f"WARC-Profile: {REVISIT_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _archive(records: list[bytes]) -> bytes:
    index, at = [], 0
    for r in records:
        index.append(f"{at} {len(r)}\n")
        at += len(r)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(zipfile.ZipInfo(RECORDS), b"".join(records))
        z.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        z.comment = b"\n"  # the text writer ends each file with a line break
    return out.getvalue()[:-1]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes a record for each page to archives in a new ``folder``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it. A null html
    is an empty payload; a null url is written as ``urn:none``. A page with a
    null ``page_id`` is always a response, to which none refers. Spark's own
    writer commits the files, so any store it writes to will do and a lost
    task leaves nothing behind. Other columns are ignored.
    """
    small_batches()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    seen = rows.filter(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    again = seen.join(first, "digest").filter("page_id <> refers_to").distinct()
    linked = rows.join(again, ["page_id", "digest"], "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for page in b.to_pylist():
                held.append(_record(page, date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": pa.array([_archive(held)], pa.binary())})
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"archive": pa.array([_archive(held)], pa.binary())})

    (linked.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(folder))


def _parsed(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    page = lambda field: fields.get(field, "none").strip("<>").rpartition(":")[2]
    number = lambda field: None if page(field) == "none" else int(page(field))
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(length),
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].partition(":")[2]}


SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
          "payload_bytes bigint, payload_digest string")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, fetched by byte ranges. A revisit has no payload of its own, but its size and digest."""
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri, size in zip(b.column("path").to_pylist(), b.column("length").to_pylist()):
                store, path = fs.FileSystem.from_uri(uri if "://" in uri else uri.replace(":/", ":///", 1))
                with store.open_input_file(path) as f:
                    held = []
                    for record in stored_records(lambda at, n: f.read_at(n, at), size):
                        held.append(_parsed(record))
                        if len(held) == 1000:
                            yield pa.RecordBatch.from_pylist(held, schema=arrow)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, schema=arrow)

    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(records, SCHEMA)
