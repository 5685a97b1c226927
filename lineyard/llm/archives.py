"""Convert ARC web archives to WARC, and read WARC archives.

ARC is the format before WARC: each capture is one line of fields, which differ by
version, followed by as many bytes as the line declares. The converter reads both
versions and derives what a WARC record needs besides: an identifier, a timestamp, a
type and digests. Of captures with equal payloads the earliest is written in full, the
others as revisits of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.tables import Batches

# The fields of a capture line, by the version that a file's first record names.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The address of bytes that belong to no capture.
UNREAD = "urn:arc:unread"
# Payloads below this size are always written in full.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000

CAPTURE = "record_id string, url string, ip string, date string, payload_digest string, payload_bytes long"


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _time(date: str) -> str | None:
    """An ARC date as WARC writes it; None if it is none."""
    try:
        return datetime.strptime(date[:14], "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return None


def _capture_line(line: bytes, fields: tuple[str, ...]) -> dict[str, str] | None:
    """The fields of a capture line; None if the line is none."""
    parts = line.rstrip(b"\r\n").split(b" ")
    if len(parts) < len(fields) or not parts[-1].isdigit():
        return None
    # A type may hold blanks, so the fields after it are counted from the end.
    after = len(fields) - 4
    values = [*parts[:3], b" ".join(parts[3:-after]), *parts[-after:]]
    found = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
    return found if _time(found["date"]) else None


def _next_capture(data: bytes, at: int, end: int, fields: tuple[str, ...]) -> int:
    """Where the next capture line from ``at`` on starts; ``end`` if there is none before it."""
    while at < end:
        after = data.find(b"\n", at) + 1 or len(data)
        if _capture_line(data[at:after], fields):
            return at
        at = after
    return end


def _block_end(data: bytes, start: int, length: int, fields: tuple[str, ...]) -> int:
    """Where a block ends: after its length if a record or nothing follows, else before the next capture in it."""
    end = follows = start + length
    while data[follows:follows + 1] in (b"\r", b"\n"):
        follows += 1
    line = data[follows:data.find(b"\n", follows) + 1 or len(data)]
    if end <= len(data) and (not line or line.startswith(b"filedesc:") or _capture_line(line, fields)):
        return end
    # What stands in the block's first line can't be the next capture.
    return _next_capture(data, data.find(b"\n", start) + 1 or len(data), min(end, len(data)), fields)


def arc_captures(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the bytes of each capture in an ARC file.

    Bytes that belong to no capture, after a damaged line or a wrong length, come as
    captures of ``UNREAD`` with the time of the one before. A length that leads past the
    next capture, to a place where none starts, is cut there.
    """
    data, fields, date, at = _opened(content).read(), ARC_FIELDS[b"1"], "19700101000000", 0
    while at < len(data):
        after = data.find(b"\n", at) + 1 or len(data)
        line = data[at:after]
        if not line.strip():
            at = after
            continue
        last = line.split(b" ")[-1].strip()
        if line.startswith(b"filedesc:") and last.isdigit():
            fields = ARC_FIELDS.get(data[after:after + 2].split(b" ", 1)[0], fields)
            at = _block_end(data, after, int(last), fields)
            continue
        found = _capture_line(line, fields)
        if found is None:
            at, start = _next_capture(data, after, len(data), fields), at
            yield {"url": UNREAD, "ip": "0.0.0.0", "date": date}, data[start:at]
            continue
        date, at = found["date"], _block_end(data, after, int(found["length"]), fields)
        yield found, data[after:at]


def _payload_start(block: bytes) -> int:
    """Where the body of an HTTP response starts; 0 if the block is none."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return end + 4 if end >= 0 else 0


def captures(files: DataFrame, with_block: bool = True) -> DataFrame:
    """One row per capture in ARC files given as (content binary), such as Spark's binaryFile reader gives."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows = []
                for fields, block in arc_captures(content or b""):
                    payload = memoryview(block)[_payload_start(block):]
                    digest = hashlib.sha256(payload).hexdigest()
                    name = uuid.UUID(hashlib.sha256("\n".join((fields["url"], fields["date"], digest)).encode()).hexdigest()[:32])
                    rows.append((f"<urn:uuid:{name}>", fields["url"], fields["ip"], _time(fields["date"]), digest, len(payload),
                                 *[block] * with_block))
                columns = list(zip(*rows)) or [()] * (6 + with_block)
                names = ["record_id", "url", "ip", "date", "payload_digest", "payload_bytes", "block"][:len(columns)]
                kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return files.select("content").mapInArrow(run, CAPTURE + ", block binary" * with_block)


def _warc_record(row: dict) -> bytes:
    """Head and block of a WARC record, without the two line ends that close it."""
    block = row["block"]
    http = _payload_start(block)
    head = {
        "WARC-Type": "response" if http else "resource", "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": f"sha256:{row['payload_digest']}"}
    if row["first"] and row["first"]["record_id"] != row["record_id"]:
        head |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": row["first"]["record_id"],
                 "WARC-Refers-To-Target-URI": row["first"]["url"], "WARC-Refers-To-Date": row["first"]["date"]}
        block = block[:http]
    head |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type": "application/http;msgtype=response" if http else "application/octet-stream",
             "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def convert(arc_files: DataFrame, out: str) -> None:
    """Write the captures of ARC files as gzipped WARC files below ``out``.

    Payloads of equal digest and ``REVISIT_BYTES`` or more are written once, for the
    earliest capture, of those the one with the smallest address. Captures equal in address, time and payload are one record,
    written as often as it occurs.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"record": pa.array(map(_warc_record, batch.to_pylist()), pa.binary())})

    firsts = captures(arc_files, with_block=False).filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy(
        "payload_digest").agg(F.min(F.struct("date", "url", "record_id")).alias("first"), F.count("*").alias("n"))
    records = captures(arc_files).join(firsts.filter("n > 1").drop("n"), "payload_digest", "left")
    # The line separator of Spark's text writer closes each record.
    records.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.options(**{
        "lineSep": "\r\n\r\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": RECORDS_PER_FILE}).text(out)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The head fields, in lower case, and the block of each record of a WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the line ends between records
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its head fields, and the size and digest of its full payload.

    A revisit has no payload of its own; the HTTP head it keeps tells the size.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows = []
                for head, block in warc_records(content):
                    start = _payload_start(block)
                    size, digest = len(block) - start, hashlib.sha256(memoryview(block)[start:]).hexdigest()
                    if head["warc-type"] == "revisit":
                        digest = head["warc-payload-digest"].removeprefix("sha256:")
                        size = next((int(line.split(b":")[1]) for line in block[:start].lower().split(b"\r\n")
                                     if line.startswith(b"content-length:")), None)
                    rows.append({"head": list(head.items()), "payload_bytes": size, "payload_digest": digest})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("head", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, "head map<string,string>, payload_bytes long, payload_digest string")
