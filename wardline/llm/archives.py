"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file opens with a version block that names the fields of its record
lines; each record is one such line, then as many bytes as it declares. The
converter reads both versions of the format, and gives every record what a WARC
needs: an identifier that is the same in every run, an ISO time, a record type
and a payload digest. Payloads that were stored before become revisit records.

Files are read and written by Spark on any file system. Output files are gzip
files of WARC records. Reading goes on behind damaged stretches of a file, and
``damaged_stretches`` lists them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {b"1": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"],
          b"2": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Result-code", b"Checksum", b"Location",
                 b"Offset", b"Filename", b"Archive-length"]}
BATCH_BYTES = 8 << 20
PIECE = 1 << 16
RECORDS_PER_FILE = 20_000

RECORD = "record_id string, uri string, ip string, date string, http_headers binary, payload binary, payload_digest string"
READ = ("record_id string, record_type string, uri string, date string, http_headers binary, payload binary, "
        "payload_digest string, refers_to string")


#: What a record line looks like and the opening of a gzip member, by which reading finds its way behind damage.
ARC_LINE = re.compile(rb"^(?:[A-Za-z][A-Za-z0-9+.-]*:\S*) \S+ \d{14} \S.* ?\d+\r?$", re.M)
MEMBER = b"\x1f\x8b\x08"


def unzipped(content: bytes) -> bytes:
    """The content of a gzip file with any number of members; other bytes come back as they are.

    Of a damaged or cut member, what can be read is kept, and reading goes on at the next one.
    """
    if not content.startswith(MEMBER):
        return content
    out, at = [], 0
    while at >= 0:
        member, stop = zlib.decompressobj(31), at
        try:
            while stop < len(content) and not member.eof:
                out.append(member.decompress(content[stop:stop + PIECE]))
                stop += PIECE
            at = content.find(MEMBER, min(stop, len(content)) - len(member.unused_data))
        except zlib.error:
            at = content.find(MEMBER, at + 1)
    return b"".join(out)


def arc_records(data: bytes) -> Iterator[tuple[int, dict[bytes, bytes] | None, bytes]]:
    """(place, header fields, content) of each record of an ARC file; files may be joined end to end.

    A stretch that is no record, or one that is cut short, comes without header
    fields. It ends where the next record line begins.
    """
    at, names = 0, FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].rstrip(b"\r")
        if not line:  # between records
            at = end + 1 if end >= 0 else len(data)
            continue
        opening = line.startswith(b"filedesc:")
        values = line.rsplit(b" ", 4 if opening else len(names) - 1)
        stop = end + 1 + int(values[-1]) if end >= 0 and values[-1].isdigit() else len(data) + 1
        if stop > len(data) or len(values) != (5 if opening else len(names)):
            after = ARC_LINE.search(data, end + 1) if end >= 0 else None
            stop = after.start() if after else len(data)
            yield at, None, data[at:stop]
        elif opening:
            names = FIELDS.get(data[end + 1:end + 2], FIELDS[b"1"])
        else:
            yield at, dict(zip(names, values)), data[end + 1:stop]
        at = stop


def _sha1(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the blank line behind them, and the payload; no headers if the block isn't HTTP."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end >= 4 else (b"", block)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about BATCH_BYTES."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(name, pa.binary() if kind == "binary" else pa.string())
                      for name, kind in (c.split() for c in columns.split(", "))])


def _read(spark: SparkSession, path: str, parse, columns: str) -> DataFrame:
    """Rows that ``parse`` makes of each file's content; one file at a time is held in a task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batches(parse(unzipped(content.as_py())), _schema(columns))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder, with what WARC asks for added."""
    def parse(data: bytes) -> Iterator[tuple]:
        for at, head, content in arc_records(data):
            if head is None:
                continue
            headers, payload = _split_http(content)
            url, date = head[b"URL"].decode("utf-8", "replace"), head[b"Archive-date"].decode()
            digest = _sha1(payload)
            name = f"{url} {date} {at} {digest} {_sha1(headers)}"
            iso = re.sub(r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", r"\1-\2-\3T\4:\5:\6Z", date.ljust(14, "0"))
            yield (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", url, head[b"IP-address"].decode(), iso,
                   headers, payload, digest)

    return _read(spark, path, parse, RECORD)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 1000) -> DataFrame:
    """Add record_type and refers_to.

    Of records with equal payloads of at least ``least_bytes``, the one that is
    last by ``order`` is the response and the others revisit it. Ties go to the
    larger record id. Groups are combined before they are shuffled.
    """
    rows = records.withColumn("__order", F.struct(order.alias("by"), F.col("record_id")))
    large = F.octet_length("payload") >= least_bytes
    kept = (rows.where(large).groupBy("payload_digest").agg(F.max("__order").alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select(F.col("payload_digest").alias("same"), F.col("last.record_id").alias("response")))
    found = rows.join(kept, (F.col("payload_digest") == F.col("same")) & large, "left")
    again = F.col("response").isNotNull() & (F.col("response") != F.col("record_id"))
    return found.select(*records.columns, F.when(again, "revisit").otherwise("response").alias("record_type"),
                        F.when(again, F.col("response")).alias("refers_to"))


def _warc_record(row: dict) -> bytes:
    """One record without the two line ends that close it."""
    again, is_http = row["record_type"] == "revisit", bool(row["http_headers"])
    block = row["http_headers"] + (b"" if again else row["payload"])
    head = {"WARC-Type": row["record_type"] if is_http or again else "resource", "WARC-Record-ID": row["record_id"],
            "WARC-Date": row["date"], "WARC-Target-URI": row["uri"], "WARC-IP-Address": row["ip"],
            "WARC-Payload-Digest": row["payload_digest"], "WARC-Block-Digest": _sha1(block)}
    if again:
        head |= {"WARC-Refers-To": row["refers_to"],
                 "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response" if is_http else "application/octet-stream",
             "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (as from ``mark_revisits``) as gzipped WARC files into the new folder ``path``.

    A file holds at most RECORDS_PER_FILE records, so that a reader's task stays small.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((_warc_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}),)
                    for i in range(batch.num_rows))
            yield from _batches(rows, _schema("record binary"))

    (records.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def warc_records(data: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """(place, header by lower-case names, block) of each WARC record, by declared lengths.

    A stretch that is no record, or one that is cut short, comes without a header.
    It ends where the next record begins.
    """
    at = 0
    while at < len(data):
        if data[at] in b"\r\n":  # between records
            at += 1
            continue
        end, head = data.find(b"\r\n\r\n", at), {}
        if data.startswith(b"WARC/", at) and end >= 0:
            for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
                name, _, value = line.partition(":")
                head[name.strip().lower()] = value.strip()
        length = head.get("content-length", "")
        stop = end + 4 + int(length) if length.isdecimal() else len(data) + 1
        if stop > len(data) or data[stop:stop + 2] not in (b"", b"\r\n"):
            after = data.find(b"\r\n\r\nWARC/", at)
            stop = after if after >= 0 else len(data)
            yield at, None, data[at:stop]
        else:
            yield at, head, data[end + 4:stop]
        at = stop


def _hex_digest(head: dict[str, str], payload: bytes) -> str | None:
    """A record's SHA-1 in hexadecimal: as stated, else of the payload; unknown for a revisit that states none."""
    kind, _, value = head.get("warc-payload-digest", "").partition(":")
    if kind.lower() == "sha1" and re.fullmatch("[A-Za-z2-7]{32}", value):
        return base64.b32decode(value.upper()).hex()
    if kind.lower() == "sha1" and re.fullmatch("[0-9A-Fa-f]{40}", value):
        return value.lower()
    return None if head.get("warc-type") == "revisit" else hashlib.sha1(payload).hexdigest()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, those that describe the file included.

    Revisits have no payload of their own. What a record doesn't state is null.
    """
    def parse(data: bytes) -> Iterator[tuple]:
        for _, head, block in warc_records(data):
            if head is not None:
                headers, payload = _split_http(block)
                yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-date"), headers,
                       payload, _hex_digest(head, payload), head.get("warc-refers-to"))

    return _read(spark, path, parse, READ)


def damaged_stretches(spark: SparkSession, path: str) -> DataFrame:
    """(format, place, content) of what reading had to pass over in the ARC or WARC files of a folder."""
    def parse(data: bytes) -> Iterator[tuple]:
        name, records = ("warc", warc_records) if data.startswith(b"WARC/") else ("arc", arc_records)
        return ((name, str(at), content) for at, head, content in records(data) if head is None)

    return _read(spark, path, parse, "format string, place string, content binary").withColumn("place", F.col("place").cast("long"))


def http_header(name: str, headers: str = "http_headers") -> Column:
    """The value of an HTTP header as text; empty if it isn't there."""
    return F.regexp_extract(F.col(headers).cast("string"), rf"(?i)\r\n{re.escape(name)}: *([^\r\n]*)", 1)
