"""Web archives: convert legacy ARC files to WARC and read WARC files.

Archives are written with Spark's text writer: the two line breaks that close
a WARC record are its line separator, so any file system that Spark can write
holds them, and a lost task's file is written again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm.common import written
from forgelake.session import scratch_path

#: Fields of a record line by the version in a file's first record; only the URL may hold spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
BATCH_BYTES = 8 << 20
_CONTENT_TYPE = re.compile(rb"^content-type:\s*([^\r\n;]+)", re.I | re.M)
CAPTURE = ("url string, ip string, date string, mime string, http binary, payload binary, payload_bytes long, "
           "digest string, record_id string")


class BadArchive(ValueError):
    """An archive whose lines or declared lengths do not fit."""


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _body(stream, length: int, where: str) -> bytes:
    body = stream.read(length)
    if len(body) < length:
        raise BadArchive(f"{where}: a record declares {length} bytes, {len(body)} are left")
    return body


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; content that is none has an empty header."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    header, blank, payload = content.partition(b"\r\n\r\n")
    if not blank:
        header, blank, payload = content.partition(b"\n\n")
    return header + blank, payload


def arc_records(content: bytes, where: str) -> Iterator[dict]:
    """Records of an ARC file of version 1 or 2, plain or gzip; raises ``BadArchive`` rather than skip any."""
    stream, fields = _opened(content), None
    while line := stream.readline():
        if not line.strip():
            continue
        if fields is None:
            # The first record describes the file; its second line starts with the version.
            if not line.startswith(b"filedesc:"):
                raise BadArchive(f"{where}: no file description")
            length = line.rsplit(b" ", 1)[-1]
            body = _body(stream, int(length), where)
            fields = ARC_FIELDS.get(body[:1])
            if fields is None:
                raise BadArchive(f"{where}: unknown version {body[:1]!r}")
            continue
        values = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit():
            raise BadArchive(f"{where}: not a record line: {line[:80]!r}")
        record = dict(zip(fields, (v.decode("utf-8", "replace") for v in values), strict=True))
        yield record | {"content": _body(stream, int(values[-1]), where)}


def _capture(record: dict, where: str, number: int, payloads: bool) -> tuple:
    http, payload = split_http(record["content"])
    digest = hashlib.sha256(payload).hexdigest()
    mime = record["mime"]
    if mime in ("no-type", "-") and (declared := _CONTENT_TYPE.search(http)):
        mime = declared[1].decode("latin-1").strip()
    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{where} {number} {record['url']} {record['date']} {digest}")
    return (record["url"], record["ip"], record["date"], mime, http, payload if payloads else None, len(payload), digest, f"<urn:uuid:{own}>")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Captures in the ARC files of a folder; ids depend on file name and place, so a rerun gives the same.

    One task holds one file at a time.  Without ``payloads`` that column is null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CAPTURE.split(", ")]
        kinds = [pa.string()] * 4 + [pa.binary()] * 2 + [pa.int64()] + [pa.string()] * 2

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                where, rows, size = name.as_py().rsplit("/", 1)[-1], [], 0
                for number, record in enumerate(arc_records(content.as_py(), where)):
                    rows.append(_capture(record, where, number, payloads))
                    size += len(record["content"])
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, CAPTURE)


def _warc_date(date: str) -> str:
    d = (date or "").ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(url, ip, date, mime, http, payload, digest, record_id, first_id, first_url, first_date) -> bytes:
    """One record without the line breaks that close it; with a ``first_id`` a revisit, which keeps only the HTTP header."""
    kind, block = ("revisit", http) if first_id else ("response", http + payload)
    if not http and not first_id:
        kind = "resource"
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", _warc_date(date)), ("WARC-Target-URI", url),
            ("WARC-IP-Address", ip), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}")]
    if first_id:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", first_id), ("WARC-Refers-To-Target-URI", first_url), ("WARC-Refers-To-Date", _warc_date(first_date))]
    head += [("Content-Type", "application/http;msgtype=response" if http else mime), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str | None = None, least_bytes: int = 100) -> str:
    """Convert every record of the ARC files to WARC 1.1 (gzip) and return the folder written.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the
    earliest (then the smallest record id) keeps its payload and the others
    become revisits of it.  A malformed archive fails the job.
    """
    warc_path = warc_path or scratch_path(spark, "warc")
    known = written(read_arc(spark, arc_path, payloads=False).select("digest", "date", "record_id", "url", "payload_bytes"), "captures")
    firsts = (known.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
              .agg(F.min(F.struct("date", "record_id", "url")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    again = (known.select("digest", "record_id").join(firsts, "digest").where("record_id <> first.record_id")
             .select("record_id", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"),
                     F.col("first.date").alias("first_date")))
    captures = read_arc(spark, arc_path).join(written(again, "revisits"), "record_id", "left")
    columns = ["url", "ip", "date", "mime", "http", "payload", "digest", "record_id", "first_id", "first_url", "first_date"]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = b"software: forgelake\r\nformat: WARC File Format 1.1\r\n"
        value = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:%s>\r\nContent-Type: application/warc-fields\r\nContent-Length: %d\r\n\r\n%s"
        first = [value % (str(uuid.uuid4()).encode(), len(info), info)]
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in columns), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([*first, *(warc_record(*r) for r in rows)], pa.binary())], ["value"])
            first = []

    (captures.select(columns).mapInArrow(render, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path))
    return warc_path


def warc_records(content: bytes, where: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record, by declared lengths."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise BadArchive(f"{where}: not a record: {line[:80]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        yield head, _body(stream, int(head["content-length"]), where)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Captures in the WARC files of a folder, without file descriptions.

    Columns: ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to_id``,
    ``http`` (header text), ``digest`` (hex; computed where the record holds the
    payload) and ``payload`` (null for revisits, or without ``payloads``).
    """
    names = ["record_id", "record_type", "url", "date", "refers_to_id", "http", "digest", "payload"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for head, block in warc_records(content.as_py(), name.as_py()):
                    kind = head["warc-type"]
                    if kind not in ("response", "resource", "revisit"):
                        continue
                    http, payload = split_http(block)
                    digest = head.get("warc-payload-digest", "").rpartition(":")[2] if kind == "revisit" else hashlib.sha256(payload).hexdigest()
                    kept = payload if payloads and kind != "revisit" else None
                    rows.append((head["warc-record-id"], kind, head.get("warc-target-uri"), head.get("warc-date"),
                                 head.get("warc-refers-to"), http.decode("latin-1"), digest, kept))
                    size += len(kept or b"") + 500
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        parse, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))
