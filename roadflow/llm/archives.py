"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block that says which header lines follow: version 1 has five fields, version 2
ten. The last field is the length of the record's content. The converter makes the WARC record identifiers,
timestamps, types and digests that ARC lacks, and stores equal payloads once: later ones become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Header fields by ARC version.
ARC_FIELDS = {1: 5, 2: 10}
#: Payload bytes in one batch that a parser passes on.
_BATCH = 8 << 20


def arc_records(data: bytes) -> Iterator[tuple[str, str, str, bytes]]:
    """(uri, 14-digit date, content type, content) of each record of an ARC file, without its version block.

    Lines where a header should be but isn't are passed over, up to the next header.
    """
    at, fields = 0, ARC_FIELDS[1]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        header = data[at:end].rsplit(b" ", fields - 1)
        if data.startswith(b"filedesc://", at):
            header = data[at:end].split(b" ")
        at = end + 1
        if len(header) < 5 or not header[-1].isdigit():
            continue
        content = data[at:at + int(header[-1])]
        at += len(content)
        if header[0].startswith(b"filedesc://"):
            fields = ARC_FIELDS.get(int(content[:1]) if content[:1].isdigit() else 1, ARC_FIELDS[1])
            continue
        uri, _, date, kind = (x.decode("utf-8", "replace") for x in header[:4])
        yield uri, date, kind, content


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its blank line) and payload; records of other schemes are all payload."""
    end = content.find(b"\r\n\r\n") + 4 if content.startswith(b"HTTP/") else 0
    return (content[:end], content[end:]) if end >= 4 else (b"", content)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _unzipped(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


_ARC = {"record_id": pa.string(), "uri": pa.string(), "date": pa.string(), "content_type": pa.string(), "http": pa.binary(),
        "payload": pa.binary(), "payload_digest": pa.string()}


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(columns), columns.values())], list(columns))


def _parse_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, size = [], 0
            for n, (uri, date, kind, block) in enumerate(arc_records(_unzipped(content.as_py()))):
                http, payload = _split_http(block)
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {n} {uri}")
                rows.append((f"<urn:uuid:{name}>", uri, date, kind, http, payload, payload_digest(payload)))
                size += len(block)
                if size > _BATCH:
                    yield _batch(rows, _ARC)
                    rows, size = [], 0
            yield _batch(rows, _ARC)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under a path (plain or gzipped; a file must fit in a task's memory)."""
    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        _parse_arc, "record_id string, uri string, date string, content_type string, http binary, payload binary, payload_digest string"))


def write_warc(records: DataFrame, path: str, first_by: Column, least_bytes: int = 0) -> None:
    """Write ARC records as gzipped WARC files.

    Of records with equal payloads of at least ``least_bytes``, the smallest by ``first_by`` (then by identifier)
    is a response and the others are revisits that refer to it; smaller payloads are all responses.
    """
    sized = records.withColumn("size", F.length("payload")).withColumn("first_by", first_by)
    originals = (sized.where(F.col("size") >= least_bytes).groupBy("payload_digest", "size")
                 .agg(F.min(F.struct("first_by", "record_id")).alias("original")))
    joined = sized.join(originals, ["payload_digest", "size"], "left")
    original = F.col("original.record_id")
    revisit = F.coalesce(original != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    moment = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Target-URI", F.col("uri")), line("WARC-Date", moment),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", original), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.when(F.length("http") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # the text writer copies bytes as they are; two line ends close a WARC record
    joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")


_WARC = {"record_type": pa.string(), "record_id": pa.string(), "uri": pa.string(), "date": pa.string(),
         "refers_to_id": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64()}


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        size = int(fields["content-length"])
        yield fields, data[end + 4:end + 4 + size]
        at = data.find(b"WARC/", end + 4 + size)


def _parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in warc_records(_unzipped(content.as_py())):
                kind, digest, size = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
                if kind != "revisit":  # a revisit's payload is with the record that it refers to
                    payload = _split_http(block)[1]
                    digest, size = payload_digest(payload), len(payload)
                rows.append((kind, fields["warc-record-id"], fields.get("warc-target-uri"), fields.get("warc-date"), fields.get("warc-refers-to"), digest, size))
            yield _batch(rows, _WARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under a path, with digest and size of their payloads as found there."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _parse_warc, "record_type string, record_id string, uri string, date string, refers_to_id string, payload_digest string, payload_bytes long")


def with_originals(records: DataFrame) -> DataFrame:
    """WARC records with ``refers_to`` and ``payload_bytes`` of revisits taken from the record that each refers to."""
    originals = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), F.col("uri").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return records.join(originals, "refers_to_id", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
