"""Converts legacy ARC web archives to WARC.

An ARC file opens with a record that states the format version and names the
fields of every later header line; a header's last field is the length of the
record's content.  From these the converter makes what WARC asks for and ARC
lacks: record identifiers (the same on every run), ISO timestamps, record types
and payload digests.  Of records with equal payloads the first is a response,
later ones are revisits that refer to it and leave the payload out.

Files are read whole by one task each, plain or gzip; records leave it one
small batch at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
EMPTY_DATE = "1970-01-01T00:00:00Z"
ARC_SCHEMA = ("file string, number long, version string, url string, ip string, date string, content_type string, "
              "head binary, payload binary, payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_type string, record_id string, refers_to string, url string, date string, head string, "
               "payload_bytes long, payload_digest string")


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its blank line, and the payload; other blocks are payload alone."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(block.find(x), len(x)) for x in (b"\r\n\r\n", b"\n\n") if x in block]
    cut = sum(min(ends)) if ends else len(block)
    return block[:cut], block[cut:]


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """Records of an ARC file, the opening one included.  Raises ValueError where
    a header line or a declared length does not fit the file."""
    stream, fields, version, number = _open(content), None, "", 0
    while line := stream.readline():
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", (len(fields) if fields else 5) - 1)
        try:
            size = int(parts[-1])
            block = stream.read(size)
            if len(block) != size or size < 0 or len(parts) != len(fields or parts):
                raise ValueError
        except ValueError:
            raise ValueError(f"{name}: record {number} has a broken header or length: {line[:200]!r}") from None
        if fields is None:
            about = block.decode("utf-8", "replace").split("\n")
            version = about[0].split(" ")[0]
            fields = about[1].strip().lower().split(" ")
            row = dict(zip(["url", "ip-address", "archive-date", "content-type"], parts))
        else:
            row = dict(zip(fields, parts))
        text = {k: v.decode("utf-8", "replace") for k, v in row.items()}
        head, payload = _split_http(block)
        yield {"file": name, "number": number, "version": version, "url": text.get("url"), "ip": text.get("ip-address"),
               "date": text.get("archive-date"), "content_type": text.get("content-type"), "head": head, "payload": payload,
               "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
        number += 1


def _parsed(files: DataFrame, parse, schema: str, drop_payload: bool = False) -> DataFrame:
    spark = files.sparkSession
    arrow = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string()))
                       for f in spark.createDataFrame([], schema).schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for row in parse(path, content.as_py()):
                    if drop_payload:
                        row["payload"] = None
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > BATCH_BYTES or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.where("length > 0").select("path", "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the ARC files below ``path``; ``payloads=False`` leaves the payloads out."""
    return _parsed(spark.read.format("binaryFile").load(path), parse_arc, ARC_SCHEMA, not payloads)


def _record_id() -> Column:
    h = F.sha2(F.concat_ws("\n", "file", F.col("number").cast("string"), "url", "date"), 256)
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, work_path: str, first_by: Column | None = None) -> None:
    """Writes the records of all ARC files below ``arc_path`` as gzipped WARC files.

    Of equal payloads, the record with the smallest ``first_by`` is the response
    (by default the earliest, then by file and place).  ``work_path`` takes the
    table of payloads that occur more than once.
    """
    order = F.struct("date", "file", "number") if first_by is None else F.struct(first_by, "file", "number")
    is_page = F.octet_length("head") > 0
    seen = (read_arc(spark, arc_path, payloads=False).where(is_page)
            .select("payload_digest", F.struct(order.alias("order"), _record_id().alias("id")).alias("own")))
    (seen.groupBy("payload_digest").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
     .select("payload_digest", F.col("first.id").alias("first_id")).write.parquet(work_path))
    records = read_arc(spark, arc_path).withColumn("id", _record_id())
    records = records.join(spark.read.parquet(work_path), "payload_digest", "left")
    again = is_page & F.col("first_id").isNotNull() & (F.col("first_id") != F.col("id"))
    kind = (F.when(F.col("number") == 0, "warcinfo").when(again, "revisit").when(is_page, "response").otherwise("resource"))
    stamp = F.try_to_timestamp(F.rpad(F.col("date"), 14, "0"), F.lit("yyyyMMddHHmmss"))
    block = F.concat(F.col("head").cast("string"), F.when(again, "").otherwise(F.col("payload").cast("string")))
    mime = F.when(is_page, "application/http; msgtype=response").otherwise(F.col("content_type"))
    lines = {
        "WARC-Type": kind, "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.coalesce(F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(EMPTY_DATE)),
        "WARC-Target-URI": F.when(F.col("number") > 0, F.col("url")), "WARC-IP-Address": F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$"), F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Payload-Length": F.col("payload_bytes").cast("string"), "WARC-Refers-To": F.when(again, F.col("first_id")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": mime, "Content-Length": F.octet_length("block").cast("string"),
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()])
    # The writer ends each record with the last line feed.
    (records.withColumn("block", block).select(F.concat(head, F.lit("\r\n\r\n"), "block", F.lit("\r\n\r")))
     .write.option("compression", "gzip").text(warc_path))


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """Records of a WARC file.  A payload that is there is measured and digested anew."""
    stream = _open(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: expected a record, found {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = _split_http(stream.read(int(fields["content-length"])))
        revisit = fields["warc-type"] == "revisit"
        yield {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to"),
               "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "head": head.decode("utf-8", "replace"),
               "payload_bytes": int(fields["warc-payload-length"]) if revisit else len(payload),
               "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files below ``path``, without payloads."""
    return _parsed(spark.read.format("binaryFile").load(path), parse_warc, WARC_SCHEMA)
