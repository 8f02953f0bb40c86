"""Web archives: read legacy ARC files, convert their records to WARC, write and read WARC files.

An ARC file says in its version block which fields its header lines have: five in version 1, ten in
version 2. Each record's content has exactly the length that its header line declares. WARC wants more
than ARC has, so record identifiers, dates, types and digests are derived from what is there; the same
archive always gives the same identifiers, which makes a repeated task harmless.

Files may be compressed with gzip. Each is read whole by one task, so they should stay within some hundred megabytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.reductions import key_filter, passing
from loansentry.llm.tables import stored

GZIP = b"\x1f\x8b"
BATCH_BYTES = 1 << 23
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_type string, record_id string, target_uri string, ip string, warc_date string, content_type string, payload_digest string, payload_bytes long"
ARC_SCHEMA = f"{RECORD}, http_header binary, block binary"
WARC_SCHEMA = f"{RECORD}, refers_to string, refers_to_uri string, block binary"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file as WARC fields; version blocks and empty lines between records are skipped."""
    at, version = 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if not line:
            at += 1
            continue
        fields = line.decode("utf-8", "replace").split(" ")
        if line.startswith(b"filedesc:"):
            # The version block has the length of its own header line; its first word is the version.
            length = int(fields[-1])
            version = int(content[end + 1 : end + 1 + length].split(b" ", 1)[0])
            at = end + 1 + length
            continue
        if end < 0 or len(fields) != (5 if version == 1 else 10):
            raise ValueError(f"not an ARC {version} header line at byte {at}: {line[:200]!r}")
        uri, ip, date, kind, length = *fields[:4], int(fields[-1])
        block = content[end + 1 : end + 1 + length]
        if len(block) < length:
            raise ValueError(f"the record at byte {at} declares {length} bytes; {len(block)} are left")
        at = end + 1 + length
        http = uri.startswith(("http://", "https://")) and block.startswith(b"HTTP/")
        cut = block.find(b"\r\n\r\n") + 4 if http else 0
        header, payload = (block[:cut], block[cut:]) if cut >= 4 else (b"", block)
        digest = _digest(payload)
        date = date.ljust(14, "0")
        yield {
            "record_type": "response" if http else "resource",
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {digest}')}",
            "target_uri": uri,
            "ip": ip,
            "warc_date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "content_type": "application/http; msgtype=response" if http else kind,
            "payload_digest": digest,
            "payload_bytes": len(payload),
            "http_header": header,
            "block": block,
        }


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file. Digests and lengths of payloads that are there are measured anew."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines[1:])}
        length = int(fields["content-length"])
        block = content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4
        digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["payload-length"])
        if fields["warc-type"] != "revisit":
            payload = block[block.index(b"\r\n\r\n") + 4 :] if fields["content-type"].startswith("application/http") else block
            if _digest(payload) != digest:
                raise ValueError(f"{fields['warc-record-id']} is damaged: its payload has another digest")
            size = len(payload)
        yield {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields["warc-target-uri"],
            "ip": fields["warc-ip-address"],
            "warc_date": fields["warc-date"],
            "content_type": fields["content-type"],
            "payload_digest": digest,
            "payload_bytes": size,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "refers_to_uri": fields.get("warc-refers-to-target-uri"),
            "block": block,
        }


def _read(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[dict]], schema: str) -> DataFrame:
    names = [x.split()[0] for x in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"payload_bytes": pa.int64(), "block": pa.binary(), "http_header": pa.binary()}
        kinds = pa.schema([(n, types.get(n, pa.string())) for n in names])
        for batch in batches:
            for content in batch["content"]:
                rows, size, data = [], 0, content.as_py()
                for record in parse(gzip.decompress(data) if data.startswith(GZIP) else data):
                    rows.append(record)
                    size += len(record["block"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files of a folder, with the fields that WARC needs."""
    return _read(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files of a folder."""
    return _read(spark, path, warc_records, WARC_SCHEMA)


def write_warc(records: DataFrame, path: str, rank: Column, records_per_file: int = 1000) -> None:
    """Write records as of `read_arc` to gzipped WARC files under `path`, equal payloads once.

    Of the records with equal payloads the one of the highest rank keeps its payload (all of them, if several
    have that rank); the others become revisits that refer to it and keep the HTTP header only.
    A null rank is the lowest. Repeated records are written as often as they come; without records there are no files to read.

    Who refers to whom is decided on digests alone. Only records whose payload may be a repeated one are shuffled.
    """
    ranked = records.withColumn("rank", F.coalesce(rank.cast("long"), F.lit(-(1 << 63))))
    original = F.max_by(F.struct("record_id", "target_uri", "warc_date"), F.struct("rank", "record_id"))
    originals = ranked.groupBy(F.col("payload_digest").alias("digest")).agg(F.min("rank").alias("bottom"), F.max("rank").alias("top"), original.alias("original"))
    originals = stored(originals.where("bottom < top").select("digest", "top", "original"), "originals")
    shared = records.sparkSession.sparkContext.broadcast(key_filter(originals.select(F.xxhash64("digest").alias("key"))))

    @F.pandas_udf("boolean")
    def may_repeat(keys: pd.Series) -> pd.Series:
        return pd.Series(passing(shared.value, keys.to_numpy()))

    repeats = may_repeat(F.xxhash64("payload_digest"))
    alone = ranked.where(~repeats).withColumns({c: F.lit(None).cast(originals.schema[c].dataType) for c in originals.columns})
    both = alone.unionByName(ranked.where(repeats).join(originals, F.col("payload_digest") == F.col("digest"), "left"))
    again = F.coalesce(F.col("rank") < F.col("top"), F.lit(False))
    block = F.when(again, F.col("http_header")).otherwise(F.col("block"))
    fields = {
        "WARC-Type": F.when(again, F.lit("revisit")).otherwise(F.col("record_type")),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Profile": F.when(again, F.lit(IDENTICAL)),
        "WARC-Refers-To": F.when(again, F.concat(F.lit("<"), F.col("original.record_id"), F.lit(">"))),
        "WARC-Refers-To-Target-URI": F.when(again, F.col("original.target_uri")),
        "WARC-Refers-To-Date": F.when(again, F.col("original.warc_date")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "Payload-Length": F.col("payload_bytes").cast("string"),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()], F.lit("\r\n"))
    # Two line ends close each record, which is what the text writer puts after each row.
    record = F.concat(header.cast("binary"), block).cast("string")
    both.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(path)
