"""WARC archives of web pages: written with an index, read back by byte ranges.

Each task writes its records to files of its own, one gzip member per record, and returns their
index rows: file, offset, length, URL and digest.  The index lists only files of tasks that
succeeded, so a repeated task leaves nothing twice.  Readers sort the index rows they want and fetch
neighbouring records with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.session import new_run_dir, stored
from trendstream.sources.tables import read_table

FILE_BYTES = 1 << 30
# Records that lie this close are read together, in reads of bounded length.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
# Archived bytes that one task reads.
TASK_BYTES = 8 << 20

_INDEX = "record_id string, url string, digest string, record_type string, " \
         "file string, offset long, length long"
_RECORD = "record_id string, url string, record_type string, refers_to string, digest string, " \
          "payload_bytes long, payload binary"


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder that all executors reach, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    if "://" not in folder:
        return pa.fs.LocalFileSystem(), folder
    # Spark's names for S3 are not known outside Hadoop.
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
            date: str) -> bytes:
    """One record as a gzip member; a revisit has the HTTP headers of its response only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
            b"Content-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")
    if refers_to:
        head["WARC-Refers-To"] = f"<{refers_to}>"
        head["WARC-Profile"] = \
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    else:
        block += payload
    head["Content-Length"] = str(len(block))
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)
    return {k.lower(): v for k, v in pairs}


def _parsed(member: bytes, with_payload: bool) -> dict:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = rest[:int(head["content-length"])].partition(b"\r\n\r\n")
    response = head["warc-type"] == "response"
    return {"record_id": head["warc-record-id"].strip("<>"), "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "digest": _digest(payload) if response
            else head["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if response
            else int(_headers(http)["content-length"]),
            "payload": payload if response and with_payload else None}


def write_archive(records: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``records`` (``id, url, payload``) as WARC files under a new folder; return their index.

    Of records with equal payloads of ``min_revisit_bytes`` or more, the one with the smallest
    id is a response and the others are revisits of it; shorter payloads are all
    responses.  ``record_id`` in the index is ``urn:record:<id>``.

    A null payload counts as empty; a null URL is left out.  A row without id gets a random
    record id and is a revisit only where another row has its payload and an id.  Rows with equal ids and payloads
    are all written, as the same record type.
    """
    rows = records.select("id", "url", F.coalesce(F.col("payload").cast("binary"),
                                                  F.lit(b"")).alias("payload"))
    keyed = rows.withColumn("sha1", F.sha1("payload"))
    repeated = stored(
        keyed.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
        "repeated-payloads")
    rows = keyed.join(repeated, "sha1", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload",
        F.when(F.col("id").isNull() | (F.col("id") != F.col("first")),
               F.col("first").cast("string")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, path = _store(folder)
        system.create_dir(path, recursive=True)
        out, name, at = None, None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                record_id = f"urn:uuid:{uuid.uuid4()}" if row["id"] is None \
                    else f"urn:record:{row['id']}"
                refers_to = row["refers_to"] and f"urn:record:{row['refers_to']}"
                digest = _digest(row["payload"])
                member = _record(record_id, row["url"], row["payload"], digest, refers_to, date)
                out.write(member)
                index.append((record_id, row["url"], digest, "revisit" if refers_to else "response",
                              name, at, len(member)))
                at += len(member)
            yield _batch(index, _INDEX)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, _INDEX), "warc-index")


def _batch(rows: list, ddl: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
        [name for name, _ in fields])


def read_archive(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the given index rows: ``record_id, url, record_type, refers_to, digest,
    payload_bytes, payload``.

    Digest and length are those of the full payload, computed from what was read; a
    revisit has them from its headers, and no payload.
    """
    def read(batches):
        system, path = _store(folder)
        name, source = None, None

        def fetch(group):
            start = group[0][1]
            data = source.read_at(group[-1][1] + group[-1][2] - start, start)
            found = [_parsed(data[at - start:at - start + n], with_payload) for _, at, n in group]
            return _batch([tuple(r.values()) for r in found], _RECORD)

        group = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                end = group[-1][1] + group[-1][2] if group else 0
                if group and (row[0] != name or row[1] - end > GAP_BYTES
                              or row[1] + row[2] - group[0][1] > READ_BYTES):
                    yield fetch(group)
                    group = []
                if row[0] != name:
                    if source is not None:
                        source.close()
                    name, source = row[0], system.open_input_file(f"{path}/{row[0]}")
                group.append(row)
        if group:
            yield fetch(group)

    # By the records' bytes: the index itself is small whatever it points to.
    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.select("file", "offset", "length")
            .repartitionByRange(size // TASK_BYTES + 1, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived and read back: length and digest of its payload, and how it is stored."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_run_dir(spark, "warc")
    index = write_archive(pages.select(F.col("page_id").alias("id"), "url",
                                       F.col("html").alias("payload")), folder)

    def page(record):
        return F.regexp_extract(record, r"^urn:record:(-?\d+)$", 1).try_cast("long")

    return read_archive(index, folder, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.col("digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
