"""WARC archives with an index: write records, note where each lies, and read chosen ones in few, long reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged

INDEX = "file string, offset bigint, length bigint, page_id bigint, url string, digest string"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"
READ_GAP = 64 << 10  # bytes between two records that one read passes over
READ_BYTES = 8 << 20
SPLIT_BYTES = 4 << 20  # part of an archive that one group of reads covers
TASK_BYTES = 16 << 20  # of records that one task reads, about
DATE = "1970-01-01T00:00:00Z"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Hadoop's names for S3 are known by the plain one here."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^(file:)?/+", "file:///", uri)))


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record. A revisit leaves out the payload and names the record that has it."""
    body = payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE, "WARC-Target-URI": re.sub(r"[\r\n]", "", url),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "text/html", "Content-Length": len(body)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n", 5, mtime=0)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """One archive for each task; a task that runs again writes another, and the index names only the one that counts."""
    store, path = _store(folder)
    name, at, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
    for batch in batches:
        rows = []
        for row in (x for k in range(0, batch.num_rows, 256) for x in batch.slice(k, 256).to_pylist()):
            payload = (row["html"] or "").encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            record = _record(row["id"], row["url"] or "", payload, digest, row["refers_to"])
            out = out or store.open_output_stream(name, compression=None)
            out.write(record)
            rows.append({"file": name, "offset": at, "length": len(record), "page_id": row["id"], "url": row["url"], "digest": digest})
            at += len(record)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
    if out:
        out.close()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record for each page into archives in ``folder``, and return their index.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id keeps the payload and the others refer to it. A null payload counts as empty,
    a null URL stays null in the index. A page without an id keeps its payload. Repeated rows
    each get a record. ``folder`` must be one that all executors reach.

    Returns ``file``, ``offset``, ``length``, ``page_id``, ``url`` and ``digest`` of each record.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("sha1"))
    kept = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("sha1").agg(F.max("id").alias("kept"))
    joined = rows.join(kept, "sha1", "left").select(
        "id", "url", "html", F.when(F.col("kept") != F.col("id"), F.col("kept")).alias("refers_to"))
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    return staged(joined.mapInArrow(lambda batches: _write(batches, folder), INDEX), "index")


def _parsed(data: bytes) -> dict:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:"):-1]) else None
    payload = rest[:int(fields["Content-Length"])]
    full = fields["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else fields["WARC-Payload-Digest"][5:]
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": payload,
            "payload_bytes": len(payload) if full else int(fields["WARC-Payload-Length"]), "payload_digest": digest}


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Records at sorted places; neighbours share one read."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    store, _ = _store(folder)
    for batch in batches:
        places = list(zip(*(batch.column(name).to_pylist() for name in ("file", "offset", "length")), strict=True))
        while places:
            file, start, length = places[0]
            end, n = start + length, 1
            while (n < len(places) and places[n][0] == file and places[n][1] - end <= READ_GAP
                   and places[n][1] + places[n][2] - start <= READ_BYTES):
                end, n = places[n][1] + places[n][2], n + 1
            with store.open_input_file(file) as archive:
                data = archive.read_at(end - start, start)
            for k in range(0, n, 64):
                yield pa.RecordBatch.from_pylist([_parsed(data[at - start:at - start + size]) for _, at, size in places[k:min(n, k + 64)]],
                                                 schema=schema)
            places = places[n:]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, whole or a selection of it, from the archives in ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (empty for
    revisits), and ``payload_bytes`` and ``payload_digest`` of the full payload.
    """
    part = F.floor(F.col("offset") / SPLIT_BYTES)
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES  # a number, so that the small index isn't read in one task
    return (index.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")
            .mapInArrow(lambda batches: _read(batches, folder), RECORDS))
