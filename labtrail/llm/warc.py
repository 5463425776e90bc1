"""Web archives: WARC files with an index that is made first.

Writing gives one archive per partition and an index row per record: archive,
offset, length, URL, digest. Each record is compressed by itself, as the format
recommends, so that it can be read alone. Readers choose records by the index alone, sort
their byte ranges and read ranges that lie close together in one go.

A payload that occurs more than once is stored once. The record with the
largest id holds it (``response``); the others are ``revisit`` records that
refer to it. Digests are SHA-1 in base32, as the format has them.

Archives lie in a folder that all executors share. Each attempt of a task
writes a file of its own, and the index names only the files of the attempts
that were kept, so a lost executor leaves at most an unused file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import tables
from labtrail.sources import stage

INDEX = ("page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, "
         "archive string, offset long, length long")
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")
ID = "urn:page:"
# Ranges closer than this are read together, up to the second size.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
COMPRESSION = 3


def shared_file(path: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and path of a file in a shared folder, given as URI or path."""
    uri = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(uri if re.match(r"[a-z0-9]+:", uri) else f"file://{uri}")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, payload: bytes) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves out the body."""
    response = page["record_type"] == "response"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    body = http + payload if response else http
    lines = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <{ID}{page['page_id']}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{page['payload_digest']}",
             f"Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {quote(page['url'], safe=''':/?#[]@!$&'()*+,;=%''')}")
    if not response:
        lines += [f"WARC-Refers-To: <{ID}{page['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Page id, payload facts and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda field: int(n) if (n := field[len(ID) + 1:-1]) != "None" else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": sha1_base32(payload) if response else fields["WARC-Payload-Digest"].split(":")[1],
            "record_type": fields["WARC-Type"], "payload": payload if response else None,
            "refers_to": None if response else number(fields["WARC-Refers-To"])}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return
    the stored index.

    The payload is the html in UTF-8; NULL counts as empty. Payloads of fewer
    than ``min_revisit_bytes`` bytes are always stored. Of equal payloads the
    one with the largest ``page_id`` is stored; rows that repeat this id and
    the payload are stored too. NULL ids come after all others. An empty table
    gives an empty index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest, size = F.sha1(payload).alias("_sha1"), F.octet_length(payload).cast("long").alias("payload_bytes")
    # Pages with one payload meet by their ids and digests alone. The html is then
    # brought in by page, so that a frequent payload is not read by a single task.
    keyed = pages.select("page_id", digest, size).distinct()
    stored = keyed.groupBy("_sha1", "payload_bytes").agg(F.max("page_id").alias("_stored"))
    again = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("_stored"))
    decided = keyed.join(stored, ["_sha1", "payload_bytes"]).select(
        F.col("page_id").alias("_page"), F.col("_sha1").alias("_payload"), F.when(again, F.col("_stored")).alias("refers_to"),
        F.when(again, "revisit").otherwise("response").alias("record_type"))
    rows = (pages.select("page_id", "url", "html", digest, size)
            .join(decided, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_sha1") == F.col("_payload")))
            .select("page_id", "url", "payload_bytes", "_sha1", "record_type", "refers_to",
                    F.when(F.col("record_type") == "response", F.col("html")).alias("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, out, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                page["payload_digest"] = base64.b32encode(bytes.fromhex(page["_sha1"])).decode()
                data = gzip.compress(record(page, (page["html"] or "").encode()), COMPRESSION, mtime=0)
                if out is None:
                    system, path = shared_file(archive)
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(path, compression=None)  # records are compressed already
                out.write(data)
                index.append(page | {"archive": archive, "offset": at, "length": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(index, schema=schema(INDEX))
        if out is not None:
            out.close()

    return stage.stage_and_reload(rows.mapInArrow(write, INDEX), f"{folder}/index")


def schema(ddl: str) -> pa.Schema:
    """Arrow schema of a simple ``name type, ...`` list."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def read_records(selected: DataFrame) -> DataFrame:
    """The records that the index rows ``selected`` name: id, URL, type, digest
    and length of the payload, and for responses the payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group: list[tuple[str, int, int]] = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if group and (row[0] != group[0][0] or row[1] - sum(group[-1][1:]) > MAX_GAP
                              or row[1] + row[2] - group[0][1] > MAX_READ):
                    yield fetch(group)
                    group = []
                group.append(row)
            if group:
                yield fetch(group)

    def fetch(ranges: list[tuple[str, int, int]]) -> pa.RecordBatch:
        archive, first, _ = ranges[0]
        system, path = shared_file(archive)
        with system.open_input_file(path) as source:
            data = memoryview(source.read_at(sum(ranges[-1][1:]) - first, first))
        return pa.RecordBatch.from_pylist([parse(gzip.decompress(data[at - first:at - first + size])) for _, at, size in ranges],
                                          schema=schema(RECORDS))

    ordered = (selected.select("archive", "offset", "length").repartitionByRange("archive", "offset")
               .sortWithinPartitions("archive", "offset"))
    return ordered.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read every record back and say what each holds."""
    index = write_archives(tables.read(spark, tables_dir, "pages"), stage.new_work_dir(spark, "warc"))
    return read_records(index).drop("payload", "url")
