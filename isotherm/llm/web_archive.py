"""Web pages as WARC records inside ZIP archives.

An archive holds ``archive/data.warc.gz``, in which every record is a gzip
member of its own, and ``indexes/records.jsonl`` with each record's place. Both
are stored uncompressed in the ZIP, so a record is read by its range alone.
Pages whose payload another page already has become revisit records: they
refer to that page's response and repeat its digest and length, not its bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import shuffle_partitions, stored
from isotherm.llm.zip_archive import ZipArchive
from isotherm.session import run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
DATE = "2024-03-04T00:00:00Z"
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GROUP_BYTES = 16_000_000


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, revisit: bool = False
) -> bytes:
    """One record. A revisit keeps the HTTP header, which tells the length of
    the payload that it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {DATE}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    ]
    if url is not None:
        # A control character would end the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of RECORDS that one record gives."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind = fields["WARC-Type"]
    return (
        _page(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        kind,
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        length,
        _page(fields.get("WARC-Refers-To")),
        payload if kind == "response" else None,
    )


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        first = next(rows, None)
        if first is None:
            return
        # Only the archive of the attempt that succeeds is listed.
        uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while first is not None:
                    page_id, url, html, refers_to, revisit = first
                    record = warc_record(page_id, url, (html or "").encode(), refers_to, revisit)
                    record = gzip.compress(record, 4, mtime=0)
                    data.write(record)
                    index.append(json.dumps({"page_id": page_id, "start": at, "length": len(record)}))
                    at += len(record)
                    first = next(rows, None)
            archive.writestr(INDEX, "\n".join(index))
        yield pa.record_batch([pa.array([uri]), pa.array([len(index)])], names=["file", "records"])

    return run


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html).

    Returns the archives written: ``file`` and ``records``. Of pages with
    equal payloads, empty ones included, the one with the least page_id is
    the response; the others revisit it. A null html is an empty payload.
    Rows that repeat both page_id and html are responses of their own, and a
    row without page_id is a response. Each task writes one archive to
    ``folder``, by default a new one in the cluster's shared folder.
    """
    spark = pages.sparkSession
    folder = folder or run_dir(spark, "web-archives")
    folder = folder if folder.startswith("file:") or "://" in folder else f"file://{folder}"
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.filter("page_id is not null").select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    digests = stored(digests, "payload-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.filter("refers_to < last")
    revisits = digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    revisits = revisits.groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("digest", "refers_to"))).alias("seen"))
    rows = pages.join(revisits, "page_id", "left").select(
        "page_id",
        "url",
        "html",
        F.when(F.col("seen").isNotNull(), F.col("seen")[F.sha1(F.col("html").cast("binary"))]).alias("refers_to"),
    )
    rows = rows.withColumn("revisit", F.col("refers_to").isNotNull())
    return stored(rows.mapInArrow(_write(folder), "file string, records long"), "archive-list")


def read_archive(uri: str) -> Iterator[tuple]:
    """Every record of an archive, by the ranges in its index."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        archive = ZipArchive(file)
        index = [json.loads(line) for line in archive.read(INDEX).decode().split("\n") if line]
        while index:
            # Records lie one after the other, so some are read at once.
            begin, n = index[0]["start"], 1
            while n < len(index) and index[n]["start"] + index[n]["length"] - begin <= _GROUP_BYTES:
                n += 1
            some, index = index[:n], index[n:]
            data = archive.read(DATA, begin, some[-1]["start"] + some[-1]["length"] - begin)
            for entry in some:
                at = entry["start"] - begin
                yield parse_record(gzip.decompress(data[at : at + entry["length"]]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.strip().split(" ")[0] for field in RECORDS.split(",")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for files in batches:
        for uri in files.column(0).to_pylist():
            rows, held = [], 0
            for record in read_archive(uri):
                rows.append(record)
                held += len(record[-1] or b"")
                if held > _GROUP_BYTES or len(rows) >= 10_000:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of listed archives. A revisit has no payload, but tells the
    digest and length of the one that it refers to."""
    n = max(1, min(files.count(), 10 * shuffle_partitions(files.sparkSession)))
    return files.select("file").repartition(n).mapInArrow(_read, RECORDS)
