"""Web archives written and read by Spark tasks.

Pages are range-sorted into shards of about equal bytes, by boundaries that
depend on the pages alone.  A task writes each shard as gzipped WARC records,
starts a new file when the compressed size is reached, and moves a file to its
final name once it is complete.  Only files listed in the manifest count, so what a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import running_totals
from ..session import new_work_dir, shuffle_partitions
from .tables import add_from, map_texts, row_key, saved

#: Compressed bytes after which a new file starts.
FILE_BYTES = 64 << 20
#: Bytes of html that one task writes.
SHARD_BYTES = 1 << 27
_MANIFEST = "shard long, file string, records long, bytes long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _files(folder: str):
    """File system and path of a folder's address."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/(?!//)", "file:///", folder))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or a revisit of an equal payload, with all headers made anew."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


class _Archive:
    """One file in the making; it gets its final name when it is complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.files, base = _files(folder)
        self.shard, self.name = shard, f"{base}/pages-{shard:06d}-{number:04d}.warc.gz"
        self.part = f"{self.name}.{uuid.uuid4().hex}.part"
        self.out, self.records, self.bytes = self.files.open_output_stream(self.part, compression=None), 0, 0

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(data) + packer.flush()
        self.out.write(data)
        self.records, self.bytes = self.records + 1, self.bytes + len(data)

    def close(self) -> dict:
        from pyarrow.fs import FileType

        self.out.close()
        if self.files.get_file_info(self.name).type == FileType.NotFound:
            self.files.move(self.part, self.name)
        else:  # an earlier try of this task wrote the same bytes
            self.files.delete_file(self.part)
        return {"shard": self.shard, "file": self.name.rsplit("/", 1)[1], "records": self.records, "bytes": self.bytes}


def _write(folder: str, file_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, number, done = None, 0, []
        for batch in batches:
            columns = [batch.column(c) for c in ("shard", "page_id", "url", "html", "refers_to")]
            for row in zip(*columns, strict=True):
                shard, page_id, url, html, refers_to = (v.as_py() for v in row)
                if archive and (archive.shard != shard or archive.bytes >= file_bytes):
                    done.append(archive.close())
                    number = number + 1 if archive.shard == shard else 0
                    archive = None
                archive = archive or _Archive(folder, shard, number)
                archive.add(record(page_id, url, (html or "").encode(), refers_to, date))
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema(
            [("shard", pa.int64()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return run


def write_archives(pages: DataFrame, folder: str, least_shards: int = 1, least_bytes: int = 0,
                   file_bytes: int = FILE_BYTES, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to ``folder`` and return the manifest: ``shard, file, records, bytes``.

    ``pages`` has ``page_id``, ``url`` and ``html``, null counting as empty.  Of pages
    with equal html of at least ``least_bytes`` bytes, the one with the
    smallest page_id is stored and the others refer to it.  The same pages give the same files.
    Each row gets a record, also where its id is null or repeated; rows that share the smallest id are all stored.
    Each task writes one shard of about ``SHARD_BYTES`` of html at most, so a larger table has more shards, not larger ones;
    ``least_shards`` spreads a small table.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html")).withColumn("key", row_key("page_id", "html"))
    payload = F.coalesce("html", F.lit(""))
    about = saved(pages.select("key", "page_id", F.octet_length(payload).cast("long").alias("size"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest")), "payloads")
    equal = (about.where(F.col("size") >= least_bytes).groupBy("digest", "size")
             .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = saved(about.join(equal, ["digest", "size"]).where("not page_id <=> refers_to").select("key", "refers_to").distinct(), "revisits")
    place = F.coalesce("page_id", F.lit(-1 << 63))
    total = about.agg(F.sum(F.col("size") + 1)).first()[0] or 1
    shards = max(least_shards, -(-total // SHARD_BYTES))
    placed = running_totals(about.select(place.alias("page_id"), (F.col("size") + 1).alias("bytes")), ["page_id"], "bytes")
    first = (placed.groupBy(F.floor(F.col("cum_before") / (total / shards)).alias("shard")).agg(F.min("page_id").alias("first"))
             .orderBy("shard").select("first").toPandas()["first"].to_numpy(np.int64))  # one number per shard
    shard = F.pandas_udf(lambda ids: ids.map(lambda i: int(np.searchsorted(first, i, "right")) - 1), "long")
    files, base = _files(folder)
    files.create_dir(base, recursive=True)
    rows = add_from(pages, "key", revisits).withColumn("shard", shard(place))
    rows = rows.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "url", "html")
    return saved(map_texts(rows, _write(folder, file_bytes, date), _MANIFEST), "manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def _read(folder: str):
    number = lambda address: int(address.strip("<>").rsplit(":", 1)[1]) if address and address[-2] != ":" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _files(folder)
        names = [f.name for f in _schema()]
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{base}/{name}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    for head, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
                        if kind == "response" and (len(payload) != length or _digest(payload) != digest):
                            raise ValueError(f"{name}: the payload of {head['warc-record-id']} is damaged")
                        rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), kind, number(head.get("warc-refers-to")),
                                     length, digest, payload.decode() if kind == "response" else None))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _schema())
                            rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _schema())

    return run


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(n, kinds[t]) for n, t in (c.split() for c in _RECORDS.split(", "))])


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Records of the files that a manifest lists, payload digests verified; a revisit has no html."""
    spread = manifest.repartition(shuffle_partitions(manifest.sparkSession), "file")
    return map_texts(spread, _read(folder), _RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Write pages to a new folder of the shared work area and read the archives back."""
    spark = pages.sparkSession
    folder = new_work_dir(spark, "archives")
    return read_archives(write_archives(pages, folder, least_shards=shuffle_partitions(spark)), folder)
