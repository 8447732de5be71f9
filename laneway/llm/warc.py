"""Web pages in WARC archives: a deterministic sharded writer and a reader.

Pages are dealt out to shards by ranges of page_id and written in order, so the same pages always
give the same files.  A shard rolls to a new file when its compressed size reaches a limit.  Every
file is written under a temporary name and renamed when complete; a task that runs again writes the
same bytes to the same name.  The archive counts as committed once its manifest exists, and readers
open only files the manifest lists.

A page whose payload equals that of a page with a smaller id is stored as a revisit of it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches, share_package, spread_join

#: Compressed bytes after which a file ends, and payload bytes in a shard, about.
FILE_BYTES = 32 << 20
SHARD_BYTES = 128 << 20

#: Ids that the shard borders are chosen from, about.
BORDER_SAMPLE = 20_000

DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST_SCHEMA = "shard int, file string, records long, bytes long"
RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload string"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record, with its headers and digests computed anew."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ShardWriter:
    """Writes one shard's records, each compressed on its own, to files of bounded size."""

    def __init__(self, folder: str, shard: int, limit: int) -> None:
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.limit = shard, limit
        self.number, self.out, self.done = 0, None, []

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.path}/_temporary/{uuid.uuid4().hex}"
            self.out, self.records, self.bytes = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"part-{self.shard:06}-{self.number:05}.warc.gz"
            self.store.move(self.temporary, f"{self.path}/{name}")
            self.done.append((self.shard, name, self.records, self.bytes))
            self.number, self.out = self.number + 1, None


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a smaller id has too: page_id, digest and refers_to."""
    payloads = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    repeated = firsts.where(F.col("refers_to") < F.col("last")).drop("last")
    return spread_join(payloads, repeated, "digest", by="page_id").where("page_id > refers_to").distinct()


def borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page_id of every shard but the first.  Depends on the pages alone."""
    total, count = pages.agg(F.sum(F.octet_length("html")), F.count("*")).first()
    shards = -(-(total or 0) // shard_bytes)
    if shards < 2:
        return np.zeros(0, np.int64)
    place = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / (1 << 30)
    sample = pages.select("page_id").where(place < max(BORDER_SAMPLE, 20 * shards) / count).where("page_id is not null")
    ids = np.sort(sample.toPandas()["page_id"].to_numpy(np.int64))  # BORDER_SAMPLE ids, about
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write_archive(
    pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Writes pages (page_id, url, html) below ``folder``, a path all executors share; returns the manifest.

    Null pages are written as empty ones.  Repeated rows with one id are written as often as they
    occur, in the order of their payloads.
    """
    spark = pages.sparkSession
    share_package(spark)
    splits = spark.sparkContext.broadcast(borders(pages, shard_bytes))

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splits.value, ids.fillna(0).astype("int64"), "right").astype("int32"))

    # A revisit's target travels as a row of its own that sorts just before the page.
    html = F.coalesce("html", F.lit(""))
    content = pages.select("page_id", F.sha1(html).alias("digest"), F.lit(None).cast("long").alias("refers_to"), "url", html.alias("html"))
    targets = revisits(pages).select("page_id", "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = content.unionByName(targets).withColumn("shard", shard_of("page_id"))
    rows = rows.repartitionById(len(splits.value) + 1, "shard").sortWithinPartitions(
        "shard", "page_id", "digest", F.col("refers_to").isNull(), "url"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done, target = None, [], (None, None, None)
        for batch in batches:
            for k in range(batch.num_rows):
                page, key, refers_to, url, html, shard = (column[k].as_py() for column in batch.columns)
                if refers_to is not None:
                    target = (page, key, refers_to)
                    continue
                if writer is None or writer.shard != shard:
                    if writer:
                        writer.close()
                        done += writer.done
                    writer = ShardWriter(folder, shard, file_bytes)
                writer.add(record(page, url, html.encode(), target[2] if target[:2] == (page, key) else None))
        if writer:
            writer.close()
            done += writer.done
        columns = list(zip(*done)) or [()] * 4
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, kinds)], ["shard", "file", "records", "bytes"]
        )

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/_temporary")
    map_batches(rows, write, MANIFEST_SCHEMA).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def members(data: bytes) -> Iterator[bytes]:
    """The separately compressed members of a gzip file."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof and at < len(view):
            parts.append(unpacker.decompress(view[at : at + 8192]))
            at += 8192
        at = min(at, len(view)) - len(unpacker.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> tuple:
    """The fields of ``RECORDS_SCHEMA`` of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    if kind == "response":
        size, code, text = len(payload), digest(payload), payload.decode("utf-8", "replace")
    else:
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        code, text = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return number("WARC-Record-ID"), size, code, kind, number("WARC-Refers-To"), fields["WARC-Target-URI"], text


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the archive's manifest; revisits have no payload of their own."""
    listed = spark.read.parquet(f"{folder}/_manifest").select("file")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    files = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(listed, "file", "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for value in batch.column(0):
                rows = []
                for data in members(value.as_buffer()):
                    rows.append(parse(data))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return map_batches(files.select("content"), read, RECORDS_SCHEMA)
