"""Deterministic, sharded web archives (WARC).

The pages are cut into ranges of page_id of about equal size, from a histogram
of the ids; a range is sorted and written by one task, which starts a new file
whenever the current one has reached its compressed size. Headers and digests
are made anew from the page, nothing depends on time or on the cluster, so the
same pages give the same bytes.

Every file is written under a temporary name and renamed when it is complete.
The list of finished files is the manifest, which Spark commits as one table in
the archive's folder; readers open only what it lists, so the leftovers of lost
or repeated tasks do no harm.

A page whose payload also belongs to a page with a larger id is stored as a
revisit of that page, without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.session import checkpoint_root, materialize
from newslake.sources.tables import read_table

#: A file is closed once it has this many bytes.
FILE_BYTES = 256 << 20
#: Bytes of HTML in a shard, as long as that makes no more than MAX_SHARDS.
SHARD_BYTES, MAX_SHARDS = 16 << 20, 20_000
#: Ranges of ids that the histogram counts.
BINS = 65_536
DATE = "1970-01-01T00:00:00Z"
ID = "urn:newslake:page:"

MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit."""
    payload = (html or "").encode("utf-8", "replace")
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    sha1 = [base64.b32encode(hashlib.sha1(x).digest()).decode() for x in (payload, block)]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]')}",
             f"WARC-Payload-Digest: sha1:{sha1[0]}", f"WARC-Block-Digest: sha1:{sha1[1]}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an uncompressed archive stream; digests are checked."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if base64.b32encode(hashlib.sha1(block).digest()).decode() != headers["WARC-Block-Digest"][5:]:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        headers["Payload-Length"] = http.rpartition(b" ")[2].decode()
        yield headers, payload


class _Files:
    """Writes one shard's records to files of a limited size."""

    def __init__(self, folder: str, shard: int, file_bytes: int, attempt: int):
        self.fs, self.root = FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.attempt = shard, file_bytes, attempt
        self.count, self.out = 0, None

    def write(self, data: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.name = f"pages-{self.shard:05d}-{self.count:05d}.warc.gz"
            self.partial = f"{self.root}/{self.name}.{self.attempt}.partial"
            self.out, self.records, self.size = self.fs.open_output_stream(self.partial, compression=None), 0, 0
            self.sha256 = hashlib.sha256()
        packed = gzip.compress(data, 6, mtime=0)
        self.out.write(packed)
        self.sha256.update(packed)
        self.records += 1
        self.size += len(packed)
        if self.size >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.partial, f"{self.root}/{self.name}")
            yield self.name, self.records, self.size, self.sha256.hexdigest()
            self.out, self.count = None, self.count + 1


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """The pages with column __shard, ranges of __id of about equal size, and the number of shards."""
    low, high, total = pages.agg(F.min("__id"), F.max("__id"), F.sum(F.length("__html"))).first()
    width = ((high or 0) - (low or 0)) // BINS + 1
    place = F.coalesce(F.expr(f"(__id - {low or 0}) div {width}"), F.lit(0))
    each = max(shard_bytes, (total or 0) // MAX_SHARDS + 1)
    shards, size, shard = [], 0, 0
    for b, n in pages.groupBy(place.alias("b")).agg(F.sum(F.length("__html") + 500)).orderBy("b").toLocalIterator():
        if size and size + n > each:
            size, shard = 0, shard + 1
        size += n
        shards.append((b, shard))
    numbers = pages.sparkSession.createDataFrame(shards, "__bin long, __shard int")
    return pages.join(F.broadcast(numbers), place == F.col("__bin")).drop("__bin"), shard + 1


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, date: str = DATE) -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the manifest.

    Null HTML is an empty payload, a null url an empty target. Of pages with
    equal payloads the one with the largest id is the response. Of repeated
    rows of that page the first is. Other columns are ignored. ``folder`` must
    be new and on storage that all executors share.
    """
    spark = pages.sparkSession
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    rows = pages.select(F.col(page_id).cast("long").alias("__id"), F.col(url).alias("__url"),
                        F.coalesce(F.col(html), F.lit("")).alias("__html"))
    keyed = rows.withColumn("__sha", F.unhex(F.sha1("__html")))
    again, _folder = materialize(keyed.groupBy("__sha").agg(F.count(F.lit(1)).alias("n"), F.max("__id").alias("__top"))
                                 .where("n > 1").select(F.col("__sha").alias("__again"), "__top"), "payloads")
    placed, count = _shards(rows, shard_bytes)
    marked = (placed.withColumn("__sha", F.unhex(F.sha1("__html")))
              .join(again, F.col("__sha") == F.col("__again"), "left")
              .select("__shard", "__id", "__url", "__html", "__sha", "__top"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, before = [], None, None
        for batch in batches:
            for shard, page, target, content, sha, top in zip(*batch.columns):
                shard, page, sha, top = shard.as_py(), page.as_py(), sha.as_py(), top.as_py()
                if out is None or shard != out.shard:
                    done += out.close() if out else ()
                    out = _Files(folder, shard, file_bytes, TaskContext.get().taskAttemptId())
                first = top is None or page == top and before != (page, sha)
                before = page, sha
                done += out.write(record(page, target.as_py(), content.as_py(), None if first else top, date))
        done += out.close() if out else ()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "sha256"), d)) for d in done], pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    ordered = marked.repartitionByRange(count, "__shard").sortWithinPartitions("__shard", "__id", "__sha", "__url")
    ordered.mapInArrow(write, MANIFEST).write.json(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).json(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files that the archive's manifest lists.

    Size and digest of a payload are taken from the payload itself; for a
    revisit, which has none, from its headers.
    """
    manifest = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, payload in read_records(stream):
                        own, other = (headers.get(h, "").strip("<>").removeprefix(ID) for h in (
                            "WARC-Record-ID", "WARC-Refers-To"))
                        stored = headers["WARC-Type"] == "response"
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append({
                            "page_id": int(own) if own else None, "record_type": headers["WARC-Type"],
                            "payload_bytes": len(payload) if stored else int(headers["Payload-Length"]),
                            "payload_digest": digest if stored else headers["WARC-Payload-Digest"][5:],
                            "refers_to": int(other) if other else None})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)


def pages_archived(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages to web archives and read them back, one row a record."""
    folder = folder or f"{checkpoint_root(spark)}/newslake/warc-{uuid.uuid4().hex[:12]}"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder)
