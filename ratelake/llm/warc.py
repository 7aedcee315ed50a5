"""Web pages written as WARC archives, and read back.

The same pages always give the same files. Records are ordered by page_id and
cut into shards at fixed payload sizes of that order; a shard rolls over to a
next file when its compressed size passes a limit. Headers, digests and record
ids are computed from the content, never taken from a clock or a random source.

Of records with equal payloads of at least ``revisit_bytes``, the one with the
largest page_id holds the payload. The others are revisit records that point
to it and keep the HTTP header, with the payload's length, only.

Each task writes its files under temporary names and renames them when complete.
The manifest, written last, lists the files that count; an archive without one
is unfinished. A task that runs twice writes the same files again.

Odd rows: a NULL payload is written as an empty one. NULL urls become empty, NULL
ids sort first. Rows that repeat both id and payload are records of their own:
one holds the payload, the others revisit it. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.store import settled
from ratelake.sources.storage import new_run_dir

SHARD_BYTES = 32 << 20
FILE_BYTES = 4 << 20
REVISIT_BYTES = 1000
#: Pages carry no fetch time, and a clock would change the files from run to run.
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "path string, records long, bytes long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
NAMES = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
READ_AT_ONCE = 100
#: Compressed size that one task reads, about.
READ_BYTES = 8 << 20


def record_id(page_id: int | None, digest: str, place: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}:{place}').urn}>"


def as_record(page_id: int | None, url: str, digest: str, size: int, payload: bytes | None, refers_to: int | None = None, place: int = 0) -> bytes:
    """One compressed WARC/1.1 record; a revisit of page ``refers_to`` if there is no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    sha1 = lambda raw: base64.b32encode(raw).decode()
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": record_id(page_id, digest, place),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{sha1(bytes.fromhex(digest))}",
        "WARC-Block-Digest": f"sha1:{sha1(hashlib.sha1(block).digest())}",
        "X-Page-ID": "" if page_id is None else str(page_id),
    }
    if payload is None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = record_id(refers_to, digest)
        headers["X-Refers-To-Page-ID"] = str(refers_to)
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the payloads, which are shuffled twice."""
    pack = zstandard.ZstdCompressor(level=12).compress
    for batch in batches:
        payloads = pa.array([pack(p.as_py()) for p in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], payloads, batch.column(3)], names=batch.schema.names)


def _filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


class _Files:
    """The files of one shard, each complete under its name or not there at all."""

    def __init__(self, folder: str, limit: int):
        self.fs, self.folder = _filesystem(folder)
        self.fs.create_dir(self.folder, recursive=True)
        self.limit, self.out, self.done = limit, None, []

    def add(self, shard: int, record: bytes) -> None:
        if self.out is None:
            self.name = f"{self.folder}/pages-{shard:06d}-{len(self.done):04d}.warc.gz"
            self.temporary = f"{self.name}.{uuid.uuid4().hex}.tmp"
            self.out, self.records, self.size = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        self.out.write(record)
        self.records += 1
        self.size += len(record)
        if self.size >= self.limit:
            self.close()

    def close(self) -> list[tuple[str, int, int]]:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.temporary, self.name)
            self.done.append((self.name.rpartition("/")[2], self.records, self.size))
            self.out = None
        return self.done


def _shard_writer(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, files, seen, done = None, None, {}, []
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                at, page_id, url, packed, digest, size, keeper = (v.as_py() for v in row)
                if at != shard:
                    done += files.close() if files else []
                    shard, files = at, _Files(folder, file_bytes)
                seen = seen if seen.get("of") == page_id else {"of": page_id}
                place = seen[digest] = seen.get(digest, -1) + 1
                # Of rows that repeat id and payload, the first holds the payload.
                revisit = keeper is not None and (keeper != page_id or place)
                payload = None if revisit else unpack(packed)
                files.add(shard, as_record(page_id, url, digest, size, payload, keeper, place))
        done += files.close() if files else []
        columns = list(zip(*done, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array(columns[0], pa.string()), "records": pa.array(columns[1], pa.int64()), "bytes": pa.array(columns[2], pa.int64())}
        )

    return write


def _shards(sizes: DataFrame, shard_bytes: int) -> DataFrame:
    """(page_id, shard): pages in order, cut wherever another ``shard_bytes`` lie
    before them. How Spark splits the order into ranges has no effect on it."""
    ranged = sizes.repartitionByRange("page_id").withColumn("piece", F.spark_partition_id())
    ranged = settled(ranged, "page-order")
    whole = ranged.groupBy("piece").agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select("piece", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("piece").orderBy("page_id")
    before = F.sum("size").over(within) - F.col("size") + F.col("offset")
    return ranged.join(F.broadcast(offsets), "piece").select("page_id", F.floor(before / shard_bytes).cast("int").alias("shard"))


def write_archive(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES
) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files and a manifest in ``folder``,
    a new folder that all executors reach."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    known = settled(rows.groupBy("page_id", "digest").agg(F.count("*").alias("n"), F.max(F.length("payload")).cast("long").alias("size")), "payloads")
    keepers = known.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.sum("n").alias("n"))
    shards = _shards(known.groupBy("page_id").agg(F.sum(F.col("n") * F.col("size")).alias("size")), shard_bytes)
    plan = known.join(keepers.where("n > 1").select("digest", "keeper"), "digest", "left").alias("k")
    plan = plan.join(shards.alias("s"), F.expr("k.page_id <=> s.page_id")).select("k.page_id", "k.digest", "size", "keeper", "shard").alias("p")

    packed = rows.mapInArrow(_packed, rows.schema)
    placed = packed.alias("r").join(plan, F.expr("r.page_id <=> p.page_id and r.digest = p.digest"))
    placed = placed.select("shard", "r.page_id", "url", "payload", "r.digest", "size", "keeper")
    # Twice as many tasks as shards, so that a task rarely gets more than one, whatever the size.
    total = known.agg(F.sum(F.col("n") * F.col("size"))).first()[0] or 0
    ordered = placed.repartition(2 * (1 + total // shard_bytes), "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    ordered.mapInArrow(_shard_writer(folder, file_bytes), MANIFEST).write.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple]:
    """The records of one file, in order, with their digests checked."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            headers = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name.rstrip(":")] = value
            block = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            number = lambda name, headers=headers: int(headers[name]) if headers.get(name) else None
            yield number("X-Page-ID"), size, digest, headers["WARC-Type"], number("X-Refers-To-Page-ID"), headers["WARC-Target-URI"], payload


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files in the manifest: page_id, payload_bytes,
    payload_digest, record_type, refers_to, url and payload (empty for revisits,
    and for all if not ``payloads``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    records = _records(stream)
                    while some := list(islice(records, READ_AT_ONCE)):
                        columns = [list(c) for c in zip(*some, strict=True)]
                        columns[-1] = columns[-1] if payloads else [b""] * len(some)
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS, strict=True)], names=NAMES)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    tasks = 1 + (files.agg(F.sum("bytes")).first()[0] or 0) // READ_BYTES
    return files.select("path").repartition(tasks, "path").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to a new archive, read it back, and describe its records."""
    folder = new_run_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archive(spark, folder, payloads=False).drop("url", "payload")
