"""Write web pages as WARC archives and read them back.

Pages are cut into key ranges, sorted, and written by one task per range as
files of gzip members, one per record, that roll over at a compressed size.
Range limits, record ids, dates and headers depend on the data and the
arguments alone, so a repeated run writes the same bytes.

A task writes under a temporary name and renames the finished file, which
replaces what a lost attempt left.  The manifest, written last, names the
files that count; readers start from it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.files import resolve

FILE_BYTES = 1_000_000_000
REVISIT_FROM_BYTES = 1000
SAMPLE_PER_RANGE = 20
CHUNK = 1 << 16
READ_TASKS = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records bigint, bytes bigint, sha256 string"
RECORD = "record_key string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(key: str) -> str:
    return f"<urn:page:{quote(key, safe='')}>"


def record_bytes(key: str, url: str | None, payload: bytes, size: int, digest: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit when ``refers_to`` names the page with the payload.

    A revisit keeps the HTTP header, and with it the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{quote(key, safe='')}",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Block-Digest": _sha1(block),
        **({} if refers_to is None else {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    gz = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gz.compress(text.encode() + block + b"\r\n\r\n") + gz.flush()


class _Files:
    """The archive files of one range, each renamed when it is complete."""

    def __init__(self, folder: str, part: int, limit: int) -> None:
        self.fs, self.root = resolve(folder)
        self.folder, self.part, self.limit = folder, part, limit
        self.done: list[dict] = []
        self.sink = None

    def write(self, member: bytes) -> None:
        if self.sink is None:
            self.name = f"part-{self.part:06d}-{len(self.done):04d}.warc.gz"
            self.temporary = f"{self.root}/_temporary-{self.name}-{uuid.uuid4().hex}"
            self.sink = self.fs.open_output_stream(self.temporary, compression=None)
            self.bytes = self.records = 0
            self.sum = hashlib.sha256()
        self.sink.write(member)
        self.sum.update(member)
        self.bytes += len(member)
        self.records += 1
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.sink is not None:
            self.sink.close()
            self.fs.move(self.temporary, f"{self.root}/{self.name}")
            self.done.append({"path": f"{self.folder}/{self.name}", "records": self.records, "bytes": self.bytes, "sha256": self.sum.hexdigest()})
            self.sink = None


def _writer(folder: str, limit: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        files = _Files(folder, TaskContext.get().partitionId(), limit)
        revisits: dict[bytes, str] = {}
        of = None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                name, first, url, payload, size, digest = (x.as_py() for x in row)
                if name != of:
                    of, revisits = name, {}
                if payload is None:
                    revisits[digest] = first
                else:
                    files.write(record_bytes(name, url, payload, size, digest, revisits.get(digest), date))
        files.close()
        if files.done:
            yield pa.RecordBatch.from_pylist(files.done)

    return run


def _range_limits(keys: DataFrame, ranges: int) -> np.ndarray:
    """Keys that cut ``keys`` into about equal ranges, from a sample picked by hash."""
    every = max(1, keys.count() // (SAMPLE_PER_RANGE * ranges))
    sample = sorted(r[0] for r in keys.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).where(F.col("key").isNotNull()).distinct().collect())
    return np.array([sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else [])


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", date: str = "2024-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``pages`` in the new folder ``folder`` and return its manifest.

    There is one key range per shuffle partition of the session.  Among
    equal payloads of 1000 bytes or more, the page with the largest key is a
    response and the others revisit it.  A null payload is empty, a null URL
    is replaced by the record's own name, and repeated rows are all written.
    Keys identify pages; null ones are written under an empty name.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"), F.octet_length(body).cast("bigint").alias("size"), F.unhex(F.sha1(body)).alias("digest"))
    large = rows.where(F.col("size") >= REVISIT_FROM_BYTES).select("key", "digest")
    copies = large.groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    limits = _range_limits(rows.select("key"), ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        known = keys.notna().to_numpy()
        out = np.zeros(len(keys), np.int32)
        out[known] = np.searchsorted(limits, keys[known].to_numpy(limits.dtype), "right") if len(limits) else 0
        return pd.Series(out)

    # A page's row meets the note that it is a revisit in its range, so payloads move only once.
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    notes = large.join(copies, "digest").where("key <> first").select("key", "digest", text("first").alias("first")).distinct()
    placed = (
        rows.unionByName(notes, allowMissingColumns=True)
        .withColumn("range", range_of("key"))
        .repartitionById(ranges, "range")
        .sortWithinPartitions("key", F.col("payload").isNotNull(), "digest", "url")
        .select(text("key").alias("name"), "first", "url", "payload", "size", "digest")
    )
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(fs)
    placed.mapInArrow(_writer(folder, file_bytes, date), MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")


def _members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a file, read in small parts."""
    gz, parts, data = zlib.decompressobj(31), [], stream.read(CHUNK)
    while data:
        parts.append(gz.decompress(data))
        data = gz.unused_data
        if gz.eof:
            yield b"".join(parts)
            gz, parts = zlib.decompressobj(31), []
        data = data or stream.read(CHUNK)
    if parts:
        raise ValueError("the archive ends within a record")


def parse_record(member: bytes) -> tuple[dict, bytes]:
    """The fields of one record and its payload, after checking both digests."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    if _sha1(block) != fields["WARC-Block-Digest"] or fields["WARC-Type"] == "response" and (_sha1(payload) != fields["WARC-Payload-Digest"] or size != len(payload)):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: unquote(name[len("<urn:page:") : -1])
    return {
        "record_key": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": page(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None, "payload_bytes": size,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
    }, payload


def _reader(with_payload: bool, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, name = resolve(path)
                rows, size = [], 0
                with fs.open_input_stream(name, compression=None) as stream:
                    for member in _members(stream):
                        row, payload = parse_record(member)
                        rows.append(row | ({"payload": payload} if with_payload else {}))
                        size += len(payload) * with_payload + 500
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archive that ``write_warc`` left in ``folder``.

    Digests are checked.  Revisits have the length and digest of the full
    payload, which itself is with the response they refer to.
    """
    ship_package(spark)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest").select("path")
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = RECORD + (", payload binary" if with_payload else "")
    arrow = pa.schema([(n, kinds[t]) for n, t in (f.split() for f in schema.split(", "))])
    # A fixed number of tasks: by size, the list of paths would be merged into one.
    return files.repartition(max(1, min(files.count(), READ_TASKS))).mapInArrow(_reader(with_payload, arrow), schema)
