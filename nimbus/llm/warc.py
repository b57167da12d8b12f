"""Write web pages as WARC archives from many tasks, and read them back.

Pages are dealt to ranges of page ids whose bounds depend on the data alone,
and sorted. Each range is written by one task into files that roll at a
compressed size. A file gets its final name when it is complete, and the
manifest, which Spark commits last, lists the files that count. A task that
runs again writes the same bytes under the same names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import fresh_dir

#: Pages with equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 32_000_000
FILE_BYTES = 8_000_000
#: Very large tables get larger ranges instead of more, so that the ranges' bounds always fit the driver.
MAX_RANGES = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The pages carry no fetch time.
DATE = "1970-01-01T00:00:00Z"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a response record, or a revisit record if ``refers_to`` names the stored page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{copy}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": _digest(payload),
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}:0>"}
    headers |= {
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Roller:
    """Writes records into files that close at a compressed size; yields a manifest row for each."""

    def __init__(self, folder: str, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.limit, self.stream, self.shard, self.part = limit, None, None, 0

    def add(self, shard: int, data: bytes) -> Iterator[tuple]:
        if self.stream and (shard != self.shard or self.size >= self.limit):
            yield self.close()
        if shard != self.shard:
            self.shard, self.part = shard, 0
        if not self.stream:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.size, self.records, self.sum = 0, 0, hashlib.sha1()
        self.stream.write(data)
        self.sum.update(data)
        self.size += len(data)
        self.records += 1

    def close(self) -> tuple:
        self.stream.close()
        name = f"pages-{self.shard:06d}-{self.part:04d}.warc.gz"
        self.store.move(self.temporary, f"{self.folder}/{name}")
        self.stream, self.part = None, self.part + 1
        return name, self.records, self.size, self.sum.hexdigest()


def _range_bounds(pages: DataFrame, rows: int, ranges: int) -> np.ndarray:
    """Page ids that split the pages into ``ranges`` of similar size, from about 50 ids a range picked by hash."""
    every = max(1, rows // (50 * ranges))
    picked = pages.filter((F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0) & F.col("page_id").isNotNull())
    ids = np.array(sorted(r[0] for r in picked.select("page_id").distinct().collect()), np.int64)
    return np.unique(ids[np.arange(1, ranges) * len(ids) // ranges]) if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    Of pages with equal payloads of 1000 bytes or more, the one with the
    largest id is stored and the others refer to it; rows that repeat this id are
    stored too. A missing ``html`` is an empty payload, a missing ``url`` is
    ``about:blank``. An empty table gives an empty manifest. ``folder`` is new
    and must be in a store that all executors reach.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sized = pages.select("page_id", "url", payload.alias("payload"))
    # Digests and sizes are stored, so that finding repeated payloads does not read the pages again.
    keys_path = fresh_dir(pages.sparkSession, "page_digests")
    sized.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).write.parquet(keys_path)
    keys = pages.sparkSession.read.parquet(keys_path)
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = min(1 + total // range_bytes, MAX_RANGES)
    bounds = _range_bounds(keys, rows, ranges)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).astype(np.int64), side="right"))

    large = keys.filter(F.col("size") >= MIN_REVISIT_BYTES)
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = (
        large.join(stored.drop("n"), "digest")
        .filter(F.col("page_id").isNull() | (F.col("page_id") < F.col("refers_to")))
        .filter("refers_to is not null")
        .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
        .distinct()
    )
    # A page's note that it is a revisit travels with the page and sorts right before it.
    notes = revisits.unionByName(
        sized.withColumns({"digest": F.sha1("payload"), "refers_to": F.lit(None).cast("long")})
    )
    dealt = (
        notes.withColumn("range", range_of("page_id"))
        .repartitionById(int(ranges), "range")
        .sortWithinPartitions("range", "page_id", "digest", F.col("payload").isNotNull(), "url")
    )

    pa_folder = folder
    fs_store, fs_path = fs.FileSystem.from_uri(folder)
    fs_store.create_dir(fs_path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, note, last, copy, done = _Roller(pa_folder, file_bytes), None, object(), 0, []
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, body, digest, refers_to, number = (column[row].as_py() for column in batch.columns)
                if body is None:
                    note = (page_id, digest, refers_to)
                    continue
                copy = copy + 1 if page_id == last else 0
                last = page_id
                target = note[2] if note and note[:2] == (page_id, digest) else None
                done += roller.add(number, record(page_id, copy, url, body, target))
        if roller.stream:
            done.append(roller.close())
        columns = list(zip(*done)) or [[], [], [], []]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "records", "bytes", "file_sha1"]
        )

    dealt.mapInArrow(write, "file string, records long, bytes long, file_sha1 string").write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The complete files of an archive folder."""
    return spark.read.parquet(f"{folder}/manifest")


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a stream of gzip members; holds one record at a time."""
    unpacker, data = zlib.decompressobj(31), b""
    pieces = []
    for chunk in chunks:
        data = chunk
        while data:
            pieces.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                head, _, rest = b"".join(pieces).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, rest[: int(headers["Content-Length"])]
                unpacker, pieces = zlib.decompressobj(31), []


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``payload``.

    Digests of stored payloads are computed anew and must equal the recorded
    ones. ``payload`` is null for revisits, and everywhere without ``payloads``.
    """
    manifest = read_manifest(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, held = [], 0
                    for headers, block in parse_records(iter(lambda: stream.read(1 << 20), b"")):
                        rows.append(_row(headers, block, payloads))
                        held += len(block)
                        if held > 8_000_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, ROW)


ROW = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_ROW_KINDS = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]


def _row(headers: dict[str, str], block: bytes, payloads: bool) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(i) if (i := headers[name].split(":")[2]) else None
    stored = headers["WARC-Type"] == "response"
    if stored and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return (
        page("WARC-Record-ID"),
        headers["WARC-Target-URI"],
        int(re.search(rb"Content-Length: (\d+)", head)[1]),
        base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(),
        headers["WARC-Type"],
        None if stored else page("WARC-Refers-To"),
        payload if stored and payloads else None,
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in ROW.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _ROW_KINDS)], names)
