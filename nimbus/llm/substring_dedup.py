"""Remove long strings that already occurred earlier in the corpus, byte for byte.

Sorting every suffix of a corpus is out of reach, and almost all of them occur
once. So the work is split by content:

1. Texts are packed into blocks. In every window of ``LENGTH`` bytes the
   ``GRAM``-byte string with the smallest hash is an anchor; equal windows have
   equal anchors. Anchors that occur once cannot lie in a repeated window.
2. The bytes around each repeated anchor are one shard entry. Entries of all
   blocks that share an anchor meet in one bucket, where they are merged the way
   Burrows-Wheeler transforms are: starting from any interleaving, each round
   takes the byte in front of every suffix and refines the interleaving by it,
   with a stable partition. Common prefixes follow from those of the round
   before. Suffixes that agree in ``LENGTH`` bytes form a repeated interval, of
   which all but the earliest are removed.
3. The removed ranges go back to the blocks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.shingles import mix
from nimbus.session import fresh_dir

LENGTH = 100
GRAM = 32
BLOCK_BYTES = 2_000_000
#: Bytes before and after the start of an anchor that windows around it can reach.
BEFORE, AFTER = LENGTH - GRAM, LENGTH
WIDTH = BEFORE + AFTER
_LAST = np.iinfo(np.int64).max


def _pack(values: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(1).compress(values if isinstance(values, bytes) else np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :])


def anchors(data: np.ndarray, piece: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows in ``data``, found piece by piece."""
    width = LENGTH - GRAM + 1
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, max(0, len(data) - LENGTH + 1), piece):
        part = data[start : start + piece + LENGTH - 1].astype(np.uint64) + np.uint64(1)
        reach, base = 1, 0x9E3779B97F4A7C15
        while reach < GRAM:  # hashes of 1, 2, 4 ... bytes
            part = part[:-reach] * np.uint64(base) + part[reach:]
            reach, base = 2 * reach, base * base % 2**64
        part = mix(part)
        least = np.pad(_extreme(part, width, np.minimum), width - 1)
        found = np.flatnonzero(_extreme(least, width, np.maximum) == part)
        places.append(found + start)
        hashes.append(part[found])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as a stored table of blocks: packed texts, their ids and their ends."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            order = np.array([_LAST if i is None else i for i in ids], np.int64)
            missing = np.array([i is None for i in ids])
            row = [uuid.uuid4().int >> 65, _pack(b"".join(texts)), _pack(order), _pack(missing), _pack(np.cumsum([len(t) for t in texts]))]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["block", "texts", "ids", "missing", "ends"])

        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                if ids and held + len(data) > BLOCK_BYTES:
                    yield block()
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(data)
                held += len(data)
        if ids:
            yield block()

    path = fresh_dir(docs.sparkSession, "blocks")
    packed = docs.select("doc_id", "text").mapInArrow(pack, "block long, texts binary, ids binary, missing binary, ends binary")
    packed.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _whole_anchors(texts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a block that lie inside one document, with the document of each."""
    places, hashes = anchors(texts)
    document = np.searchsorted(ends, places, side="right")
    inside = places + GRAM <= ends[document]
    return places[inside], hashes[inside], document[inside]


def _by_bucket(hashes: np.ndarray, buckets: int) -> list[np.ndarray]:
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    kinds = {"bucket": pa.int32(), "block": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.binary())) for c, n in zip(columns, names)], names)


def repeated_anchors(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, packed hashes of its anchors that other blocks have too (``block``, ``hashes``)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.unique(_whole_anchors(_unpack(row["texts"], np.uint8), _unpack(row["ends"], np.int64))[1])
                parts = enumerate(_by_bucket(hashes, buckets))
                yield _rows([(b, row["block"], hashes[p].tobytes()) for b, p in parts if len(p)], ["bucket", "block", "hashes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, parts = [], []
        for batch in batches:
            blocks += batch.column("block").to_pylist()
            parts += [np.frombuffer(h, np.uint64) for h in batch.column("hashes").to_pylist()]
        if not parts:
            return
        hashes, source = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        again = again[np.argsort(source[again], kind="stable")]
        split = np.split(hashes[again], np.searchsorted(source[again], np.arange(1, len(parts))))
        yield _rows([(b, h.tobytes()) for b, h in zip(blocks, split) if len(h)], ["block", "hashes"])

    sent = blocks.select("block", "texts", "ends").mapInArrow(send, "bucket int, block long, hashes binary")
    return sent.repartitionById(buckets, "bucket").mapInArrow(meet, "block long, hashes binary")


def merge_entries(entries: np.ndarray, age: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which windows of each entry also start in an older entry.

    ``entries`` has ``WIDTH`` rows, one for each byte of the entries in its
    columns. The window that starts at row ``r`` counts for entries with
    ``first <= r <= last``. The result has a row for each such ``r``.
    """
    count = entries.shape[1]
    order = np.arange(count)
    # common[i] is the common prefix of the suffixes at i - 1 and i; the last cell only ends the last range.
    common = np.zeros(count + 1, np.int16)
    removed = np.zeros((BEFORE + 1, count), bool)
    for row in range(WIDTH - 1, -1, -1):
        front = entries[row][order]
        refined = np.argsort(front, kind="stable")
        order, symbol = order[refined], front[refined]
        # Two suffixes with the same byte in front share it and all that lay between them shared.
        ranges = np.empty(2 * count, np.int64)
        ranges[0::2], ranges[1::2] = refined + 1, np.append(refined[1:] + 1, count)
        between = np.minimum.reduceat(common, np.minimum(ranges, count))[0::2]
        common = np.zeros(count + 1, np.int16)
        common[1:count] = np.where(symbol[1:] == symbol[:-1], between[:-1] + 1, 0)
        if row <= BEFORE:
            starts = np.flatnonzero(common[:count] < LENGTH)
            valid = (first[order] <= row) & (row <= last[order])
            ages = np.where(valid, age[order], _LAST)
            oldest = np.repeat(np.minimum.reduceat(ages, starts), np.diff(np.append(starts, count)))
            removed[row, order] = valid & (oldest < ages)
    return removed


def _ranges(removed: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Byte ranges ``(column, start, end)`` that the marked windows of entries beginning at ``origin`` cover."""
    edge = np.diff(np.pad(removed.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    column, start = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1]
    return np.stack((column, origin[column] + start, origin[column] + end - 1 + LENGTH), 1)


def repeated_ranges(blocks: DataFrame, known: DataFrame, buckets: int) -> DataFrame:
    """Packed byte ranges to remove from each block (``block``, ``ranges``)."""
    found = known.groupBy("block").agg(F.collect_list("hashes").alias("hashes"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts, ends, ids = _unpack(row["texts"], np.uint8), _unpack(row["ends"], np.int64), _unpack(row["ids"], np.int64)
                places, hashes, document = _whole_anchors(texts, ends)
                values, inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
                elsewhere = np.frombuffer(b"".join(row["hashes"] or []), np.uint64)
                again = (times > 1) | np.isin(values, elsewhere)
                keep = again[inverse]
                places, hashes, document = places[keep], hashes[keep], document[keep]
                if not len(places):
                    continue
                begins = np.concatenate(([0], ends[:-1]))[document]
                first = np.maximum(0, begins - places + BEFORE)
                last = np.minimum(BEFORE, ends[document] - LENGTH - places + BEFORE)
                padded = np.pad(texts, (BEFORE, AFTER))
                facts = np.stack((ids[document], places - begins, places - BEFORE, first, last), 1)
                rows = []
                for b, part in enumerate(_by_bucket(hashes, buckets)):
                    if len(part):
                        entries = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[places[part]]
                        sent, done = _oldest_entries(entries, facts[part])
                        rows.append((b, row["block"], _pack(entries[sent]), _pack(facts[part][sent]), _pack(done)))
                yield _rows(rows, ["bucket", "block", "entries", "facts", "done"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, entries, facts = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                blocks.append(row["block"])
                entries.append(_unpack(row["entries"], np.uint8).reshape(-1, WIDTH))
                facts.append(_unpack(row["facts"], np.int64).reshape(-1, 5))
                yield _rows([(row["block"], zstandard.ZstdDecompressor().decompress(row["done"]))], ["block", "ranges"])
        if not blocks:
            return
        source = np.repeat(np.arange(len(blocks)), [len(f) for f in facts])
        facts = np.concatenate(facts)
        removed = merge_entries(np.ascontiguousarray(np.concatenate(entries).T), _ages(facts), facts[:, 3], facts[:, 4])
        ranges = _ranges(removed, facts[:, 2])
        split = np.split(ranges[:, 1:], np.searchsorted(source[ranges[:, 0]], np.arange(1, len(blocks))))
        yield _rows([(b, r.tobytes()) for b, r in zip(blocks, split) if len(r)], ["block", "ranges"])

    sent = (
        blocks.join(found, "block", "left")
        .select("block", "texts", "ends", "ids", "hashes")
        .mapInArrow(send, "bucket int, block long, entries binary, facts binary, done binary")
    )
    return sent.repartitionById(buckets, "bucket").mapInArrow(merge, "block long, ranges binary")


def _ages(facts: np.ndarray) -> np.ndarray:
    """Rank of each entry by document id and place; equal for rows that repeat a document."""
    order = np.lexsort((facts[:, 1], facts[:, 0]))
    later = (facts[order][1:, :2] != facts[order][:-1, :2]).any(1)
    ages = np.empty(len(facts), np.int64)
    ages[order] = np.concatenate(([0], np.cumsum(later)))
    return ages


def _oldest_entries(entries: np.ndarray, facts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal entries in a block only the oldest must be compared with other blocks.

    Returns which entries to send, and the byte ranges that the others remove.
    """
    tagged = np.concatenate((entries, facts[:, 3:].astype(np.uint8)), 1)
    same = np.unique(np.ascontiguousarray(tagged).view(f"V{tagged.shape[1]}").ravel(), return_inverse=True)[1]
    ages = _ages(facts)
    oldest = np.full(same.max() + 1, _LAST)
    np.minimum.at(oldest, same, ages)
    first = ages == oldest[same]
    other = facts[~first & (facts[:, 3] <= facts[:, 4])]
    return np.flatnonzero(first), np.stack((other[:, 2] + other[:, 3], other[:, 2] + other[:, 4] + LENGTH), 1)


def remove_repeats(docs: DataFrame, texts: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` of each document.

    Every byte inside a 100-byte string is removed if the string also starts
    earlier: in a document with a smaller id, or before in the same document.
    ``n_spans`` counts the maximal removed runs, and ``kept`` holds the other
    bytes (null without ``texts``). Missing texts are empty, and missing ids come
    last. Rows that repeat an id count as one document: equal strings at equal
    places do not remove each other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = pack_blocks(docs)
    ranges = repeated_ranges(blocks, repeated_anchors(blocks, buckets), buckets)
    marked = blocks.join(ranges.groupBy("block").agg(F.collect_list("ranges").alias("ranges")), "block", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = _unpack(row["texts"], np.uint8), _unpack(row["ends"], np.int64)
                ids, missing = _unpack(row["ids"], np.int64), _unpack(row["missing"], bool)
                covered = np.frombuffer(b"".join(row["ranges"] or []), np.int64).reshape(-1, 2)
                change = np.bincount(covered[:, 0], minlength=len(data) + 1) - np.bincount(covered[:, 1], minlength=len(data) + 1)
                removed = np.cumsum(change[:-1]) > 0
                out, begin = [], 0
                for end in ends:
                    gone = removed[begin:end]
                    kept = data[begin:end][~gone].tobytes()
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    out.append((end - begin, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if texts else None))
                    begin = end
                columns = [pa.array(ids, mask=missing)]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns += [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return marked.select("texts", "ends", "ids", "missing", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
