"""Hashed word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

#: Turns ASCII white space into blanks; FOLD lower-cases A-Z as well.
EXACT = np.array([32 if b in (9, 10, 11, 12, 13) else b for b in range(256)], np.uint8)
FOLD = np.where((EXACT >= 65) & (EXACT <= 90), EXACT + 32, EXACT).astype(np.uint8)
_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: bytes, fold: np.ndarray = FOLD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word after ``fold``, and the byte at which the word starts."""
    data = fold[np.frombuffer(text, np.uint8)]
    inside = data != 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first = starts[0]
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(first, len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(spans.max(), _BASE, np.uint64))
    terms = np.where(inside[first:], _BYTES[data[first:]] * powers[place], np.uint64(0))
    return mix(np.add.reduceat(terms, starts - first)), starts


def text_blocks(texts: list[bytes], size: int) -> Iterator[list[bytes]]:
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``size`` bytes of ``text``, which bounds the memory that arrays of their words take."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(begin, end - begin)


def shingle_sets(texts: list[bytes], block_bytes: int = 1_000_000) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has one, made of all its words; a
    text without words has none.
    """
    for block in text_blocks(texts, block_bytes):
        words, starts = word_hashes(b"\n".join(block))
        limits = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in block]))
        windows = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k, factor in enumerate(_PLACES):
            windows += words[k : k + len(windows)] * factor
        windows = mix(windows)
        begin = 0
        for end in limits:
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(windows[begin : end - SHINGLE_WORDS + 1])
            elif end > begin:
                yield mix((words[begin:end] * _PLACES[: end - begin]).sum(keepdims=True) + np.uint64(end - begin))
            else:
                yield np.empty(0, np.uint64)
            begin = end
