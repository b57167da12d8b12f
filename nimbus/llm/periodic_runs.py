"""Find stretches in which a text repeats itself periodically, and collapse them to one period.

The words of each text are compressed by Re-Pair: pairs of neighbours that occur
again become one symbol, the most frequent ones first. A repetition crosses
the middle of some symbol, so only these places are searched, once for each symbol.
What is found there holds wherever the symbol stands for a part of the text. Of
the intervals found for a period the longest are the runs.

Pairs are replaced in rounds, many at a time. What is left in the end has no
repeated pair; it is split in halves until every stretch belongs to one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nimbus.llm.shingles import EXACT, mix, text_blocks, word_hashes

#: Least number of words in a run; a run also holds its period twice.
MIN_WORDS = 12
BLOCK_BYTES = 2_000_000
#: Places and periods that are compared at once.
CHUNK = 2_000_000
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Two moduli and bases of the hashes that compare stretches of words.
_MODULI = ((2147483647, 1103515245), (2147483629, 69069))

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class Stretches:
    """Tells how far two places of a word sequence agree, from hashes of its prefixes."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for prime, base in _MODULI:
            powers = np.ones(len(words) + 1, np.int64)
            done = 1
            while done < len(powers):
                step = powers[done - 1] * base % prime
                powers[done : 2 * done] = powers[: len(powers[done : 2 * done])] * step % prime
                done *= 2
            terms = (words % np.uint64(prime)).astype(np.int64) * powers[:-1] % prime
            self.sums.append((np.concatenate(([0], np.cumsum(terms) % prime)), powers, prime))

    def _equal(self, low: np.ndarray, high: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(low), bool)
        for sums, powers, prime in self.sums:
            first = (sums[low + length] - sums[low]) % prime
            same &= first * powers[high - low] % prime == (sums[high + length] - sums[high]) % prime
        return same

    def agree(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words, at most ``limit``, from ``low`` and ``high`` on, or before them if ``back``."""
        known, bound = np.zeros(len(low), np.int64), limit.copy()
        for _ in range(int(limit.max(initial=0)).bit_length()):
            tried = (known + bound + 1) // 2
            shift = tried if back else 0
            same = self._equal(low - shift, high - shift, tried)
            known, bound = np.where(same, tried, known), np.where(same, bound, tried - 1)
        return known


def symbols_of(words: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of at least ``MIN_WORDS`` words that derive the texts ending at ``limits``.

    Rows of the first array are the begin, middle and end of an occurrence, those of
    one symbol side by side; the second array has the number of the symbol.
    Words of different texts must differ.
    """
    symbols, at = words, np.append(np.arange(len(words)), len(words))
    live = np.ones(max(0, len(symbols) - 1), bool)
    found, names = [], []
    while live.any():
        places = np.flatnonzero(live)
        pairs = mix(symbols[places] * _LEFT + symbols[places + 1] * _RIGHT)
        _, number, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        again = counts[number] > 1
        places, pairs = places[again], pairs[again]
        rank = np.zeros(len(symbols) + 1, np.uint64)
        rank[places + 1] = (counts[number[again]].astype(np.uint64) << np.uint64(32)) | (pairs >> np.uint64(32))
        # Of equal neighbours, as in a a a a, every second pair is replaced.
        own, before, after = rank[places + 1], rank[places], rank[places + 2]
        fresh = own != before
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
        chosen = ((np.arange(len(places)) - first) % 2 == 0) & (own >= before) & (own >= after)
        chosen &= ~fresh | (own > before)
        places, pairs = places[chosen], pairs[chosen]
        if not len(places):
            break
        long = at[places + 2] - at[places] >= MIN_WORDS
        found.append(np.stack((at[places], at[places + 1], at[places + 2]), 1)[long])
        names.append(pairs[long])
        repeated = np.zeros(len(symbols), bool)
        repeated[np.flatnonzero(rank[1:])] = True
        symbols = symbols.copy()
        symbols[places] = pairs
        repeated[places] = True
        repeated[places[places > 0] - 1] = True
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, at, live = symbols[kept], at[np.append(kept, True)], repeated[kept][:-1]
    low = np.searchsorted(at, np.concatenate(([0], limits[:-1])))
    high = np.searchsorted(at, limits)
    count = 0
    while len(low):
        wide = (high - low > 1) & (at[high] - at[low] >= MIN_WORDS)
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        found.append(np.stack((at[low], at[middle], at[high]), 1))
        names.append(mix(np.arange(count, count + len(low)).astype(np.uint64)))
        count += len(low)
        low, high = np.concatenate((low, middle)), np.concatenate((middle, high))
    if not found:
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    places, names = np.concatenate(found), np.concatenate(names)
    order = np.argsort(names, kind="stable")
    _, number = np.unique(names[order], return_inverse=True)
    return places[order], number


def _crossing(words: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Runs (span, begin, end, period) that touch the middle of one of ``spans`` and stay within it."""
    triples = np.zeros(len(words) + 4, np.uint64)
    triples[2:-4] = mix(words[:-2] * _LEFT + words[1:-1] * _RIGHT + words[2:])
    # Only middles beside three words that occur again can be part of a run; shared buckets add some others.
    bucket = (triples >> np.uint64(40)).astype(np.int64)
    again = np.bincount(bucket)[bucket] > 1
    asked = np.flatnonzero(again[spans[:, 1] - 1] | again[spans[:, 1] + 1])
    spans = spans[asked]
    reach = (spans[:, 2] - spans[:, 0]) // 2
    cuts = np.searchsorted(np.cumsum(reach), np.arange(0, reach.sum() + CHUNK, CHUNK), side="left")
    hits = []
    for first, last in zip(cuts[:-1], np.append(cuts[1:-1], len(spans))):
        if first == last:
            continue
        span = np.repeat(np.arange(first, last), reach[first:last])
        period = np.arange(len(span)) - np.repeat(np.cumsum(reach[first:last]) - reach[first:last], reach[first:last]) + 1
        last_left = spans[span, 1] - 1
        # Six words in a row or more equal those a period away; three of them begin or end at the middle.
        for low in (last_left, last_left - period):
            high = low + period
            inside = np.flatnonzero((low >= spans[span, 0]) & (high < spans[span, 2]))
            low, high = low[inside], high[inside]
            near = (triples[low + 2] == triples[high + 2]) | (triples[low] == triples[high])
            inside, low = inside[near], low[near]
            hits.append(np.stack((span[inside], low, period[inside]), 1))
    hits = np.concatenate(hits) if hits else np.empty((0, 3), np.int64)
    if not len(hits):
        return np.empty((0, 4), np.int64)
    span, low, period = hits.T
    stretches = Stretches(words)
    ahead = stretches.agree(low, low + period, spans[span, 2] - low - period)
    behind = stretches.agree(low, low + period, low - spans[span, 0], back=True)
    begin, end = low - behind, low + ahead + period
    runs = np.stack((asked[span], begin, end, period), 1)[end - begin >= np.maximum(MIN_WORDS, 2 * period)]
    return _least_period(runs)


def _least_period(runs: np.ndarray) -> np.ndarray:
    """The row with the smallest period, which is the last column, of those that agree in the others."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate(([True], (runs[1:, :-1] != runs[:-1, :-1]).any(1)))[: len(runs)]]


def find_runs(words: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Runs (begin, end, period) of the texts that end at ``limits``, by begin and period."""
    places, number = symbols_of(words, limits)
    if not len(places):
        return np.empty((0, 3), np.int64)
    heads = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
    copies = np.diff(np.append(heads, len(number)))
    runs = _crossing(words, places[heads])
    # Each run of a symbol is moved to all places that the symbol derives.
    times = copies[runs[:, 0]]
    run = np.repeat(np.arange(len(runs)), times)
    copy = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    head = heads[runs[run, 0]]
    shift = places[head + copy, 0] - places[head, 0]
    begin, end, period = runs[run, 1] + shift, runs[run, 2] + shift, runs[run, 3]
    # Parts of a run, cut off at the end of a symbol, lie within the whole run.
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    reached = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.concatenate(([True], reached[1:] > reached[:-1]))[: len(begin)]
    found = _least_period(np.stack((begin, end, period), 1)[whole])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_block(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs (start, length, period) of each text, and its words without repeated periods."""
    data = b"".join(t + b"\n" for t in texts)
    words, starts = word_hashes(data, EXACT)
    blank = EXACT[np.frombuffer(data, np.uint8)] == 32
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    limits = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    text = np.repeat(np.arange(len(texts)), np.diff(limits, prepend=0))
    runs = find_runs(mix(words + mix(text.astype(np.uint64) + _LEFT)), limits)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    # A kept word is copied with the byte behind it, which becomes a blank.
    copied = np.zeros(len(data) + 1, np.int8)
    copied[starts[kept]] += 1
    copied[ends[kept] + 1] -= 1
    bytes_left = np.where(blank, 32, np.frombuffer(data, np.uint8)).astype(np.uint8)[np.cumsum(copied[:-1], dtype=np.int8) > 0]
    sizes = np.concatenate(([0], np.cumsum((ends - starts + 1) * kept)))
    begin = 0
    for end in limits:
        own = runs[np.searchsorted(runs[:, 0], begin) : np.searchsorted(runs[:, 0], end)]
        yield np.stack((own[:, 0] - begin, own[:, 1] - own[:, 0], own[:, 2]), 1), bytes_left[sizes[begin] : max(sizes[begin], sizes[end] - 1)].tobytes()
        begin = end


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the words of ``text`` that no run repeats.

    A run is a longest stretch of consecutive words in which every word equals
    the one a period before, with at least two periods and 12 words. ``start`` and
    ``length`` are in words, ``period`` is the smallest. Of each run only the first period stays in
    ``collapsed``, whose words are joined by blanks. A missing or blank text
    has no runs and an empty ``collapsed``. Repeated rows are treated alike, clashing
    columns are replaced, and an empty table stays empty. A text must fit into a
    worker's memory about 200 times.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType(docs.schema.fields + [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(name, pa.int64()) for name in RUN.names])
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            results = [r for block in text_blocks(texts, BLOCK_BYTES) for r in collapse_block(block)]
            rows = np.concatenate([runs for runs, _ in results] or [np.empty((0, 3), np.int64)])
            ends = np.cumsum([0] + [len(runs) for runs, _ in results])
            values = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(rows.T)], fields=list(kind))
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            collapsed = pa.array([c for _, c in results], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, collapsed], schema.names)

    return docs.mapInArrow(collapse, schema)
