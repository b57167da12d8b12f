"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are compared as words of ASCII letters and digits and all non-ASCII
characters, with A-Z in lower case. A benchmark item is cut into windows of
consecutive words; a document is scanned once for all windows of all items.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.session import fresh_dir

WINDOW = 10
#: Benchmark text in bytes for one automaton, which takes some 500 times as much memory in every
#: task. Documents are scanned once for each such part of a larger benchmark.
AUTOMATON_BYTES = 1_000_000

#: Maps each byte to what it is compared as; bytes that end a word become blanks. Offsets do not move.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def item_windows(text: bytes, length: int = WINDOW) -> set[str]:
    """Windows of a benchmark text; a shorter text is one window, and one without words has none."""
    words = text.translate(FOLD).decode("latin-1").split(" ")
    words = [w for w in words if w]
    return {" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} - {""}


def build_automaton(items: list[tuple[str, bytes]], length: int = WINDOW) -> ahocorasick.Automaton:
    """Automaton over the windows of ``(item_id, text)`` rows; each carries its number of words and its items."""
    owners: dict[str, set[str]] = {}
    for item_id, text in items:
        for window in item_windows(text, length):
            owners.setdefault(window, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(f" {window} ", (window.count(" ") + 1, tuple(sorted(ids))))
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words of a text, byte spans of the words inside any window, and the items found."""
    folded = text.translate(FOLD)
    words = [w for w in folded.decode("latin-1").split(" ") if w]
    if not words or not len(automaton):
        return len(words), [], set()
    joined = f" {' '.join(words)} "
    found = list(automaton.iter(joined))
    if not found:
        return len(words), [], set()
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in found])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [n for _, (n, _) in found], 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change[:-1]) > 0
    # Words start and end at the same bytes in the folded and in the original text.
    edges = np.flatnonzero(np.diff(np.frombuffer(b" " + folded + b" ", np.uint8) != 32))
    spans = edges.reshape(-1, 2)[hit]
    return len(words), [tuple(s) for s in spans.tolist()], {i for _, (_, ids) in found for i in ids}


RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("found_items", T.ArrayType(T.StringType())),
    ]
)


def _pass(docs: DataFrame, items: list[tuple[str, bytes]], length: int) -> DataFrame:
    """One scan of every document; what an earlier scan found is kept."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kept = [f for f in docs.schema.fields if f.name not in RESULT.names]
    schema = T.StructType([*kept, *RESULT.fields])
    again = "hit_spans" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shared.value, length)
        for batch in batches:
            counts, spans, items_found = [], [], []
            for row, text in enumerate(batch.column("text")):
                value = text.as_py()
                n, hit, found = scan((value or "").encode(), automaton)
                if again:
                    hit = sorted({*hit, *(tuple(s) for s in batch.column("hit_spans")[row].as_py())})
                    found |= set(batch.column("found_items")[row].as_py())
                counts.append(n)
                spans.append([list(s) for s in hit])
                items_found.append(sorted(found))
            columns = [batch.column(f.name) for f in kept]
            found_columns = [
                pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                pa.array(items_found, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*columns, *found_columns], [f.name for f in schema.fields])

    return docs.mapInArrow(find, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``found_items``.

    ``hit_spans`` are the ``[start, end)`` byte offsets, in the original UTF-8
    text, of each word inside a benchmark window; ``found_items`` are the ids, as
    strings in order, of the items with a window in the text. Items with a
    missing id count under an empty id. Missing texts have no words; repeated
    rows are scanned like any other; clashing columns are replaced.
    """
    docs = docs.drop(*RESULT.names)
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").cast("binary").alias("text")
    ).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    dealt = items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    for number in range(parts):
        if number:
            path = fresh_dir(docs.sparkSession, "decontamination")
            docs.write.parquet(path)
            docs = docs.sparkSession.read.parquet(path)
        part = dealt.filter(F.col("part") == number).select("id", "text").collect()
        docs = _pass(docs, [(r[0], bytes(r[1])) for r in part], length)
    return docs
