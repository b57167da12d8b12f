"""Exact token statistics of a corpus from one histogram of encoded lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Long runs of white space, on which the pattern would need too much stack.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """A function that counts the tokens of a text."""
    words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def count(text: str) -> int:
        tokens = begin = 0
        for blanks in LONG_BLANKS.finditer(text):
            # The pattern takes such a run as one piece, but for its last blank if more text follows.
            end = blanks.end() - (blanks.end() < len(text))
            tokens += len(words.encode_ordinary(text[begin : blanks.start()]))
            tokens += len(whole.encode_ordinary(text[blanks.start() : end]))
            begin = end
        return tokens + len(words.encode_ordinary(text[begin:]))

    return count


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of ``documents`` for each length ``n_tokens``; missing and empty texts have length 0.

    ``vocabulary`` is the path of a rank file: a base64 token and its rank per
    line. It holds a fixed vocabulary of a few megabytes, which every task gets.
    """
    lines = docs.sparkSession.read.text(vocabulary).collect()
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line[0].split() for line in lines if line[0])}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(shared.value)
        for batch in batches:
            lengths = [tokens(text.as_py() or "") for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("documents"))


def length_statistics(histogram: DataFrame) -> DataFrame:
    """The histogram with sums over the documents of at least each length.

    ``documents_from`` and ``tokens_from`` count documents of ``n_tokens`` or
    more and their tokens; ``truncated_tokens`` is the size of the corpus when
    every document is cut to ``n_tokens``; ``quantile`` is the share of
    documents no longer than ``n_tokens``. One row per distinct length: their
    number is bounded by the longest document, not by the corpus.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    longer = Window.orderBy(F.desc("n_tokens"))
    everything = Window.partitionBy()
    return histogram.select(
        "n_tokens",
        "documents",
        F.sum("documents").over(longer).alias("documents_from"),
        F.sum(tokens).over(longer).alias("tokens_from"),
        F.sum("documents").over(everything).alias("_documents"),
        F.sum(tokens).over(everything).alias("_tokens"),
    ).select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        (F.col("_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("_documents")).alias("quantile"),
    )


def truncated_total(statistics: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens, for any limit; 0 for an empty corpus."""
    longer = F.col("n_tokens") >= limit
    row = statistics.agg(
        F.coalesce(F.sum(F.when(longer, F.col("documents")) * limit), F.lit(0))
        + F.coalesce(F.sum(F.when(~longer, F.col("documents") * F.col("n_tokens"))), F.lit(0))
    ).first()
    return row[0]
