"""Word and line expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for a missing text."""
    return F.size(words(text)).cast("long")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones under names that no operator works with."""
    return docs.toDF(*[c if c in used else f"_column_{i}" for i, c in enumerate(docs.columns)])


def restored(columns: list[str], *used: str, without: tuple[str, ...] = ()) -> list[Column]:
    """The original ``columns`` of a table that :func:`set_aside` renamed, but for those in ``without``."""
    return [F.col(c if c in used else f"_column_{i}").alias(c) for i, c in enumerate(columns) if c not in without]


def text_buckets(docs: DataFrame, bucket_bytes: int = 64_000_000) -> int:
    """How many tasks should share data as large as ``text``: at least as many as shuffles have."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))
