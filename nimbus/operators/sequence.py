"""Ordered operations per key that stay balanced when one key is huge.

A plain window over ``partitionBy(key)`` sends all rows of a key to one task.
These helpers split each key's rows into ordered buckets (for time series,
the day), run the window inside each ``(key, bucket)`` and stitch bucket
boundaries with a second window over one summary row per bucket, which is
small even for the largest key.

The key columns are packed into one struct column: struct equality treats
NULL fields as equal, so a NULL key value is a group of its own, and the
stitching join on ``(key, bucket)`` reuses the window's hash partitioning, so
the large side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within each ``keys`` group (``order`` must
    make rows unique within a group); ``bucket`` must not decrease along that
    order. The first row of a group gets NULLs.
    """
    staged = df.select("*", F.struct(*keys).alias("__s_k"), bucket.alias("__s_bucket"))
    inner = Window.partitionBy("__s_k", "__s_bucket").orderBy(*order)
    local = staged.select(
        "*",
        (F.row_number().over(inner) == 1).alias("__s_first"),
        *[F.lag(c).over(inner).alias("prev_" + c) for c in carry],
    )
    last = staged.groupBy("__s_k", "__s_bucket").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__s_last")
    )
    across = Window.partitionBy("__s_k").orderBy("__s_bucket")
    boundary = last.select("__s_k", "__s_bucket", F.lag("__s_last").over(across).alias("__s_prev_last"))
    joined = local.join(boundary, ["__s_k", "__s_bucket"], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("__s_first"), F.col("__s_prev_last." + c))
            .otherwise(F.col("prev_" + c))
            .alias("prev_" + c)
            for c in carry
        ],
    )


def running_count(
    df: DataFrame, keys: list[str], order: list[str], flag: str, bucket: Column, name: str
) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including this row."""
    staged = df.select(
        "*",
        F.struct(*keys).alias("__s_k"),
        bucket.alias("__s_bucket"),
        F.col(flag).cast("bigint").alias("__s_f"),
    )
    inner = Window.partitionBy("__s_k", "__s_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumn("__s_cum", F.sum("__s_f").over(inner))
    totals = staged.groupBy("__s_k", "__s_bucket").agg(F.sum("__s_f").alias("__s_t"))
    across = Window.partitionBy("__s_k").orderBy("__s_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = totals.select(
        "__s_k", "__s_bucket", F.coalesce(F.sum("__s_t").over(across), F.lit(0)).alias("__s_before")
    )
    joined = local.join(before, ["__s_k", "__s_bucket"], "left")
    return joined.select(*df.columns, (F.col("__s_before") + F.col("__s_cum")).alias(name))
