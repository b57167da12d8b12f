"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.session import fresh_dir
from nimbus.sources.files import remove_folder


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple, str]:
    """Write the edges to the shared folder, which cuts their lineage, and sum them up to notice when they stop changing."""
    path = fresh_dir(edges.sparkSession, "components")
    edges.distinct().write.parquet(path)
    stored = edges.sparkSession.read.parquet(path)
    state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return stored, tuple(state), path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for each node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: larger neighbours of a node,
    then smaller ones, are tied to the smallest of its neighbourhood. The
    number of steps grows with the logarithm of the graph. Nodes may be of any type
    that can be compared; loops and missing ends are ignored. Every join is a merge
    join: a broadcast in each step would pile up copies of the graph in the driver.
    """
    edges, state, path = _stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low.hint("merge"), "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before = path
        edges, now, path = _stored(small.union(low))
        remove_folder(edges.sparkSession, before)
        if now == state:
            break
        state = now
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tops.select("node", F.col("node").alias("component"))
    )
