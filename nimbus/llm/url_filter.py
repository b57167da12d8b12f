"""Filter pages by the rules for their address and, where none fits, by the company their host keeps.

Hosts whose pages the rules allow are trusted, those whose pages the rules
block are not. Trust flows along links and distrust against them, as
personalised PageRank over the graph of hosts; a host on which distrust
outweighs trust is blocked. Everything is built of DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.session import fresh_dir

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Share of a host's trust or distrust that its neighbours get.
FOLLOWED = 0.7
#: Rounds end when what still moves is below this share of all seeds.
TOLERANCE = 0.01
#: A host is blocked if its distrust exceeds its trust by this much; 1 is a host of blocked pages alone, without links.
THRESHOLD = 0.5

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _host(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def judged_by_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with ``host``, ``path`` and the ``rule`` and ``verdict`` of the longest rule that fits, or nulls.

    Among rules of one length, those that block come first.
    """
    located = pages.withColumns(
        {
            "host": _host(F.coalesce(F.regexp_extract("url", _ADDRESS, 1), F.lit(""))),
            "path": F.coalesce(F.regexp_extract("url", _ADDRESS, 2), F.lit("")),
        }
    )
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == BLOCK)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return located.withColumns({"rule": rule, "verdict": verdict})


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``pages``: how many pages of a host link to another one."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), _host))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    return links.filter("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host`` and ``score``: the weight of ``seeds`` (``host``, ``weight``), and what comes along ``links``.

    A host passes on a fixed share of what it gets, split by ``pages`` among its
    targets. Each round moves only what the round before brought, in tables below the shared folder.
    """
    spark = seeds.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "host_scores")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    totals = links.groupBy("source").agg(F.sum("pages").alias("total"))
    shares = stored(links.join(totals, "source").select("source", "target", (F.lit(FOLLOWED) * F.col("pages") / F.col("total")).alias("share")))
    moving = stored(seeds.select("host", F.col("weight").cast("double").alias("weight")))
    limit = TOLERANCE * (moving.agg(F.sum("weight")).first()[0] or 0)
    scores = moving
    while not shares.isEmpty():
        moving = stored(
            moving.join(shares, F.col("host") == F.col("source"))
            .groupBy("target")
            .agg(F.sum(F.col("weight") * F.col("share")).alias("weight"))
            .withColumnRenamed("target", "host")
        )
        scores = scores.union(moving)
        if (moving.agg(F.sum("weight")).first()[0] or 0) <= limit:
            break
    return scores.groupBy("host").agg(F.sum("weight").alias("score"))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` without ``html``, with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``verdict`` is that of the longest fitting rule, else that of the host. Pages without
    an address have an empty ``host`` and ``path`` and are allowed. A missing
    ``html`` has no links; repeated rows count as pages of their own; clashing columns are replaced; an
    empty table stays empty. ``rules`` are part of the plan: pass up to a few hundred.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "trust", "distrust")
    judged = judged_by_rules(pages, rules)
    shares = judged.filter("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("verdict", F.lit("")) == ALLOW).cast("int")).alias("allowed"),
        F.avg((F.coalesce("verdict", F.lit("")) == BLOCK).cast("int")).alias("blocked"),
    )
    path = fresh_dir(pages.sparkSession, "host_links")
    host_links(judged).write.parquet(path)
    links = pages.sparkSession.read.parquet(path)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    trust = spread(shares.filter("allowed > 0").select("host", F.col("allowed").alias("weight")), links)
    distrust = spread(shares.filter("blocked > 0").select("host", F.col("blocked").alias("weight")), back)
    known = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
    found = judged.drop("html").join(known, "host", "left").withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")})
    by_host = F.when(F.col("distrust") - F.col("trust") >= THRESHOLD, BLOCK).otherwise(ALLOW)
    return found.withColumn("verdict", F.coalesce("verdict", by_host))
