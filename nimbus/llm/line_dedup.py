"""Remove boilerplate lines that many sites share.

For every line, HyperLogLog sketches of the sites and of the texts that hold it
merge by aggregation. Lines whose estimated spread is near the threshold are
counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.text import restored, set_aside

#: A line on this many sites is boilerplate.
MIN_SITES = 5
#: Estimates within this share of the threshold are replaced by exact counts: over five standard errors.
MARGIN = 0.5
SKETCH_BITS = 7


def _line_keys(docs: DataFrame, site: str) -> DataFrame:
    """One row per document and distinct non-blank line: hashes of the line, the site and the whole text."""
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line))))
    return docs.select(
        F.xxhash64(F.col(site).isNull(), site).alias("site"),
        F.xxhash64("text").alias("body"),
        F.explode(lines).alias("line"),
    ).filter(F.col("line") != F.xxhash64(F.lit("")))


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of lines held by ``min_sites`` sites or more, in as many different texts.

    The second condition spares the lines of one text that was copied to many
    sites: whole copies are not boilerplate. A missing site counts as one site.
    """
    keys = _line_keys(docs, site)
    spread = keys.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("body", SKETCH_BITS)).alias("texts"),
    )
    least = F.least("sites", "texts")
    wide = spread.filter(least >= min_sites * (1 - MARGIN)).withColumn("near", least < min_sites * (1 + MARGIN))
    exact = (
        keys.join(wide.filter("near"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.count_distinct("body").alias("texts"))
        .filter(F.least("sites", "texts") >= min_sites)
    )
    return wide.filter("not near").select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, and with ``n_removed_lines``.

    Missing texts stay missing; a text of boilerplate alone becomes empty.
    Repeated rows are cleaned alike, and other columns do not change.
    """
    found = boilerplate_lines(docs, site, min_sites)
    lines = F.split("text", "\n")
    texts = set_aside(docs, "text").withColumn("_body", F.xxhash64("text"))
    # Texts with boilerplate get the places of the lines to drop, which are no more than their lines.
    held = texts.select("_body", F.posexplode(F.transform(lines, lambda line: F.xxhash64(F.trim(line)))).alias("_place", "line"))
    drops = held.join(found, "line").groupBy("_body").agg(F.collect_set("_place").alias("_drop"))
    marked = texts.join(drops, "_body", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_drop")
    left = F.transform(F.array(lines), lambda all_lines: F.transform(places, lambda i: F.get(all_lines, i)))[0]
    removed = F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop"))
    return marked.withColumn("_removed", removed.cast("long")).withColumn(
        "text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    ).select(*restored(docs.columns, "text", without=("n_removed_lines",)), F.col("_removed").alias("n_removed_lines"))
