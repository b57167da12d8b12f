"""Mix sources to target weights at exact word budgets.

Every document gets a hash-random key. Within a source, documents in key order
are taken until the budget is spent; a budget above the source's size repeats
whole epochs first. The place of the cut comes from distributed prefix sums:
first over key ranges, then inside the one range that holds the cut. Only the
cuts, one row per source, meet the documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Key ranges per source; the prefix sum inside a range covers about 1/4096 of a source.
RANGE_BITS = 12
#: A source is repeated at most this often.
MAX_EPOCHS = 3
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)


def measured(docs: DataFrame, size: Column, seed: int = 42) -> DataFrame:
    """``docs`` with its ``size`` in words and the random ``mix_key`` that orders a source's documents."""
    return docs.withColumns({"size": size, "mix_key": F.xxhash64(F.lit(seed), "doc_id", "text")})


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target`` in words.

    The targets share the total size by weight. A target stops at
    ``max_epochs`` times its source's size, and what it leaves is shared by
    weight among the others until none is above its limit. Sources are in
    code-point order, a missing source last.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    shared = totals.withColumns({"weight": weight, "limit": max_epochs * F.col("source_size")}).withColumns(
        {
            "left": F.sum("source_size").over(everything)
            - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
            "weights_left": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
            "total": F.sum("source_size").over(everything),
        }
    )
    # The share of one unit of weight, if all sources with a smaller limit per weight are at their limit.
    level = F.coalesce("left", "total") / F.col("weights_left")
    first_free = F.min(F.when(F.col("limit") > level * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), level.alias("level")))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.coalesce(first_free["level"] * F.col("weight"), F.col("limit").cast("double")))
    return shared.select("source", "source_size", target.alias("target"))


def source_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with each source's whole ``epochs``, and the ``cut_key`` up to which one more copy is taken.

    ``cut_words`` is what each document with the cut key itself still gives.
    """
    size, budget = F.col("source_size"), F.round("target").cast("long")
    epochs = F.when(size > 0, F.floor(budget / size)).otherwise(0).cast("long")
    plan = targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * size)
    part = F.shiftrightunsigned("mix_key", 64 - RANGE_BITS)
    # Keys are signed: flipping the first bit puts the ranges in key order.
    keyed = rows.select("source", "mix_key", "size", part.bitwiseXOR(F.lit(1 << (RANGE_BITS - 1))).alias("part"))

    def crossing(parts: DataFrame, order: str, start: Column) -> DataFrame:
        """The row of each source whose running total passes ``rest``; ``before`` is the total in front of it."""
        window = Window.partitionBy("source").orderBy(order)
        before = start + F.sum("size").over(window) - F.col("size")
        return parts.withColumn("before", before).filter(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size"))
        )

    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranges = keyed.groupBy("source", "part").agg(F.sum("size").alias("size"))
    left = plan.select("source", "rest")
    at_range = crossing(
        ranges.join(left, same_source(ranges, left)).drop(left["source"]), "part", F.lit(0)
    ).select("source", "part", "rest", F.col("before").alias("start"))
    inside = keyed.join(at_range, same_source(keyed, at_range) & (keyed["part"] == at_range["part"])).drop(
        at_range["source"], at_range["part"]
    )
    keys = inside.groupBy("source", "mix_key", "rest", "start").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    at_key = crossing(keys, "mix_key", F.col("start")).select(
        "source", F.col("mix_key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words")
    )
    return plan.join(at_key, same_source(plan, at_key), "left").drop(at_key["source"]).drop("rest")


def mixed(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` of :func:`measured` with ``source_size``, ``target``, ``taken`` and ``copies``.

    ``taken`` counts the words the mix takes from a document, repeats
    included; the document at the cut may give only a part. ``copies`` is the
    same in whole documents. Documents without words take nothing and follow
    the cut like the others. An empty table gives an empty mix, and repeated
    rows share what is taken at the cut evenly.
    """
    cuts = cuts.withColumnsRenamed({c: f"_{c}" for c in ("source", "epochs", "cut_key", "cut_words")})
    kept = [c for c in rows.columns if c not in {"source_size", "target", "taken", "copies"}]
    joined = rows.select(*kept).join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    extra = (
        F.when(F.col("mix_key") < F.col("_cut_key"), F.col("size"))
        .when(F.col("mix_key") == F.col("_cut_key"), F.col("_cut_words"))
        .otherwise(0)
    )
    at_cut = (F.col("mix_key") == F.col("_cut_key")) & (2 * F.col("_cut_words") >= F.col("size"))
    more = (F.col("mix_key") < F.col("_cut_key")) | at_cut
    return joined.select(
        *kept,
        "source_size",
        "target",
        (F.col("_epochs") * F.col("size") + extra).cast("long").alias("taken"),
        (F.col("_epochs") + F.coalesce(more, F.lit(False)).cast("int")).cast("int").alias("copies"),
    )
