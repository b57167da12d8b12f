"""Shards of near-equal size through fixed virtual slots.

Records hash into a fixed number of slots. Only the totals of the slots, never
more than ``SLOTS`` rows, decide which shard holds which slot. The map of slots
to shards is stored by version; rebalancing edits it by moving few slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def record_columns() -> dict[str, Column]:
    """``size`` in bytes (UTF-8 text and a line end), ``text_crc32`` and ``virtual_slot`` of a document.

    The slot depends on the text besides the id, so that records with a
    repeated or missing id spread over the slots.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")))
    return {
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"),
        "text_crc32": crc,
        "virtual_slot": F.pmod(F.xxhash64("doc_id", crc), F.lit(SLOTS)).cast("int"),
    }


def slot_totals(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that holds records."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    return {slot: (size, rows) for slot, size, rows in totals.collect()}


def assign_slots(totals: dict[int, tuple[int, int]], shards: int) -> list[int]:
    """A new map: the largest slots first, each to the shard with the fewest bytes."""
    load = [(0, shard) for shard in range(shards)]
    assigned = [0] * SLOTS
    for slot in sorted(range(SLOTS), key=lambda s: (-totals.get(s, (0, 0))[0], s)):
        size, shard = load[0]
        heapq.heapreplace(load, (size + totals.get(slot, (0, 0))[0], shard))
        assigned[slot] = shard
    return assigned


def rebalance_slots(assigned: list[int], totals: dict[int, tuple[int, int]], shards: int) -> list[int]:
    """An edited map for ``shards`` shards: slots move from the fullest to the emptiest shard while that evens them out.

    Slots of shards that no longer exist are dealt out first.
    """
    size = [totals.get(s, (0, 0))[0] for s in range(SLOTS)]
    edited, load, held = list(assigned), [0] * shards, [[] for _ in range(shards)]
    homeless = []
    for slot in sorted(range(SLOTS), key=lambda s: size[s]):
        if edited[slot] < shards:
            load[edited[slot]] += size[slot]
            held[edited[slot]].append(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        edited[slot] = shard
        load[shard] += size[slot]
        held[shard].append(slot)

    for slot in reversed(homeless):
        put(slot, load.index(min(load)))
    for _ in range(SLOTS):
        full, empty = load.index(max(load)), load.index(min(load))
        movable = [s for s in held[full] if 0 < size[s] < load[full] - load[empty]]
        if not movable:
            break
        slot = min(movable, key=lambda s: abs(size[s] - (load[full] - load[empty]) / 2))
        held[full].remove(slot)
        load[full] -= size[slot]
        put(slot, empty)
    return edited


def write_map(spark: SparkSession, path: str, version: int, assigned: list[int], totals: dict[int, tuple[int, int]]) -> None:
    """Store one version of the map: ``virtual_slot``, ``shard`` and ``first``, the slot's first place in its shard."""
    place, firsts = {}, []
    for slot, shard in enumerate(assigned):
        firsts.append(place.get(shard, 0))
        place[shard] = firsts[-1] + totals.get(slot, (0, 0))[1]
    at = lambda values, kind: F.element_at(F.split(F.lit(",".join(map(str, values))), ","), F.col("id").cast("int") + 1).cast(kind)
    spark.range(0, SLOTS, 1, 1).select(
        F.col("id").cast("int").alias("virtual_slot"), at(assigned, "int").alias("shard"), at(firsts, "long").alias("first")
    ).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the slot-to-shard map."""
    return spark.read.parquet(f"{path}/version={version}")


def sharded(docs: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``virtual_slot`` and ``shard``; version 0 of the map is stored in ``path``.

    Shards differ by about one slot's bytes. Missing texts count as empty,
    columns with these names are replaced and an empty table stays empty.
    """
    records = docs.drop("shard", "first").withColumns(record_columns())
    totals = slot_totals(records)
    write_map(docs.sparkSession, path, 0, assign_slots(totals, shards), totals)
    # The map has SLOTS rows at any input size.
    return records.join(F.broadcast(read_map(docs.sparkSession, path, 0)), "virtual_slot")


def numbered(records: DataFrame) -> DataFrame:
    """Sharded records with ``slot``, their place in the shard from 0 without gaps.

    Places are counted inside each virtual slot, so no task sorts a whole shard.
    """
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.withColumn("slot", F.col("first") + F.row_number().over(order) - 1)
