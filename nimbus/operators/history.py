"""Histories: every observation once, and the versions of each place's current conditions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.conditions import condition_label
from nimbus.functions.timefuncs import utc_instant
from nimbus.operators.sequence import running_count
from nimbus.schemas import PLACE

#: Two to this power consecutive ids are ordered together, which bounds a task whatever a place holds.
BLOCK_BITS = 20


def _instant() -> Column:
    return utc_instant(F.col("event_time"), F.col("utc_offset_seconds"))


def observation_history(stored: DataFrame, topic: DataFrame, landing: DataFrame) -> DataFrame:
    """Each observation of a place and instant once, in UTC and metric units.

    ``stored`` are stored readings (``id``), ``topic`` decoded messages
    (``partition``, ``offset``) and ``landing`` decoded documents
    (``object_key``). Values come from one candidate: stored rows before topic
    rows before landing documents, and the largest position among those.
    Candidates without a place or an instant are left out. Units other than
    °C, °F, km/h and mp/h give NULL.
    """

    def candidates(rows: DataFrame, rank: int, source: str, major: str, minor: str, key: str) -> DataFrame:
        position = F.struct(
            F.lit(rank).alias("rank"),
            F.expr(major).cast("bigint").alias("major"),
            F.expr(minor).cast("bigint").alias("minor"),
            F.expr(key).cast("string").alias("key"),
        )
        t, wind = F.col("temperature_2m"), F.col("wind_speed_10m")
        values = F.struct(
            F.lit(source).alias("source"),
            F.when(F.col("temperature_unit") == "°C", t)
            .when(F.col("temperature_unit") == "°F", (t - 32) * 5 / 9)
            .alias("temperature_c"),
            F.when(F.col("wind_speed_unit") == "km/h", wind)
            .when(F.col("wind_speed_unit") == "mp/h", wind * 1.609344)
            .alias("wind_speed_kmh"),
            "precipitation",
            "weathercode",
        )
        return rows.select(*PLACE, _instant().alias("instant"), position.alias("_position"), values.alias("_values"))

    everything = reduce(
        DataFrame.unionByName,
        [
            candidates(stored, 3, "stored", "id", "NULL", "NULL"),
            candidates(topic, 2, "topic", "partition", "offset", "NULL"),
            candidates(landing, 1, "landing", "NULL", "NULL", "object_key"),
        ],
    ).dropna(subset=["instant", "city"])
    # dropna would take NaN coordinates for missing ones.
    located = everything.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        located.groupBy(*PLACE, "instant")
        .agg(F.count(F.lit(1)).alias("copies"), F.max_by("_values", "_position").alias("_v"))
        .select(
            *PLACE,
            "instant",
            "_v.source",
            "copies",
            "_v.temperature_c",
            "_v.wind_speed_kmh",
            "_v.precipitation",
            "_v.weathercode",
        )
    )


def new_condition_versions(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Versions that readings add to the ``history`` of current conditions, merged one by one in id order.

    A reading makes a new version of its place unless an earlier one has a
    later instant. Readings up to the largest id in ``history`` were merged
    before and add nothing.
    """
    merged = history.agg(F.max("id").alias("_merged"))
    newest = history.groupBy(F.struct(*PLACE).alias("_k")).agg(
        F.max("version").alias("_version"), F.max("instant").alias("_known")
    )
    rows = (
        readings.select(
            F.struct(*PLACE).alias("_k"),
            "id",
            _instant().alias("instant"),
            "event_time",
            "temperature_2m",
            "weathercode",
            F.shiftright("id", BLOCK_BITS).alias("_block"),
        )
        .filter(F.col("instant").isNotNull())
        # One row, so this is no more than a filter.
        .join(F.broadcast(merged), F.col("_merged").isNull() | (F.col("id") > F.col("_merged")))
    )
    earlier = Window.partitionBy("_k", "_block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_k", "_block").agg(F.max("instant").alias("_top"))
    earlier_blocks = Window.partitionBy("_k").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_k", "_block", F.max("_top").over(earlier_blocks).alias("_before"))
    latest = F.greatest("_seen", "_before", "_known")
    versions = (
        rows.withColumn("_seen", F.max("instant").over(earlier))
        .join(before, ["_k", "_block"])
        .join(newest, "_k", "left")
        .filter(latest.isNull() | (F.col("instant") >= latest))
        .withColumn("_new", F.lit(True))
    )
    numbered = running_count(versions, ["_k"], ["id"], "_new", F.col("_block"), "_n")
    return numbered.select(
        "_k.*",
        (F.coalesce("_version", F.lit(0)) + F.col("_n")).alias("version"),
        "id",
        "event_time",
        "temperature_2m",
        "weathercode",
        condition_label(F.col("weathercode")).alias("condition_label"),
        "instant",
    )


def with_replacements(history: DataFrame) -> DataFrame:
    """Add ``replaced_by``, the id of the place's next version (NULL for the newest)."""
    following = history.select(
        F.struct(*PLACE).alias("_k"), (F.col("version") - 1).alias("version"), F.col("id").alias("replaced_by")
    )
    return (
        history.withColumn("_k", F.struct(*PLACE)).join(following, ["_k", "version"], "left").select(*history.columns, "replaced_by")
    )


# Reference SQL (DuckDB dialect) stating the versions after all readings are merged.
CONDITION_HISTORY_SQL = """
WITH r AS (SELECT city, latitude, longitude, id, event_time, temperature_2m, weathercode,
                  event_time - to_seconds(utc_offset_seconds) AS instant FROM weather_readings),
s AS (SELECT *, max(instant) OVER (PARTITION BY city, latitude, longitude ORDER BY id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM r WHERE instant IS NOT NULL)
SELECT city, latitude, longitude, row_number() OVER p AS version, id, event_time, temperature_2m, weathercode,
       CASE WHEN weathercode = 0 THEN 'Clear Sky' WHEN weathercode BETWEEN 1 AND 3 THEN 'Partly Cloudy'
            WHEN weathercode IN (45, 48) THEN 'Foggy' WHEN weathercode BETWEEN 51 AND 67 THEN 'Rainy'
            WHEN weathercode BETWEEN 71 AND 77 THEN 'Snowy' WHEN weathercode BETWEEN 80 AND 99 THEN 'Stormy'
            ELSE 'Other' END AS condition_label,
       lead(id) OVER p AS replaced_by
FROM s WHERE seen IS NULL OR instant >= seen
WINDOW p AS (PARTITION BY city, latitude, longitude ORDER BY id)
"""
