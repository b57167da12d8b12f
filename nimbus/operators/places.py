"""Per-place time-series views: gaps, wet spells, transitions, latest state.

A place is ``(city, latitude, longitude)``: the weather service returns grid
coordinates, so one city name can cover many places. The instant of a reading
is its local ``event_time`` minus ``utc_offset_seconds``, a UTC wall-clock
time, so daylight-saving changes create neither gaps nor overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.conditions import condition_label
from nimbus.functions.timefuncs import (
    as_ntz_literal,
    ntz_epoch_micros,
    utc_instant,
    utc_now_literal,
)
from nimbus.operators.sequence import running_count, with_previous
from nimbus.schemas import PLACE

CELSIUS = "°C"
SLOT_MICROS = 15 * 60 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000


def _instant() -> Column:
    return utc_instant(F.col("event_time"), F.col("utc_offset_seconds"))


def _place_known() -> Column:
    return F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def coverage_gaps(readings: DataFrame) -> DataFrame:
    """Consecutive distinct instants of a place more than 15 minutes apart."""
    instants = (
        readings.filter(_place_known())
        .select(*PLACE, _instant().alias("instant"))
        .filter(F.col("instant").isNotNull())
        .distinct()
    )
    paired = with_previous(
        instants, PLACE, ["instant"], ["instant"], F.col("instant").cast("date")
    )
    gap = ntz_epoch_micros(F.col("instant")) - ntz_epoch_micros(F.col("prev_instant"))
    return paired.filter(gap > SLOT_MICROS).select(
        *PLACE,
        F.col("prev_instant").alias("gap_start"),
        F.col("instant").alias("gap_end"),
        (F.floor(gap / SLOT_MICROS) - 1).cast("bigint").alias("missing_slots"),
    )


def rain_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of wet 15-minute slots per place.

    A slot (place, instant) is wet when any of its rows has precipitation
    above zero; its amount is the largest such value. A run continues only to
    the very next slot of the place and only when that slot is exactly 15
    minutes later and wet.
    """
    slots = (
        readings.filter(_place_known())
        .select(*PLACE, _instant().alias("instant"), "precipitation")
        .filter(F.col("instant").isNotNull())
        .groupBy(*PLACE, "instant")
        .agg(F.max("precipitation").alias("_amount"))
        .withColumn("wet", F.coalesce(F.col("_amount") > 0, F.lit(False)))
    )
    day = F.col("instant").cast("date")
    paired = with_previous(slots, PLACE, ["instant"], ["instant", "wet"], day)
    follows = (
        F.coalesce(F.col("prev_wet"), F.lit(False))
        & (
            ntz_epoch_micros(F.col("instant")) - ntz_epoch_micros(F.col("prev_instant"))
            == SLOT_MICROS
        )
    )
    starts = paired.withColumn("_start", F.col("wet") & ~follows)
    numbered = running_count(starts, PLACE, ["instant"], "_start", day, "_episode")
    return (
        numbered.filter(F.col("wet"))
        .groupBy(*PLACE, "_episode")
        .agg(
            F.min("instant").alias("start_utc"),
            F.max("instant").alias("end_utc"),
            F.count(F.lit(1)).alias("slots"),
            F.sum("_amount").alias("total_precipitation"),
        )
        .drop("_episode")
    )


def condition_transitions(readings: DataFrame) -> DataFrame:
    """Counts of (previous label, label) between consecutive rows of a place.

    Rows order by instant, then id. Rows sharing a place and instant are
    first collapsed: when they all carry one label (repeated copies) they
    add ``n - 1`` same-label pairs without being ordered; only instants
    whose rows disagree are ordered by id. Pairs across instants come from
    one summary row per (place, instant), so repeated copies never pile up
    in a single ordered partition.
    """
    rows = readings.select(
        F.struct(*PLACE).alias("_k"),
        "id",
        _instant().alias("instant"),
        condition_label(F.col("weathercode")).alias("label"),
    ).filter(F.col("instant").isNotNull())
    per_instant = rows.groupBy("_k", "instant").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("label").alias("_lo"),
        F.max("label").alias("_hi"),
        F.min_by("label", "id").alias("_first"),
        F.max_by("label", "id").alias("_last"),
    )
    same = per_instant.filter((F.col("_lo") == F.col("_hi")) & (F.col("_n") > 1)).select(
        F.col("_lo").alias("from_label"), F.col("_lo").alias("to_label"), (F.col("_n") - 1).alias("_c")
    )
    mixed_instants = per_instant.filter(F.col("_lo") != F.col("_hi")).select("_k", "instant")
    by_id = Window.partitionBy("_k", "instant").orderBy("id")
    mixed = (
        rows.join(mixed_instants, ["_k", "instant"], "left_semi")
        .select(F.lag("label").over(by_id).alias("from_label"), F.col("label").alias("to_label"))
        .filter(F.col("from_label").isNotNull())
        .select("from_label", "to_label", F.lit(1).cast("bigint").alias("_c"))
    )
    across = with_previous(
        per_instant.select("_k", "instant", "_first", "_last"),
        ["_k"],
        ["instant"],
        ["_last"],
        F.col("instant").cast("date"),
    ).filter(F.col("prev__last").isNotNull()).select(
        F.col("prev__last").alias("from_label"), F.col("_first").alias("to_label"), F.lit(1).cast("bigint").alias("_c")
    )
    return (
        same.unionByName(mixed)
        .unionByName(across)
        .groupBy("from_label", "to_label")
        .agg(F.sum("_c").alias("transitions"))
    )


def latest_per_place(readings: DataFrame) -> DataFrame:
    """Each place's row with the latest instant (ties: largest id), with its label."""
    ranked = readings.select(
        *PLACE,
        _instant().alias("instant"),
        "id",
        "event_time",
        "temperature_2m",
        "weathercode",
    ).filter(F.col("instant").isNotNull())
    best = ranked.groupBy(*PLACE).agg(
        F.max_by(
            F.struct("instant", "id", "event_time", "temperature_2m", "weathercode"),
            F.struct("instant", "id"),
        ).alias("_b")
    )
    return best.select(
        *PLACE,
        F.col("_b.id").alias("id"),
        F.col("_b.event_time").alias("event_time"),
        F.col("_b.temperature_2m").alias("temperature_2m"),
        F.col("_b.weathercode").alias("weathercode"),
        condition_label(F.col("_b.weathercode")).alias("condition_label"),
        F.col("_b.instant").alias("instant"),
    )


def filled_temperature_series(readings: DataFrame, max_gap_minutes: int = 180) -> DataFrame:
    """Celsius temperature of each place every 15 minutes, with short gaps ``filled`` on a straight line.

    Of several readings of a place and instant the one with the largest id
    counts. Gaps of more than ``max_gap_minutes`` stay empty.
    """
    t = F.col("temperature_2m")
    celsius = F.when(F.col("temperature_unit") == CELSIUS, t).when(F.col("temperature_unit") == "°F", (t - 32) * 5 / 9)
    series = (
        readings.filter(_place_known())
        .select(*PLACE, "id", _instant().alias("instant"), celsius.alias("temperature_c"))
        .filter(F.col("instant").isNotNull() & F.col("temperature_c").isNotNull())
        .groupBy(*PLACE, "instant")
        .agg(F.max_by("temperature_c", "id").alias("temperature_c"))
    )
    paired = with_previous(series, PLACE, ["instant"], ["instant", "temperature_c"], F.col("instant").cast("date"))
    gap = ntz_epoch_micros(F.col("instant")) - ntz_epoch_micros(F.col("prev_instant"))
    slots = F.when(
        (gap > SLOT_MICROS) & (gap <= max_gap_minutes * 60_000_000), F.sequence(F.lit(1), F.floor((gap - 1) / SLOT_MICROS).cast("int"))
    )
    step = (F.col("temperature_c") - F.col("prev_temperature_c")) * SLOT_MICROS / gap
    added = F.transform(
        slots,
        lambda i: F.struct(
            F.timestamp_add("MINUTE", 15 * i, F.col("prev_instant")).alias("instant"),
            (F.col("prev_temperature_c") + i * step).alias("temperature_c"),
            F.lit(True).alias("filled"),
        ),
    )
    own = F.array(F.struct("instant", "temperature_c", F.lit(False).alias("filled")))
    return paired.select(*PLACE, F.inline(F.concat(own, F.coalesce(added, F.filter(own, lambda _: F.lit(False))))))


def stale_places(readings: DataFrame, as_of=None, max_age_minutes: int = 60) -> DataFrame:
    """Places whose latest instant is earlier than ``as_of`` minus the allowed age."""
    now = utc_now_literal() if as_of is None else as_ntz_literal(as_of)
    cutoff = F.timestamp_add("MINUTE", F.lit(-int(max_age_minutes)), now)
    latest = (
        readings.filter(_place_known())
        .select(*PLACE, _instant().alias("instant"))
        .filter(F.col("instant").isNotNull())
        .groupBy(*PLACE)
        .agg(F.max("instant").alias("last_instant"))
    )
    minutes = F.floor(
        (ntz_epoch_micros(now) - ntz_epoch_micros(F.col("last_instant"))) / 60_000_000
    ).cast("bigint")
    return latest.filter(F.col("last_instant") < cutoff).select(
        *PLACE, "last_instant", minutes.alias("minutes_since")
    )


def trailing_day_temperature(readings: DataFrame) -> DataFrame:
    """Per reading: mean Celsius temperature of its place over the preceding 24 hours.

    The window is ``(t - 24h, t]`` on the instant, so every reading of a
    place at one instant gets the same answer. It is computed once per
    (place, instant): Celsius values are pre-summed per (place, instant) and
    sent to their own UTC day and the next one, so each day's partition holds
    all values its instants can reach and no partition grows beyond two days
    of one place. The answers are then joined back to the readings.
    """
    base = readings.select(
        "id",
        F.struct(*PLACE).alias("_k"),
        ntz_epoch_micros(_instant()).alias("_t"),
        "temperature_2m",
        "temperature_unit",
    ).filter(F.col("_t").isNotNull())
    day = F.floor(F.col("_t") / DAY_MICROS)
    per_instant = base.groupBy("_k", "_t").agg(
        F.sum(F.when(F.col("temperature_unit") == CELSIUS, F.col("temperature_2m"))).alias("_s"),
        F.count(F.when(F.col("temperature_unit") == CELSIUS, F.col("temperature_2m"))).alias("_c"),
    )
    values = per_instant.filter(F.col("_c") > 0).select(
        "_k", "_t", "_s", "_c", F.explode(F.array(day, day + 1)).alias("_day"), F.lit(False).alias("_target")
    )
    targets = per_instant.select(
        "_k",
        "_t",
        F.lit(None).cast("double").alias("_s"),
        F.lit(None).cast("bigint").alias("_c"),
        day.alias("_day"),
        F.lit(True).alias("_target"),
    )
    frame = (
        Window.partitionBy("_k", "_day")
        .orderBy("_t")
        .rangeBetween(-(DAY_MICROS - 1), Window.currentRow)
    )
    answers = (
        values.unionByName(targets)
        .select(
            "_k",
            "_t",
            "_target",
            F.sum("_s").over(frame).alias("_sum"),
            F.coalesce(F.sum("_c").over(frame), F.lit(0)).alias("samples"),
        )
        .filter(F.col("_target"))
        .select(
            "_k",
            "_t",
            F.when(F.col("samples") > 0, F.col("_sum") / F.col("samples")).alias("mean_24h"),
            F.col("samples").cast("bigint").alias("samples"),
        )
    )
    return base.select("id", "_k", "_t").join(answers, ["_k", "_t"]).select("id", "mean_24h", "samples")


# Reference SQL (DuckDB dialect) stating what each view returns, with plain
# windows over whole places.
_INSTANT_SQL = "event_time - to_seconds(utc_offset_seconds)"

COVERAGE_GAPS_SQL = f"""
WITH i AS (SELECT DISTINCT city, latitude, longitude, {_INSTANT_SQL} AS instant
           FROM weather_readings WHERE city IS NOT NULL AND latitude IS NOT NULL
             AND longitude IS NOT NULL AND {_INSTANT_SQL} IS NOT NULL),
p AS (SELECT *, lag(instant) OVER (PARTITION BY city, latitude, longitude ORDER BY instant) AS prev FROM i)
SELECT city, latitude, longitude, prev AS gap_start, instant AS gap_end,
       CAST(floor(epoch_us(instant - prev) / 900000000) - 1 AS BIGINT) AS missing_slots
FROM p WHERE prev IS NOT NULL AND instant - prev > INTERVAL 15 MINUTE
"""

RAIN_EPISODES_SQL = f"""
WITH s AS (SELECT city, latitude, longitude, {_INSTANT_SQL} AS instant, max(precipitation) AS amount
           FROM weather_readings WHERE city IS NOT NULL AND latitude IS NOT NULL
             AND longitude IS NOT NULL AND {_INSTANT_SQL} IS NOT NULL GROUP BY 1, 2, 3, 4),
w AS (SELECT *, coalesce(amount > 0, false) AS wet FROM s),
p AS (SELECT *, lag(instant) OVER o AS prev_instant, lag(wet) OVER o AS prev_wet FROM w
      WINDOW o AS (PARTITION BY city, latitude, longitude ORDER BY instant)),
st AS (SELECT *, wet AND NOT (coalesce(prev_wet, false) AND instant - prev_instant = INTERVAL 15 MINUTE) AS start FROM p),
n AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY city, latitude, longitude ORDER BY instant) AS ep FROM st)
SELECT city, latitude, longitude, min(instant) AS start_utc, max(instant) AS end_utc,
       count(*) AS slots, sum(amount) AS total_precipitation
FROM n WHERE wet GROUP BY city, latitude, longitude, ep
"""

CONDITION_TRANSITIONS_SQL = f"""
WITH r AS (SELECT city, latitude, longitude, id, {_INSTANT_SQL} AS instant,
                  CASE WHEN weathercode = 0 THEN 'Clear Sky'
                       WHEN weathercode BETWEEN 1 AND 3 THEN 'Partly Cloudy'
                       WHEN weathercode IN (45, 48) THEN 'Foggy'
                       WHEN weathercode BETWEEN 51 AND 67 THEN 'Rainy'
                       WHEN weathercode BETWEEN 71 AND 77 THEN 'Snowy'
                       WHEN weathercode BETWEEN 80 AND 99 THEN 'Stormy'
                       ELSE 'Other' END AS label
           FROM weather_readings WHERE {_INSTANT_SQL} IS NOT NULL),
p AS (SELECT label, lag(label) OVER (PARTITION BY city, latitude, longitude ORDER BY instant, id) AS prev FROM r)
SELECT prev AS from_label, label AS to_label, count(*) AS transitions
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""

TRAILING_DAY_TEMPERATURE_SQL = f"""
WITH r AS (SELECT id, city, latitude, longitude, {_INSTANT_SQL} AS instant,
                  CASE WHEN temperature_unit = '°C' THEN temperature_2m END AS t
           FROM weather_readings WHERE {_INSTANT_SQL} IS NOT NULL)
SELECT id, avg(t) OVER w AS mean_24h, count(t) OVER w AS samples FROM r
WINDOW w AS (PARTITION BY city, latitude, longitude ORDER BY instant
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""

STALE_PLACES_SQL = """
SELECT city, latitude, longitude, max(instant) AS last_instant,
       floor(epoch(TIMESTAMP '2026-09-20 00:00:00' - max(instant)) / 60)::BIGINT AS minutes_since
FROM (SELECT city, latitude, longitude, event_time - to_seconds(utc_offset_seconds) AS instant FROM weather_readings)
WHERE instant IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL HAVING max(instant) < TIMESTAMP '2026-09-20 00:00:00' - INTERVAL 60 MINUTE
"""

FILLED_TEMPERATURE_SERIES_SQL = """
WITH r AS (
  SELECT city, latitude, longitude, event_time - to_seconds(utc_offset_seconds) AS instant,
         max_by(CASE temperature_unit WHEN '°C' THEN temperature_2m ELSE (temperature_2m - 32) * 5 / 9 END, id) AS t
  FROM weather_readings
  WHERE temperature_unit IN ('°C', '°F') AND temperature_2m IS NOT NULL AND event_time IS NOT NULL
    AND utc_offset_seconds IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL),
g AS (SELECT *, lead(instant) OVER w AS next, lead(t) OVER w AS next_t FROM r
      WINDOW w AS (PARTITION BY city, latitude, longitude ORDER BY instant))
SELECT city, latitude, longitude, instant, t AS temperature_c, false AS filled FROM r
UNION ALL
SELECT city, latitude, longitude, s, t + (next_t - t) * epoch(s - instant) / epoch(next - instant), true
FROM (SELECT *, unnest(range(instant + INTERVAL 15 MINUTE, next, INTERVAL 15 MINUTE)) AS s
      FROM g WHERE next - instant <= INTERVAL 3 HOUR)
"""
