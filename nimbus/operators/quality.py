"""Data-quality views of the readings table: repeats, conflicts, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.schemas import PLACE, READING_COLUMNS

CELSIUS = "°C"
PLACE_TIME = PLACE + ["event_time"]


def reading_duplicates(readings: DataFrame) -> DataFrame:
    """Place-times held by more than one row, with copies and distinct versions.

    Two aggregation levels: rows are first combined per exact content (copies
    collapse map-side), then versions and copies are summed per place-time.
    """
    content = [c for c in READING_COLUMNS if c not in PLACE_TIME]
    keyed = readings.filter(
        F.col("city").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("event_time").isNotNull()
    )
    per_version = keyed.groupBy(*PLACE_TIME, *content).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*PLACE_TIME)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct 27-column content, with its smallest id and copy count."""
    return (
        readings.groupBy(*READING_COLUMNS)
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", *READING_COLUMNS, "copies")
    )


def temperature_anomalies(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Celsius readings more than ``sigmas`` population deviations from their place's mean.

    Place statistics come from a partial aggregation; the join back to the
    readings is left to adaptive execution (broadcast when the statistics are
    small, skew-split otherwise).
    """
    usable = readings.filter(
        (F.col("temperature_unit") == CELSIUS)
        & F.col("temperature_2m").isNotNull()
        & F.col("city").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select("id", *PLACE, "event_time", "temperature_2m")
    stats = usable.groupBy(*PLACE).agg(
        F.avg("temperature_2m").alias("_mean"), F.stddev_pop("temperature_2m").alias("_sd")
    ).filter(F.col("_sd") > 0)
    z = (F.col("temperature_2m") - F.col("_mean")) / F.col("_sd")
    return (
        usable.join(stats, PLACE)
        .filter(F.abs(F.col("temperature_2m") - F.col("_mean")) > F.lit(sigmas) * F.col("_sd"))
        .select("id", *PLACE, "event_time", "temperature_2m", z.alias("z"))
    )


# Reference SQL (DuckDB dialect) stating what each view returns.
_OTHER_23 = ", ".join(c for c in READING_COLUMNS if c not in PLACE_TIME)

READING_DUPLICATES_SQL = f"""
WITH k AS (SELECT * FROM weather_readings WHERE city IS NOT NULL AND latitude IS NOT NULL
           AND longitude IS NOT NULL AND event_time IS NOT NULL)
SELECT city, latitude, longitude, event_time, count(*) AS copies,
       count(DISTINCT ({_OTHER_23})) AS versions,
       count(DISTINCT ({_OTHER_23})) > 1 AS conflicting
FROM k GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

DEDUP_READINGS_SQL = f"""
SELECT min(id) AS id, {", ".join(READING_COLUMNS)}, count(*) AS copies
FROM weather_readings GROUP BY ALL
"""

TEMPERATURE_ANOMALIES_SQL = """
WITH u AS (SELECT id, city, latitude, longitude, event_time, temperature_2m FROM weather_readings
           WHERE temperature_unit = '°C' AND temperature_2m IS NOT NULL AND city IS NOT NULL
             AND latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT city, latitude, longitude, avg(temperature_2m) AS m, stddev_pop(temperature_2m) AS sd
      FROM u GROUP BY 1, 2, 3)
SELECT u.id, u.city, u.latitude, u.longitude, u.event_time, u.temperature_2m,
       (u.temperature_2m - s.m) / s.sd AS z
FROM u JOIN s USING (city, latitude, longitude)
WHERE s.sd > 0 AND abs(u.temperature_2m - s.m) > 3 * s.sd
"""
