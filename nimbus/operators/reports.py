"""Dashboard reports over stored readings.

Each function takes the readings DataFrame (any source with the reading
columns) and returns the small aggregate behind one chart. Time buckets are
taken on the local wall clock stored in ``event_time``; nothing depends on
the session time zone. Aggregations are plain ``groupBy`` so Spark combines
partial results before the shuffle, which keeps a very frequent key cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conditions import condition_label, temperature_band
from nimbus.functions.timefuncs import (
    as_ntz_literal,
    day_start,
    hour_start,
    local_date,
    utc_instant,
    utc_now_literal,
)
from nimbus.schemas import READING_COLUMNS

CELSIUS = "°C"
KMH = "km/h"


def _as_of(as_of) -> Column:
    return utc_now_literal() if as_of is None else as_ntz_literal(as_of)


def daily_volume(readings: DataFrame) -> DataFrame:
    """Readings per wall-clock day over all history, newest first, NULL day first."""
    return (
        readings.groupBy(day_start(F.col("event_time")).alias("date"))
        .agg(F.count(F.lit(1)).alias("total_records"))
        .orderBy(F.col("date").desc_nulls_first())
    )


def hourly_trend(readings: DataFrame) -> DataFrame:
    """Mean temperature and total precipitation per wall-clock hour, newest first."""
    return (
        readings.groupBy(hour_start(F.col("event_time")).alias("time"))
        .agg(
            F.avg("temperature_2m").alias("temp"),
            F.sum("precipitation").alias("rain_intensity"),
        )
        .orderBy(F.col("time").desc_nulls_first())
    )


def recent_temperature(readings: DataFrame, as_of=None) -> DataFrame:
    """Mean temperature of readings strictly later than ``as_of`` minus one hour.

    No upper bound: readings after ``as_of`` count. Always one row.
    """
    cutoff = F.timestamp_add("HOUR", F.lit(-1), _as_of(as_of))
    return readings.filter(F.col("event_time") > cutoff).agg(
        F.avg("temperature_2m").alias("avg_temp")
    )


def condition_mix(readings: DataFrame, as_of=None) -> DataFrame:
    """Readings per condition label at or after ``as_of`` minus 24 hours, largest first."""
    cutoff = F.timestamp_add("HOUR", F.lit(-24), _as_of(as_of))
    return (
        readings.filter(F.col("event_time") >= cutoff)
        .groupBy(condition_label(F.col("weathercode")).alias("condition_label"))
        .agg(F.count(F.lit(1)).alias("city_count"))
        .orderBy(F.col("city_count").desc(), F.col("condition_label"))
    )


def dashboard(readings: DataFrame, as_of=None) -> DataFrame:
    """All four dashboard charts in one table: ``chart``, ``bucket``, ``label``, ``readings``, ``temp``, ``rain``.

    Columns that a chart does not have are NULL.
    """
    charts = {
        "daily_volume": (daily_volume, {"bucket": "date", "readings": "total_records"}),
        "hourly_trend": (hourly_trend, {"bucket": "time", "temp": "temp", "rain": "rain_intensity"}),
        "recent_temperature": (lambda rows: recent_temperature(rows, as_of), {"temp": "avg_temp"}),
        "condition_mix": (
            lambda rows: condition_mix(rows, as_of),
            {"label": "condition_label", "readings": "city_count"},
        ),
    }
    columns = {"bucket": "timestamp_ntz", "label": "string", "readings": "bigint", "temp": "double", "rain": "double"}
    parts = []
    for name, (build, source) in charts.items():
        values = [F.col(source[c]) if c in source else F.lit(None) for c in columns]
        cells = [v.cast(t).alias(c) for v, (c, t) in zip(values, columns.items())]
        parts.append(build(readings).select(F.lit(name).alias("chart"), *cells))
    return reduce(DataFrame.unionByName, parts)


def condition_labels(readings: DataFrame) -> DataFrame:
    """Condition label of every reading."""
    return readings.select(
        "id", "weathercode", condition_label(F.col("weathercode")).alias("condition_label")
    )


def temperature_bands(readings: DataFrame) -> DataFrame:
    """Gauge band of every reading's temperature, as stored."""
    return readings.select(
        "id", "temperature_2m", temperature_band(F.col("temperature_2m")).alias("band")
    )


def readings_utc(readings: DataFrame) -> DataFrame:
    """Every reading's local time converted to UTC with its stored offset."""
    return readings.select(
        "id",
        "event_time",
        "utc_offset_seconds",
        utc_instant(F.col("event_time"), F.col("utc_offset_seconds")).alias("event_time_utc"),
    )


def unit_mismatch(readings: DataFrame) -> DataFrame:
    """Readings per (temperature unit, wind unit), flagging all but Celsius and km/h."""
    expected = F.coalesce(
        (F.col("temperature_unit") == CELSIUS) & (F.col("wind_speed_unit") == KMH), F.lit(False)
    )
    return (
        readings.groupBy("temperature_unit", "wind_speed_unit")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("expected", expected)
    )


def column_null_counts(readings: DataFrame) -> DataFrame:
    """Null count of each of the 27 reading columns, in one pass over the table."""
    sums = readings.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in READING_COLUMNS],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in READING_COLUMNS]
    )
    return sums.select(F.inline(pairs), F.col("_total").alias("total_rows"))


def condition_mix_by_city(readings: DataFrame) -> DataFrame:
    """Readings per (city, condition label) over all history."""
    return readings.groupBy(
        "city", condition_label(F.col("weathercode")).alias("condition_label")
    ).agg(F.count(F.lit(1)).alias("readings"))


def condition_mix_daily(readings: DataFrame) -> DataFrame:
    """Readings per (wall-clock day, condition label)."""
    return (
        readings.filter(F.col("event_time").isNotNull())
        .groupBy(
            local_date(F.col("event_time")).alias("day"),
            condition_label(F.col("weathercode")).alias("condition_label"),
        )
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def _celsius(col: str) -> Column:
    return F.when(F.col("temperature_unit") == CELSIUS, F.col(col))


def city_daily_summary(readings: DataFrame) -> DataFrame:
    """Per place and wall-clock day: count, Celsius extremes and mean, precipitation."""
    t = _celsius("temperature_2m")
    return (
        readings.filter(F.col("event_time").isNotNull())
        .groupBy("city", "latitude", "longitude", local_date(F.col("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
            F.avg(t).alias("mean_temp"),
            F.sum("precipitation").alias("total_precipitation"),
        )
    )


def hourly_trend_by_city(readings: DataFrame) -> DataFrame:
    """Per place and wall-clock hour: Celsius mean, precipitation and count."""
    return (
        readings.filter(F.col("event_time").isNotNull())
        .groupBy("city", "latitude", "longitude", hour_start(F.col("event_time")).alias("hour"))
        .agg(
            F.avg(_celsius("temperature_2m")).alias("temp"),
            F.sum("precipitation").alias("precipitation"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Hottest and coldest city of each wall-clock day (ties: smallest city)."""
    t, city = F.col("temperature_2m"), F.col("city")
    # Plain numbers are combined by hashing; only one row per day and city is left to compare by name.
    cities = (
        readings.filter(
            (F.col("temperature_unit") == CELSIUS)
            & t.isNotNull()
            & F.col("event_time").isNotNull()
            & city.isNotNull()
        )
        .groupBy(local_date(F.col("event_time")).alias("day"), "city")
        .agg(F.min(-t).alias("minus_high"), F.min(t).alias("low"))
    )
    return (
        cities.groupBy("day")
        .agg(
            F.min(F.struct("minus_high", "city")).alias("hot"),
            F.min(F.struct("low", "city")).alias("cold"),
        )
        .select(
            "day",
            F.col("hot.city").alias("hottest_city"),
            (-F.col("hot.minus_high")).alias("max_temp"),
            F.col("cold.city").alias("coldest_city"),
            F.col("cold.low").alias("min_temp"),
        )
    )


def windiest_cities(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` places by strongest gust in km/h, ranked 1..top."""
    best = (
        readings.filter(
            (F.col("wind_speed_unit") == KMH)
            & F.col("wind_gusts_10m").isNotNull()
            & F.col("city").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .groupBy("city", "latitude", "longitude")
        .agg(F.max("wind_gusts_10m").alias("max_gust"))
    )
    order = [F.col("max_gust").desc(), F.col("city"), F.col("latitude"), F.col("longitude")]
    # orderBy + limit plans as a per-partition top-k merged once, so only
    # ``top`` rows per partition ever leave their task.
    leaders = best.orderBy(*order).limit(top)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return leaders.select(rank.alias("rank"), "city", "latitude", "longitude", "max_gust")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each report returns; the test suite compares the operators with it.
LABEL_CASE_SQL = """CASE
    WHEN weathercode = 0 THEN 'Clear Sky'
    WHEN weathercode BETWEEN 1 AND 3 THEN 'Partly Cloudy'
    WHEN weathercode IN (45, 48) THEN 'Foggy'
    WHEN weathercode BETWEEN 51 AND 67 THEN 'Rainy'
    WHEN weathercode BETWEEN 71 AND 77 THEN 'Snowy'
    WHEN weathercode BETWEEN 80 AND 99 THEN 'Stormy'
    ELSE 'Other' END"""

DAILY_VOLUME_SQL = """
SELECT date_trunc('day', event_time) AS date, count(*) AS total_records
FROM weather_readings GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

HOURLY_TREND_SQL = """
SELECT date_trunc('hour', event_time) AS time, avg(temperature_2m) AS temp,
       sum(precipitation) AS rain_intensity
FROM weather_readings GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

RECENT_TEMPERATURE_SQL = """
SELECT avg(temperature_2m) AS avg_temp FROM weather_readings
WHERE event_time > TIMESTAMP '2026-09-20 00:00:00' - INTERVAL 1 HOUR
"""

CONDITION_MIX_SQL = f"""
SELECT {LABEL_CASE_SQL} AS condition_label, count(*) AS city_count
FROM weather_readings
WHERE event_time >= TIMESTAMP '2026-09-20 00:00:00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 2 DESC
"""

CONDITION_LABELS_SQL = f"""
SELECT id, weathercode, {LABEL_CASE_SQL} AS condition_label FROM weather_readings
"""

TEMPERATURE_BANDS_SQL = """
SELECT id, temperature_2m, CASE
    WHEN temperature_2m >= -10 AND temperature_2m < 15 THEN 'Cold'
    WHEN temperature_2m >= 15 AND temperature_2m < 30 THEN 'Moderate'
    WHEN temperature_2m >= 30 AND temperature_2m <= 50 THEN 'Hot' END AS band
FROM weather_readings
"""

READINGS_UTC_SQL = """
SELECT id, event_time, utc_offset_seconds,
       event_time - to_seconds(utc_offset_seconds) AS event_time_utc
FROM weather_readings
"""

UNIT_MISMATCH_SQL = """
SELECT temperature_unit, wind_speed_unit, count(*) AS readings,
       coalesce(temperature_unit = '°C' AND wind_speed_unit = 'km/h', false) AS expected
FROM weather_readings GROUP BY 1, 2
"""

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM weather_readings"
    for c in READING_COLUMNS
)

CONDITION_MIX_BY_CITY_SQL = f"""
SELECT city, {LABEL_CASE_SQL} AS condition_label, count(*) AS readings
FROM weather_readings GROUP BY 1, 2
"""

CONDITION_MIX_DAILY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, {LABEL_CASE_SQL} AS condition_label, count(*) AS readings
FROM weather_readings WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

CITY_DAILY_SUMMARY_SQL = """
SELECT city, latitude, longitude, CAST(event_time AS DATE) AS day, count(*) AS readings,
       min(temperature_2m) FILTER (WHERE temperature_unit = '°C') AS min_temp,
       max(temperature_2m) FILTER (WHERE temperature_unit = '°C') AS max_temp,
       avg(temperature_2m) FILTER (WHERE temperature_unit = '°C') AS mean_temp,
       sum(precipitation) AS total_precipitation
FROM weather_readings WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 4
"""

HOURLY_TREND_BY_CITY_SQL = """
SELECT city, latitude, longitude, date_trunc('hour', event_time) AS hour,
       avg(temperature_2m) FILTER (WHERE temperature_unit = '°C') AS temp,
       sum(precipitation) AS precipitation, count(*) AS readings
FROM weather_readings WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 4
"""

DAILY_EXTREMES_SQL = """
WITH r AS (
  SELECT CAST(event_time AS DATE) AS day, city, temperature_2m AS t FROM weather_readings
  WHERE temperature_unit = '°C' AND temperature_2m IS NOT NULL
    AND event_time IS NOT NULL AND city IS NOT NULL)
SELECT day,
       arg_min(city, (-t, city)) AS hottest_city, max(t) AS max_temp,
       arg_min(city, (t, city)) AS coldest_city, min(t) AS min_temp
FROM r GROUP BY day
"""

WINDIEST_CITIES_SQL = """
WITH p AS (
  SELECT city, latitude, longitude, max(wind_gusts_10m) AS max_gust FROM weather_readings
  WHERE wind_speed_unit = 'km/h' AND wind_gusts_10m IS NOT NULL AND city IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY max_gust DESC, city, latitude, longitude) AS INTEGER) AS rank,
       city, latitude, longitude, max_gust
FROM p ORDER BY rank LIMIT 10
"""
