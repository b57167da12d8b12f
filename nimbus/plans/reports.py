"""Jobs over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators import approx, history, landing, messages, nearest, places, quality, reports
from nimbus.sources import tables


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Readings per wall-clock day, newest first."""
    return reports.daily_volume(tables.readings(spark, root))


def hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean temperature and total precipitation, newest first."""
    return reports.hourly_trend(tables.readings(spark, root))


def recent_temperature(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Gauge value: mean temperature after ``as_of`` minus one hour (default now, UTC)."""
    return reports.recent_temperature(tables.readings(spark, root), as_of)


def condition_mix(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Pie chart: readings per condition label over the last 24 hours."""
    return reports.condition_mix(tables.readings(spark, root), as_of)


def condition_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_labels(tables.readings(spark, root))


def temperature_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.temperature_bands(tables.readings(spark, root))


def readings_utc(spark: SparkSession, root: str) -> DataFrame:
    return reports.readings_utc(tables.readings(spark, root))


def unit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_mismatch(tables.readings(spark, root))


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.column_null_counts(tables.readings(spark, root))


def condition_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_mix_by_city(tables.readings(spark, root))


def condition_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_mix_daily(tables.readings(spark, root))


def city_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_daily_summary(tables.readings(spark, root))


def hourly_trend_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_trend_by_city(tables.readings(spark, root))


def daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_extremes(tables.readings(spark, root))


def windiest_cities(spark: SparkSession, root: str) -> DataFrame:
    return reports.windiest_cities(tables.readings(spark, root))


def reading_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.reading_duplicates(tables.readings(spark, root))


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedup_readings(tables.readings(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.temperature_anomalies(tables.readings(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return places.coverage_gaps(tables.readings(spark, root))


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    return places.rain_episodes(tables.readings(spark, root))


def condition_transitions(spark: SparkSession, root: str) -> DataFrame:
    return places.condition_transitions(tables.readings(spark, root))


def stale_places(spark: SparkSession, root: str, as_of=None, max_age_minutes: int = 60) -> DataFrame:
    return places.stale_places(tables.readings(spark, root), as_of, max_age_minutes)


def trailing_day_temperature(spark: SparkSession, root: str) -> DataFrame:
    return places.trailing_day_temperature(tables.readings(spark, root))


def approx_cities_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_cities_per_day(tables.readings(spark, root))


def approx_hourly_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_hourly_temperature_quantiles(tables.readings(spark, root))


def nearest_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Latest conditions for every stored city, from the nearest point that reports."""
    return nearest.nearest_conditions(tables.stored_cities(spark, root), tables.readings(spark, root))


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every observation in the readings table, the topic or the landing zone, once."""
    landed, _ = landing.split_decoded(landing.decoded_landing(tables.landing_writes(spark, root)))
    return history.observation_history(
        tables.readings(spark, root), messages.flatten_observations(tables.topic_messages(spark, root)), landed
    )


def filled_temperature_series(spark: SparkSession, root: str, max_gap_minutes: int = 180) -> DataFrame:
    """Every place's Celsius temperature in steps of 15 minutes, short gaps filled in."""
    return places.filled_temperature_series(tables.readings(spark, root), max_gap_minutes)
