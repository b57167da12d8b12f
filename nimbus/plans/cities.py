"""Jobs over the raw city rows and the stored cities table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators import cities, same_towns
from nimbus.sources import tables


def conform_cities(spark: SparkSession, root: str) -> DataFrame:
    return cities.conform_cities(tables.city_file(spark, root))


def city_rejects(spark: SparkSession, root: str) -> DataFrame:
    return cities.city_rejects(tables.city_file(spark, root))


def cities_first_wins(spark: SparkSession, root: str) -> DataFrame:
    return cities.cities_first_wins(tables.city_file(spark, root))


def cities_insert_new(spark: SparkSession, root: str) -> DataFrame:
    return cities.cities_insert_new(tables.city_file(spark, root), tables.stored_cities(spark, root))


def city_updates_ignored(spark: SparkSession, root: str) -> DataFrame:
    return cities.city_updates_ignored(tables.city_file(spark, root), tables.stored_cities(spark, root))


def weather_requests(spark: SparkSession, root: str) -> DataFrame:
    return cities.weather_requests(tables.stored_cities(spark, root))


def ambiguous_city_names(spark: SparkSession, root: str) -> DataFrame:
    return cities.ambiguous_city_names(tables.stored_cities(spark, root))


def unknown_cities(spark: SparkSession, root: str) -> DataFrame:
    return cities.unknown_cities(tables.readings(spark, root), tables.stored_cities(spark, root))


def coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    return cities.coordinate_drift(tables.readings(spark, root), tables.stored_cities(spark, root))


def regional_hourly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return cities.regional_hourly_temperature(
        tables.readings(spark, root), tables.stored_cities(spark, root)
    )


def same_town_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stored and new city entries that mean one town under different spellings."""
    entries = tables.stored_cities(spark, root).select(*same_towns.ENTRY)
    return same_towns.same_town_groups(entries.unionByName(conform_cities(spark, root).select(*same_towns.ENTRY)))
