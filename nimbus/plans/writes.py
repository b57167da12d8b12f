"""Jobs that write tables: city load, readings by day, current conditions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import fresh_dir
from nimbus.sources import tables
from nimbus.sources.city_table import load_cities as load_into
from nimbus.sources.city_table import read_cities
from nimbus.sources.readings_table import (
    merge_condition_history,
    merge_current_conditions,
    read_readings_by_day,
    write_readings_by_day,
)


def load_cities(spark: SparkSession, root: str, table_path: str | None = None, on_bad: str = "divert") -> DataFrame:
    """Merge the raw city rows into a cities table and return the table after the load.

    Without ``table_path`` the stored cities are first written to a new table
    folder, which the load then extends.
    """
    if table_path is None:
        table_path = f"{fresh_dir(spark, 'load_cities')}/cities"
        tables.stored_cities(spark, root).write.parquet(table_path)
    return load_into(spark, tables.city_file(spark, root), table_path, on_bad=on_bad)


def concurrent_city_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load two halves of the raw city rows at the same time into one cities table; return the table after both."""
    table_path = f"{fresh_dir(spark, 'concurrent_city_loads')}/cities"
    tables.stored_cities(spark, root).write.parquet(table_path)
    raw = tables.city_file(spark, root)
    halves = [raw.filter(F.col("line_no") % 2 == half) for half in (0, 1)]
    with ThreadPoolExecutor(len(halves)) as pool:
        list(pool.map(lambda rows: load_into(spark, rows, table_path, on_bad="divert"), halves))
    return read_cities(spark, table_path)


def readings_by_day(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the readings partitioned by local date and read them back."""
    path = path or f"{fresh_dir(spark, 'readings_by_day')}/readings"
    write_readings_by_day(tables.readings(spark, root), path)
    return read_readings_by_day(spark, path)


def current_conditions(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge each place's latest reading into a current-conditions table."""
    table_path = table_path or f"{fresh_dir(spark, 'current_conditions')}/current"
    return merge_current_conditions(spark, tables.readings(spark, root), table_path)


def current_conditions_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the readings into a history that keeps every version of each place's current conditions."""
    table_path = table_path or f"{fresh_dir(spark, 'current_conditions_history')}/history"
    return merge_condition_history(spark, tables.readings(spark, root), table_path)
