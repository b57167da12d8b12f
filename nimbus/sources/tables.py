"""The stored tables, one Parquet dataset per table under a root folder.

A root folder holds ``<name>.parquet`` for each table: ``city_file``,
``stored_cities``, ``landing_writes``, ``run_manifest``, ``topic_messages``,
``weather_readings`` and ``service_responses``. Each reader declares the table's schema, so nothing
is inferred and columns a job does not use are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nimbus import schemas
from nimbus.sources.append_log import commits, read_appended

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "city_file": schemas.CITY_FILE_SCHEMA,
    "stored_cities": schemas.CITIES_SCHEMA,
    "landing_writes": schemas.LANDING_SCHEMA,
    "run_manifest": schemas.MANIFEST_SCHEMA,
    "topic_messages": schemas.TOPIC_SCHEMA,
    "weather_readings": schemas.STORED_READINGS_SCHEMA,
    "service_responses": schemas.RESPONSES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The stored readings, with what readings streams appended."""
    return readings_at(spark, table_path(root, "weather_readings"))


def stored_readings_at(spark: SparkSession, path: str) -> DataFrame:
    """The readings table's own files in ``path``, without what streams appended."""
    return spark.read.schema(TABLE_SCHEMAS["weather_readings"]).option("recursiveFileLookup", "true").parquet(path)


def readings_at(spark: SparkSession, path: str) -> DataFrame:
    """The readings table in ``path``: its files, and the batches that streams committed to it."""
    stored, names = stored_readings_at(spark, path), commits(spark, path)
    return stored.unionByName(read_appended(spark, path, stored.schema, names)) if names else stored


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def landing_writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_writes")


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_manifest")


def stored_cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_cities")


def city_file(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_file")
