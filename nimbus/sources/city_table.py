"""The stored cities table: created if absent, merged insert-only.

A load validates every incoming row before anything is written, keeps the
first valid row per ``(city, country)`` in file order and appends only keys
the table does not hold yet, in a single write. Stored rows are never
updated, so loading the same file twice changes nothing the second time.

Loads may run at the same time. Each claims the next version of the table in one
step; one that comes second looks at the keys again, leaves out those that the first
has added and tries the version after.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.cities import POSITION, first_wins, typed_city_rows
from nimbus.schemas import CITIES_SCHEMA, CITY_COLUMNS, CITY_KEY
from nimbus.sources.append_log import commit, commits, create_table, read_appended, rows_folder
from nimbus.sources.files import read_file


class InvalidCityRows(ValueError):
    """Raised by a load with ``on_bad="fail"`` when any row is invalid."""


def create_if_absent(spark: SparkSession, table_path: str) -> None:
    create_table(spark, table_path, CITIES_SCHEMA)


def _read_version(spark: SparkSession, table_path: str, versions: list[str]) -> DataFrame:
    stored = spark.read.schema(CITIES_SCHEMA).parquet(table_path)
    if not versions:
        return stored
    loads = [read_file(spark, f"{table_path}/_log/commits/{v}") for v in versions]
    return stored.unionByName(read_appended(spark, table_path, CITIES_SCHEMA, loads))


def read_cities(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that were in the table's folder, and those of all finished loads."""
    return _read_version(spark, table_path, commits(spark, table_path))


def load_cities(
    spark: SparkSession,
    raw_rows: DataFrame,
    table_path: str,
    on_bad: str = "fail",
    rejects_path: str | None = None,
) -> DataFrame:
    """Merge raw city rows into the table at ``table_path``; return the table after the load.

    ``on_bad="fail"`` raises :class:`InvalidCityRows` if any row is invalid
    and writes nothing; ``on_bad="divert"`` appends invalid rows with their
    reason to ``rejects_path`` (default ``<table_path>_rejects``), by ``load``, and loads
    the valid ones.
    """
    if on_bad not in ("fail", "divert"):
        raise ValueError("on_bad must be 'fail' or 'divert'")
    typed = typed_city_rows(raw_rows)
    rejects = typed.filter(F.col("reason").isNotNull()).select(*POSITION, "reason")
    if on_bad == "fail":
        bad = rejects.limit(1).collect()
        if bad:
            raise InvalidCityRows(f"{bad[0]['src_file']} line {bad[0]['line_no']}: {bad[0]['reason']}")
    else:
        # A folder of its own: Spark jobs that append to one folder at the same time delete each other's files.
        rejects.write.parquet(f"{rejects_path or table_path + '_rejects'}/load={uuid.uuid4().hex}")
    create_if_absent(spark, table_path)
    valid = typed.filter(F.col("reason").isNull()).select(*POSITION, *CITY_COLUMNS)
    while True:
        versions = commits(spark, table_path)
        stored_keys = _read_version(spark, table_path, versions).select(*CITY_KEY)
        new_rows = first_wins(valid).join(stored_keys, CITY_KEY, "left_anti").select(*CITY_COLUMNS)
        load = uuid.uuid4().hex
        new_rows.write.parquet(rows_folder(table_path, load))
        if commit(spark, table_path, f"{len(versions):012d}", load):
            return read_cities(spark, table_path)
