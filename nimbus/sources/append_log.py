"""Appends to a folder of Parquet files that readers see as a whole or not at all.

Rows of an append are written below ``_log/rows``, which plain Parquet readers
skip. They count once a small file in ``_log/commits`` names them, and that
file is created in one step. Rows whose writer stopped before stay invisible, and files
that were in the folder before are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nimbus.sources.files import list_files, path_exists, publish_file


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table in ``path`` unless there is one."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def rows_folder(table: str, name: str) -> str:
    """Where the rows of the append ``name`` are written."""
    return f"{table}/_log/rows/{name}"


def is_committed(spark: SparkSession, table: str, name: str) -> bool:
    return path_exists(spark, f"{table}/_log/commits/{name}")


def commit(spark: SparkSession, table: str, name: str, text: str = "") -> bool:
    """Make an append visible; False if one of this ``name`` is visible already."""
    return publish_file(spark, f"{table}/_log/commits/{name}", text)


def commits(spark: SparkSession, table: str) -> list[str]:
    """Names of all visible appends."""
    return sorted(n for n in list_files(spark, f"{table}/_log/commits") if not n.startswith("."))


def read_appended(spark: SparkSession, table: str, schema: T.StructType, names: list[str]) -> DataFrame:
    """Rows of the appends ``names``."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[rows_folder(table, name) for name in names])


def claim_number(spark: SparkSession, table: str, least: int = 0) -> int:
    """The smallest number from ``least`` on that no writer of ``table`` has claimed, now claimed."""
    while not publish_file(spark, f"{table}/_log/numbers/{least}", ""):
        least += 1
    return least
