"""Small result tables replaced as a whole: one folder per version.

Streaming aggregates and upserted state tables (current conditions) are
rewritten on each commit. Each write goes to a new ``v=<n>`` folder and
readers take the highest version whose write completed (``_SUCCESS``), so a
reader never sees a half-written table and a replayed batch simply writes the
same content again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nimbus.sources.files import list_dirs, path_exists, remove_folder

_PREFIX = "v="


def _folder(path: str, version: int) -> str:
    return f"{path}/{_PREFIX}{version:020d}"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest complete version, below ``before`` if given."""
    names = [n[len(_PREFIX):] for n in list_dirs(spark, path) if n.startswith(_PREFIX)]
    for version in sorted((int(n) for n in names if n.isdigit()), reverse=True):
        if (before is None or version < before) and path_exists(spark, f"{_folder(path, version)}/_SUCCESS"):
            return version
    return None


def write_version(df: DataFrame, path: str, version: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as version ``version`` (overwriting a partial earlier attempt)."""
    df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(_folder(path, version))


class VersionWriter:
    """Writes versions of one table and deletes its own old ones, so a long run keeps only the last few.

    Versions of earlier runs are left alone. ``KEEP`` versions stay for readers
    that have just opened one and for a batch that is replayed.
    """

    KEEP = 5

    def __init__(self, path: str):
        self.path = path
        self.written: list[int] = []

    def write(self, df: DataFrame, version: int) -> None:
        write_version(df, self.path, version)
        self.written.append(version)
        while len(self.written) > self.KEEP:
            remove_folder(df.sparkSession, _folder(self.path, self.written.pop(0)))


def read_latest(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The newest complete version (below ``before`` if given), or an empty table."""
    version = latest_version(spark, path, before)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_folder(path, version))
