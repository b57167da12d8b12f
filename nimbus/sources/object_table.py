"""The landing zone's current objects, kept in hash buckets.

A key's bucket follows from its hash, so a lookup reads only the buckets of
the keys asked for, and a merge rewrites only those that it has new objects
for. Each version of the table is one small file below ``_log/versions`` that names the
folder of every bucket. It is created in one step: readers see a merge as a whole or not
at all, and of two merges at the same time the later one starts over from the other's result.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.schemas import struct
from nimbus.sources.files import list_dirs, list_files, publish_file, read_file, remove_folder

OBJECT_SCHEMA = struct("object_key string, payload string, write_seq bigint")


def newest_objects(writes: DataFrame) -> DataFrame:
    """The write with the largest ``write_seq`` of each key."""
    newest = writes.groupBy("object_key").agg(F.max_by("payload", "write_seq").alias("payload"), F.max("write_seq").alias("write_seq"))
    return newest.select(*OBJECT_SCHEMA.names)


class ObjectTable:
    """A table of current objects in the folder ``path``.

    ``buckets`` counts for a new table only; an existing one keeps its own. Choose it so
    that a bucket's objects fit one task, about 100 MB each.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path = spark, path
        publish_file(spark, self._version_file(0), json.dumps({"buckets": buckets, "folders": {}}))
        self.buckets = json.loads(read_file(spark, self._version_file(0)))["buckets"]
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_log/versions/{version:012d}"

    def _newest(self) -> tuple[int, dict[str, str]]:
        version = max(int(n) for n in list_files(self.spark, f"{self.path}/_log/versions") if n.isdigit())
        return version, json.loads(read_file(self.spark, self._version_file(version)))["folders"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("object_key"), F.lit(self.buckets))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], OBJECT_SCHEMA)
        return self.spark.read.schema(OBJECT_SCHEMA).parquet(*folders)

    def read(self) -> DataFrame:
        """All current objects."""
        return self._read(sorted(self._newest()[1].values()))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Current objects of the ``object_key`` values in ``keys``, read from their buckets only."""
        asked = {str(row[0]) for row in keys.select(self._bucket()).distinct().collect()}
        folders = [folder for bucket, folder in sorted(self._newest()[1].items()) if bucket in asked]
        return self._read(folders).join(keys.select("object_key").distinct(), "object_key", "left_semi")

    def merge(self, writes: DataFrame) -> None:
        """Bring the table up to date with ``writes``, in any order; older ones than a stored object change nothing.

        Folders that this object wrote are deleted one merge after they were
        replaced, so that readers can finish.
        """
        incoming = f"{self.path}/_log/incoming/{uuid.uuid4().hex}"
        newest_objects(writes).withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(incoming)
        touched = [name.partition("=")[2] for name in list_dirs(self.spark, incoming) if name.startswith("bucket=")]
        while touched:
            version, folders = self._newest()
            merged = f"{self.path}/objects/{uuid.uuid4().hex}"
            stored = self._read([folders[b] for b in touched if b in folders])
            both = newest_objects(stored.unionByName(self._read([f"{incoming}/bucket={b}" for b in touched])))
            # Parquet's own Bloom filters let a search for single keys skip row groups.
            (
                both.withColumn("bucket", self._bucket())
                .repartition("bucket")
                .write.option("parquet.bloom.filter.enabled#object_key", "true")
                .partitionBy("bucket")
                .parquet(merged)
            )
            now = folders | {b: f"{merged}/bucket={b}" for b in touched}
            if publish_file(self.spark, self._version_file(version + 1), json.dumps({"buckets": self.buckets, "folders": now})):
                self._forget([folders[b] for b in touched if b in folders], merged)
                break
            remove_folder(self.spark, merged)
        remove_folder(self.spark, incoming)

    def _forget(self, replaced: list[str], written: str) -> None:
        for folder in self._replaced:
            remove_folder(self.spark, folder)
        self._replaced = [folder for folder in replaced if folder.rpartition("/")[0] in self._own]
        self._own.add(written)
