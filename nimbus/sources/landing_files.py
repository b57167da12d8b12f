"""A landing zone as a folder tree: one file for each object, at the path its key names.

Characters of a key that file systems do not take are percent-encoded in each
part of the path. Besides, ``%-`` stands for an empty part, a part ending in
``%`` goes on in the next one, and a file without ``.json`` ends in ``%.``.
Spark's own file readers skip empty files and names starting with a dot or an
underscore, so tasks list and read the tree through Arrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

PART_LENGTH = 200
BATCH_BYTES = 32_000_000


def _open(tree: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri("/" + tree[5:].lstrip("/") if tree.startswith("file:") else tree)


def path_of_key(key: str) -> str:
    """Path below the tree for an object key."""

    def part(text: str, is_file: bool) -> str:
        name = quote(text, safe="")
        if text in (".", ".."):
            name = text.replace(".", "%2E")
        if is_file:
            name = name if name.endswith(".json") else name + "%."
        elif name.endswith(".json"):
            name = name[:-5] + "%2Ejson"
        pieces = [name[i : i + PART_LENGTH] for i in range(0, len(name), PART_LENGTH)]
        return "%/".join(pieces) or "%-"

    *folders, last = key.split("/")
    return "/".join([part(f, False) for f in folders] + [part(last, True)])


def key_of_path(path: str) -> str:
    """Object key of a path below the tree."""
    return unquote(path.replace("%/", "").removesuffix("%.").replace("%-", ""))


def write_landing_files(documents: DataFrame, tree: str) -> int:
    """Write each ``(object_key, payload)`` as a file, replacing older ones; return their number."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open(tree)
        for batch in batches:
            for key, payload in zip(batch["object_key"], batch["payload"]):
                path = f"{root}/{path_of_key(key)}"
                files.create_dir(path.rpartition("/")[0], recursive=True)
                with files.open_output_stream(path, compression=None) as out:
                    out.write(payload.encode("utf-8"))
            yield pd.DataFrame({"files": [len(batch)]})

    written = documents.select("object_key", "payload").mapInPandas(write, "files bigint")
    return written.groupBy().sum("files").first()[0] or 0


def read_landing_files(spark: SparkSession, tree: str) -> DataFrame:
    """Every file of the tree as ``(object_key, payload)``.

    The two upper levels are listed first, then each folder below them (one
    for each city) in parallel. Files are dealt evenly before they are read.
    """
    schema = "path string, is_folder boolean"

    def lister(recursive: bool):
        def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            files, _ = _open(tree)
            for batch in batches:
                for path, is_folder in zip(batch["path"], batch["is_folder"]):
                    if not is_folder:
                        yield pd.DataFrame({"path": [path], "is_folder": [False]})
                        continue
                    found = files.get_file_info(arrow_fs.FileSelector(path, recursive=recursive))
                    folders = [f.type == arrow_fs.FileType.Directory for f in found]
                    yield pd.DataFrame({"path": [f.path for f in found], "is_folder": folders})

        return entries

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open(tree)
        rows, size = [], 0
        for batch in batches:
            for path in batch["path"]:
                with files.open_input_stream(path, compression=None) as source:
                    content = source.read()
                rows.append((key_of_path(path[len(root.rstrip("/")) + 1 :]), content.decode("utf-8", "replace")))
                size += len(content)
                if size > BATCH_BYTES or len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=["object_key", "payload"])
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=["object_key", "payload"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.createDataFrame([(_open(tree)[1], True)], schema).mapInPandas(lister(False), schema)
    found = found.mapInPandas(lister(False), schema).repartition(tasks, "path").mapInPandas(lister(True), schema)
    paths = found.filter("NOT is_folder").select("path").repartition(tasks, "path")
    return paths.mapInPandas(read, "object_key string, payload string")
