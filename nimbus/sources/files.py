"""File-system helpers over Hadoop's FileSystem API (any Hadoop-compatible store)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Pass only folders that the running job made itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text, or return False if it exists already.

    Of several writers exactly one succeeds: the text is written under a
    temporary name, which then becomes the final one in one step. This needs a store
    whose rename refuses existing targets, such as HDFS or a local disk.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    temporary = jvm.org.apache.hadoop.fs.Path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    out = fs.create(temporary, False)
    out.write(text.encode())
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(temporary.toUri().getPath(), target.toUri().getPath())
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            context.rename(temporary, target, options)
    except Exception:
        if not fs.exists(target):
            raise
        return False
    finally:
        if fs.exists(temporary):
            fs.delete(temporary, False)
    return True
