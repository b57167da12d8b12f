"""Session helpers: shared working folders and a default session builder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Into how many tasks for each core a long scan is split.
TASKS_PER_CORE = 4


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local temporary folder: on a cluster
    every executor must see what is written there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/nimbus/{label}/{uuid.uuid4().hex}"


@contextmanager
def short_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Files read inside this block are split into several tasks for each core, unless the session sets a number.

    Spark aims at one task for each core. It often makes a few more, and then most cores
    wait while these last ones take as long again.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None):
        yield
        return
    spark.conf.set(key, str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(key)


def build_session(master: str | None = None, app_name: str = "nimbus", **conf) -> SparkSession:
    """A session with adaptive execution and no web UI.

    Keys in ``conf`` use underscores for dots (``sql_shuffle_partitions``) or
    may be passed as a dict with real key names via ``extra``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    extra = conf.pop("extra", {}) or {}
    for key, value in conf.items():
        defaults["spark." + key.replace("_", ".")] = str(value)
    defaults.update({k: str(v) for k, v in extra.items()})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
