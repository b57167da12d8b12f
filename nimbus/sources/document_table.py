"""Landed documents, parsed once and stored parsed.

Parquet keeps each field that documents have in common as a column of its own
inside the ``document`` column (a shredded ``variant``). A job that asks for some fields reads
only their columns, and no JSON text is parsed again. Fields that few documents have stay
together in a binary rest, so none is lost.

Texts that are not JSON have a NULL ``document``; the landing zone keeps all texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.observation import document_kind, parse_document
from nimbus.sources.append_log import commit, commits, read_appended, rows_folder
from nimbus.sources.files import read_file

DOCUMENT_SCHEMA = "object_key string, run_id string, write_seq bigint, written_at timestamp, kind string, document variant"


def parsed_documents(writes: DataFrame) -> DataFrame:
    """Landing writes with their payload as ``document`` and its ``kind``."""
    text = F.col("payload")
    parsed = writes.select("*", F.inline(F.array(F.struct(parse_document(writes, text).alias("document")))))
    return parsed.select(
        "object_key", "run_id", "write_seq", "written_at", document_kind(text, F.col("document")).alias("kind"), "document"
    )


def _appends(spark: SparkSession, path: str) -> list[str]:
    """Names of the stored appends in order, each starting with the last ``write_seq`` it reaches."""
    return [read_file(spark, f"{path}/_log/commits/{version}") for version in commits(spark, path)]


def add_documents(spark: SparkSession, writes: DataFrame, path: str) -> int:
    """Parse and store the writes later than all that the table in ``path`` holds; return the last stored ``write_seq``.

    The table is created if absent. Of two loads at the same time, the later one starts over with what
    the other left to do, so each write is stored once. Returns -1 while there are none.
    """
    newest = writes.agg(F.max("write_seq")).first()[0]
    while True:
        appends = _appends(spark, path)
        stored = int(appends[-1].partition("-")[0]) if appends else -1
        if newest is None or newest <= stored:
            return stored
        name = f"{newest}-{uuid.uuid4().hex}"
        new = writes.filter(F.col("write_seq").between(stored + 1, newest))
        parsed_documents(new).write.parquet(rows_folder(path, name))
        if commit(spark, path, f"{len(appends):012d}", name):
            return newest


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents, one row for each write."""
    return read_appended(spark, path, DOCUMENT_SCHEMA, _appends(spark, path))
