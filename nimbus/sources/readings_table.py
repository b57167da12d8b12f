"""Readings stored by local observation date, and the current-conditions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions.timefuncs import local_date
from nimbus.operators.history import new_condition_versions, with_replacements
from nimbus.operators.places import latest_per_place
from nimbus.schemas import PLACE, STORED_READINGS_SCHEMA, struct
from nimbus.sources.files import path_exists
from nimbus.sources.versioned import latest_version, read_latest, write_version

BY_DAY_SCHEMA = T.StructType(list(STORED_READINGS_SCHEMA.fields) + [T.StructField("event_date", T.DateType())])


def write_readings_by_day(readings: DataFrame, path: str) -> None:
    """Write readings partitioned by ``event_date``, replacing only the days present.

    Dynamic partition overwrite leaves other days untouched, so a rerun or a
    run over some days adds no rows. The rebalance hint lets adaptive
    execution split a large day over several files and merge small ones.
    """
    out = readings.withColumn("event_date", local_date(F.col("event_time")))
    (
        out.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_readings_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BY_DAY_SCHEMA).parquet(path)


CURRENT_SCHEMA = struct(
    "city string, latitude double, longitude double, id bigint, event_time timestamp_ntz, "
    "temperature_2m double, weathercode int, condition_label string, instant timestamp_ntz"
)


def merge_current_conditions(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Upsert each place's latest reading into the current-conditions table.

    A place changes only when the new readings hold a later instant, or the
    same instant with a larger id; places without newer readings keep their
    row. The table is small (one row per place) and is rewritten as a new
    version on each merge.
    """
    version = latest_version(spark, table_path)
    current = read_latest(spark, table_path, CURRENT_SCHEMA).alias("cur")
    fresh = latest_per_place(readings).select(*CURRENT_SCHEMA.names).alias("new")
    cond = None
    for c in PLACE:
        part = F.col("cur." + c).eqNullSafe(F.col("new." + c))
        cond = part if cond is None else cond & part
    both = current.join(fresh, cond, "full_outer")
    take_new = F.col("new.instant").isNotNull() & (
        F.col("cur.instant").isNull()
        | (F.struct(F.col("new.instant"), F.col("new.id")) > F.struct(F.col("cur.instant"), F.col("cur.id")))
    )
    merged = both.select(
        *[F.when(take_new, F.col("new." + c)).otherwise(F.col("cur." + c)).alias(c) for c in CURRENT_SCHEMA.names]
    )
    write_version(merged, table_path, 0 if version is None else version + 1)
    return read_current_conditions(spark, table_path)


def read_current_conditions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, CURRENT_SCHEMA).drop("instant")


HISTORY_SCHEMA = struct(
    "city string, latitude double, longitude double, version bigint, id bigint, event_time timestamp_ntz, "
    "temperature_2m double, weathercode int, condition_label string, instant timestamp_ntz"
)


def merge_condition_history(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Append the versions that new readings make to the history of current conditions.

    Earlier versions stay, and readings merged before add none. Readings must
    arrive in id order: those below the largest id in the table count as merged.
    """
    if not path_exists(spark, table_path):
        spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(table_path)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(table_path)
    new_condition_versions(readings, history).write.mode("append").parquet(table_path)
    return with_replacements(spark.read.schema(HISTORY_SCHEMA).parquet(table_path)).drop("instant")
