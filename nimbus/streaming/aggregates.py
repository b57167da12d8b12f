"""Streaming reports kept up to date as messages arrive.

Each report is a stateful streaming aggregation over the valid messages
(the rows the readings stream appends), with no watermark, so late messages
still count. Spark's state store holds one row per group (day, hour or label)
and is checkpointed with the offsets, so a restart neither loses
nor double-counts messages. Every commit writes the report as a new version
of a small result table. The current conditions are merged into such a table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbus.functions.conditions import condition_label
from nimbus.functions.timefuncs import day_start, hour_start, utc_instant
from nimbus.operators.messages import decode_messages
from nimbus.schemas import PLACE, struct
from nimbus.sources.versioned import VersionWriter, read_latest


def _valid(topic_stream: DataFrame) -> DataFrame:
    return decode_messages(topic_stream).filter(F.col("reason").isNull())


def daily_volume_stream(topic_stream: DataFrame) -> DataFrame:
    return _valid(topic_stream).groupBy(day_start(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("total_records")
    )


def hourly_trend_stream(topic_stream: DataFrame) -> DataFrame:
    return _valid(topic_stream).groupBy(hour_start(F.col("event_time")).alias("time")).agg(
        F.avg("temperature_2m").alias("temp"), F.sum("precipitation").alias("rain_intensity")
    )


def condition_counts_stream(topic_stream: DataFrame) -> DataFrame:
    return _valid(topic_stream).groupBy(
        condition_label(F.col("weathercode")).alias("condition_label")
    ).agg(F.count(F.lit(1)).alias("readings"))


REPORTS = {
    "daily_volume": (daily_volume_stream, struct("date timestamp_ntz, total_records bigint")),
    "hourly_trend": (hourly_trend_stream, struct("time timestamp_ntz, temp double, rain_intensity double")),
    "condition_counts": (condition_counts_stream, struct("condition_label string, readings bigint")),
}


def start_report_stream(
    topic_stream: DataFrame,
    report: str,
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one of :data:`REPORTS` current in ``table_path``.

    The aggregation runs in complete mode: each commit's output is the whole
    (small) report, written as the next version of the table.
    """
    build, _ = REPORTS[report]
    table = VersionWriter(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per day, hour or label: the shuffle keeps the state itself spread over all tasks.
        table.write(batch.repartition(1), int(batch_id))

    return (
        build(topic_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_report(spark: SparkSession, report: str, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, REPORTS[report][1])


CURRENT_SCHEMA = struct(
    "city string, latitude double, longitude double, partition int, offset bigint, "
    "event_time timestamp_ntz, temperature_2m double, weathercode int, condition_label string, "
    "instant timestamp_ntz"
)


def observed_places(messages: DataFrame) -> DataFrame:
    """Valid messages with an instant, as rows of the current-conditions table."""
    return _valid(messages).select(
        *PLACE,
        "partition",
        "offset",
        "event_time",
        "temperature_2m",
        "weathercode",
        condition_label(F.col("weathercode")).alias("condition_label"),
        utc_instant(F.col("event_time"), F.col("utc_offset_seconds")).alias("instant"),
    ).filter(F.col("instant").isNotNull())


def latest_per_place(rows: DataFrame) -> DataFrame:
    """Per place, the row with the latest instant (ties: largest partition, offset)."""
    order = ["instant", "partition", "offset"]
    values = order + [c for c in CURRENT_SCHEMA.names if c not in [*PLACE, *order]]
    best = rows.groupBy(*PLACE).agg(F.max(F.struct(*values)).alias("_best"))
    return best.select(*PLACE, "_best.*").select(*CURRENT_SCHEMA.names)


def start_current_conditions_stream(
    topic_stream: DataFrame, table_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each batch's messages into the current-conditions table.

    The table has each place's best row so far, so a late message never replaces a later
    observation and the stream needs no state besides. A batch starts from the newest version
    below its own, so a replayed batch makes the same version again.
    """

    table = VersionWriter(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        current = read_latest(batch.sparkSession, table_path, CURRENT_SCHEMA, before=int(batch_id))
        table.write(latest_per_place(current.unionByName(observed_places(batch))), int(batch_id))

    return (
        topic_stream.select("partition", "offset", "value")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_current_conditions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, CURRENT_SCHEMA).drop("instant")
