"""The temperature gauge and the 24-hour condition chart at every full hour of the stream.

A tick is a full UTC hour before which a message arrived within the hour. A reading counts at the ticks
from its arrival until its observation leaves the chart's window, so all readings of one
arrival hour, observation hour and label act alike. Each micro-batch therefore appends only their
count and temperature sum, under its own name and in one step: a batch that is replayed adds nothing,
messages may arrive in any order, and the stream itself keeps no state that could grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbus.functions.conditions import condition_label
from nimbus.functions.timefuncs import as_ntz_literal, instant_epoch_micros, ntz_epoch_micros
from nimbus.operators.messages import decode_messages
from nimbus.schemas import struct
from nimbus.sources.append_log import commit, commits, create_table, is_committed, read_appended, rows_folder
from nimbus.streaming.readings import stream_name

HOUR_MICROS = 3_600_000_000
GROUP = ["tick", "observed", "on_hour", "label"]
#: Hours count from 1970. ``observed`` is NULL for messages that no chart shows.
SUMS_SCHEMA = struct(
    "tick bigint, observed bigint, on_hour boolean, label string, readings bigint, temperatures bigint, temperature_sum double"
)


def _hour(micros: Column) -> Column:
    return F.round((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / HOUR_MICROS).cast("bigint")


def hourly_sums(messages: DataFrame) -> DataFrame:
    """Readings summed up by the first tick after their arrival, observation hour and condition label."""
    decoded = decode_messages(messages, ["timestamp"])
    observed = ntz_epoch_micros(F.col("event_time"))
    return (
        decoded.select(
            (_hour(instant_epoch_micros(F.col("timestamp"))) + 1).alias("tick"),
            _hour(observed).alias("observed"),
            (F.pmod(observed, F.lit(HOUR_MICROS)) == 0).alias("on_hour"),
            F.when(observed.isNotNull(), condition_label(F.col("weathercode"))).alias("label"),
            "temperature_2m",
        )
        .groupBy(*GROUP)
        .agg(
            F.count("observed").alias("readings"),
            F.count("temperature_2m").alias("temperatures"),
            F.sum("temperature_2m").alias("temperature_sum"),
        )
    )


def charts_at_ticks(sums: DataFrame) -> DataFrame:
    """Both charts at every tick, from the sums of all batches.

    The gauge shows observations later than an hour before the tick, the
    condition chart those of the last 24 hours. Neither has an upper bound.
    """
    total = sums.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("readings", "temperatures", "temperature_sum")])
    ticks = total.select("tick").distinct()
    newest = F.lit(sums.agg(F.max("tick")).first()[0]).cast("bigint")
    shown = total.filter(F.col("observed").isNotNull())

    def spread(last: Column) -> DataFrame:
        until = F.least(last, newest)
        live = shown.filter(F.col("tick") <= until)
        return live.withColumn("tick", F.explode(F.sequence("tick", until))).join(ticks, "tick", "left_semi")

    gauge = (
        spread(F.col("observed") + F.when(F.col("on_hour"), 0).otherwise(1))
        .groupBy("tick")
        .agg(F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias("temp"))
    )
    mix = spread(F.col("observed") + 24).groupBy("tick", "label").agg(F.sum("readings").alias("readings"))
    at = F.timestamp_add("HOUR", F.col("tick"), as_ntz_literal("1970-01-01 00:00:00")).alias("tick")
    none = F.lit(None)
    return (
        ticks.join(gauge, "tick", "left")
        .select(at, F.lit("recent_temperature").alias("chart"), none.cast("string").alias("label"), none.cast("bigint").alias("readings"), "temp")
        .unionByName(mix.select(at, F.lit("condition_mix").alias("chart"), "label", "readings", none.cast("double").alias("temp")))
    )


def start_timeline_stream(
    topic_stream: DataFrame, table_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the sums in ``table_path`` up to date with the topic."""
    spark = topic_stream.sparkSession
    create_table(spark, table_path, SUMS_SCHEMA)
    stream = stream_name(spark, checkpoint_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, f"{stream}-{batch_id}"
        if not is_committed(session, table_path, name):
            hourly_sums(batch).write.mode("overwrite").parquet(rows_folder(table_path, name))
            commit(session, table_path, name)

    return (
        topic_stream.select("value", "timestamp")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_timeline(spark: SparkSession, table_path: str) -> DataFrame:
    """Both charts at every tick up to now."""
    return charts_at_ticks(read_appended(spark, table_path, SUMS_SCHEMA, commits(spark, table_path)))
