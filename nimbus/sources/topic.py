"""The message topic: batch and streaming readers, and a message writer.

A topic is either a Kafka topic (``kafka_options`` holding at least
``kafka.bootstrap.servers``) or a folder of Parquet files in the Kafka
source's schema (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``). The folder form serves offline backfills
and tests; both give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.ids import assign_ids
from nimbus.schemas import TOPIC_SCHEMA
from nimbus.sources.files import path_exists

DEFAULT_TOPIC = "weather-topic"
PARTITIONS = 12


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    glob: str | None = None,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic from its earliest message."""
    if kafka_options:
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Read everything the topic holds, as a batch."""
    if kafka_options:
        return (
            spark.read.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def write_messages(
    messages: DataFrame,
    path: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict | None = None,
) -> None:
    """Append ``(key, value)`` messages to the topic in one write.

    Kafka assigns partitions and offsets itself. In a folder topic the key
    decides the partition, and offsets go on from the largest stored one, so
    one writer at a time may append. ``messages`` must give the same rows when
    it is read twice.
    """
    out = messages.select("key", "value")
    if kafka_options:
        out.write.format("kafka").options(**kafka_options).option("topic", topic).save()
        return
    spark = messages.sparkSession
    last = read_topic(spark, path).agg(F.max("offset")).first()[0] if path_exists(spark, path) else None
    partition = F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)).cast("int")
    (
        assign_ids(out, 0 if last is None else last + 1, "offset")
        .withColumns({"partition": partition, "topic": F.lit(topic), "timestampType": F.lit(0)})
        .withColumn("timestamp", F.current_timestamp())
        .write.mode("append")
        .parquet(path)
    )
