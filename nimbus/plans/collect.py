"""Collection job: every stored city, fetched in parallel and landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.cities import weather_requests
from nimbus.operators.collect import (
    Sender,
    Transport,
    ask_until_answered,
    fetch_observations,
    http_transport,
    land_observations,
    recorded_answers,
)
from nimbus.operators.landing import publish_run_messages
from nimbus.schemas import CITY_KEY
from nimbus.session import fresh_dir
from nimbus.sources import tables
from nimbus.sources.files import path_exists
from nimbus.sources.topic import read_topic_stream, write_messages
from nimbus.streaming.readings import read_stream_output, start_readings_stream


def collect_observations(
    spark: SparkSession,
    root: str,
    transport: Transport | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
    concurrency: int = 8,
    on_error: str = "fail",
) -> DataFrame:
    """Fetch current conditions for every stored city and land them under their keys.

    Returns the landed rows of this run. ``transport`` defaults to the public
    weather service over HTTP.
    """
    out_dir = out_dir or fresh_dir(spark, "collect_observations")
    run_id = run_id or "manual__" + dt.datetime.now(dt.timezone.utc).isoformat()
    landing_path = f"{out_dir}/landing"
    requests = weather_requests(tables.stored_cities(spark, root))
    fetched = fetch_observations(requests, transport or http_transport(), concurrency)
    base = None
    if path_exists(spark, f"{landing_path}/writes"):
        base = spark.read.parquet(f"{landing_path}/writes").agg(F.max("write_seq")).first()[0]
    land_observations(
        spark,
        fetched,
        landing_path,
        f"{out_dir}/manifest",
        run_id,
        0 if base is None else base + 1,
        on_error,
    )
    return spark.read.parquet(f"{landing_path}/writes").filter(F.col("run_id") == F.lit(run_id))


def http_sender(transport: Transport | None = None, concurrency: int = 8, per_second: float | None = None) -> Sender:
    """A sender that asks the weather service."""
    return lambda requests, attempt: fetch_observations(requests, transport or http_transport(), concurrency, per_second)


def collection_cycle(
    spark: SparkSession,
    root: str,
    send: Sender | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
    pause: float = 0,
) -> DataFrame:
    """One whole cycle: ask for every stored city, land and publish the documents, and stream them into a readings table.

    Returns the appended readings. ``send`` defaults to the answers recorded in
    ``<root>/service_responses.parquet``; pass :func:`http_sender` to ask the service. The readings table in ``out_dir``
    starts with the stored readings. Cities without a usable answer go to ``<out_dir>/unanswered``, invalid messages to
    ``<out_dir>/quarantine``. A run that gets no document at all is rejected.
    """
    out_dir = out_dir or fresh_dir(spark, "collection_cycle")
    run_id = run_id or "manual__" + dt.datetime.now(dt.timezone.utc).isoformat()
    send = send or recorded_answers(tables.read_table(spark, root, "service_responses"))
    cities = tables.stored_cities(spark, root)
    requests = weather_requests(cities, ["country"])
    answers = ask_until_answered(requests, send, f"{out_dir}/answers", pause=pause)
    manifest = land_observations(
        spark, answers, f"{out_dir}/landing", f"{out_dir}/manifest", run_id, 0, on_error="keep", order_by=CITY_KEY
    )
    answers.filter(F.col("error").isNotNull()).select(*CITY_KEY, "error").write.parquet(f"{out_dir}/unanswered")

    messages = publish_run_messages(manifest, spark.read.parquet(f"{out_dir}/landing/writes"), run_id)
    messages.write.parquet(f"{out_dir}/messages")
    write_messages(spark.read.parquet(f"{out_dir}/messages"), f"{out_dir}/topic")

    table = f"{out_dir}/readings"
    tables.readings(spark, root).write.parquet(table)
    query = start_readings_stream(
        spark,
        read_topic_stream(spark, f"{out_dir}/topic"),
        table,
        f"{out_dir}/quarantine",
        f"{out_dir}/progress",
        stored_readings=tables.readings_at(spark, table),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_stream_output(spark, table)
