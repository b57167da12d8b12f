"""Collect current conditions for every city and land the raw documents.

Requests are spread over ``concurrency`` tasks and sent from the executors
with ``mapInPandas``; ``concurrency`` bounds the number of simultaneous
calls to the weather service. The fetched documents are written to the
landing table in the same action that fetches them, so a later step never
re-evaluates the plan and repeats the calls. Task retries may repeat
requests; the landing table's newest-write-wins rule absorbs the repeats.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.functions.observation import parse_document
from nimbus.operators.ids import assign_ids
from nimbus.operators.landing import landing_key
from nimbus.schemas import CITY_KEY
from nimbus.sources.files import list_dirs, path_exists

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
FETCHED_SCHEMA = "city string, latitude decimal(9,6), longitude decimal(9,6), document string, error string"

#: Error of cities that cannot be asked for; they do not stop a run.
NO_COORDINATES = "no coordinates"

#: Error of cities that a recording has no further answer for.
NO_ANSWER = "no answer"

Transport = Callable[[dict], str]
#: Sends requests for the given time and returns ``city``, ``country``, ``document`` and ``error``.
Sender = Callable[[DataFrame, int], DataFrame]


def http_transport(base_url: str = FORECAST_URL, timeout: float = 30.0) -> Transport:
    """A transport sending one GET per request and returning the response body."""

    def send(params: dict) -> str:
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({k: str(v) for k, v in params.items()})
        with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as response:
            return response.read().decode("utf-8")

    return send


def fetch_observations(
    requests: DataFrame, transport: Transport, concurrency: int = 8, per_second: float | None = None
) -> DataFrame:
    """One fetched document (or error text) per request row, with the request's ``country`` if it has one.

    ``per_second`` limits how many requests all tasks together send each second.
    """
    kept = [c for c in ("country",) if c in requests.columns]
    spacing = concurrency / per_second if per_second else 0

    def fetch(batches):
        for batch in batches:
            documents, errors = [], []
            for row in batch.itertuples(index=False):
                if pd.isna(row.latitude) or pd.isna(row.longitude):
                    documents.append(None)
                    errors.append(NO_COORDINATES)
                    continue
                params = {
                    "latitude": row.latitude,
                    "longitude": row.longitude,
                    "current": row.current,
                    "timezone": row.timezone,
                }
                time.sleep(spacing)
                try:
                    documents.append(transport(params))
                    errors.append(None)
                except Exception as exc:
                    documents.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield batch[["city", "latitude", "longitude"]].assign(document=documents, error=errors, **batch[kept])

    schema = ", ".join([FETCHED_SCHEMA, *(f"{c} string" for c in kept)])
    return requests.repartition(concurrency).mapInPandas(fetch, schema)


def recorded_answers(responses: DataFrame) -> Sender:
    """A sender that replays recorded answers: the first attempt for a city gets its first answer, and so on."""
    number = F.row_number().over(Window.partitionBy(*CITY_KEY).orderBy("response_id"))
    numbered = responses.select(*CITY_KEY, "status", "body", number.alias("attempt"))

    def send(requests: DataFrame, attempt: int) -> DataFrame:
        error = F.when(F.col("status").isNull(), NO_ANSWER).when(F.col("status") != 200, F.concat(F.lit("status "), "status"))
        answers = numbered.filter(F.col("attempt") == attempt)
        return requests.join(answers, CITY_KEY, "left").select(
            *CITY_KEY, F.when(error.isNull(), F.col("body")).alias("document"), error.alias("error")
        )

    return send


def ask_until_answered(requests: DataFrame, send: Sender, ledger_path: str, attempts: int = 10, pause: float = 0) -> DataFrame:
    """Ask for every city (``city``, ``country``) until it has a usable document, at most ``attempts`` times.

    Returns ``city``, ``country``, ``document`` and ``error``, one row per request. A document is usable if it is a JSON
    object with a ``current.time``. Each attempt adds its answers to the ledger in ``ledger_path`` and asks only for
    cities that the ledger has no document for, so a run that is started again with the same ledger
    repeats no finished request. Before the second attempt it waits ``pause`` seconds, then twice as long each time.
    """
    spark = requests.sparkSession
    schema = "city string, country string, document string, error string, attempt int"
    # A folder without _SUCCESS is an attempt that was cut off.
    folders = [f"{ledger_path}/{name}" for name in list_dirs(spark, ledger_path)]
    folders = [folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")]

    def answers() -> DataFrame:
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    for attempt in range(len(folders) + 1, attempts + 1):
        settled = answers().filter(F.col("error").isNull() | F.col("error").isin(NO_COORDINATES, NO_ANSWER))
        open_requests = requests.join(settled.select(*CITY_KEY), CITY_KEY, "left_anti")
        if open_requests.isEmpty():
            break
        if attempt > 1:
            time.sleep(pause * 2 ** (attempt - 2))
        got = send(open_requests, attempt)
        usable = F.try_variant_get(parse_document(got, F.col("document")), "$.current.time", "string").isNotNull()
        error = F.coalesce("error", F.when(~F.coalesce(usable, F.lit(False)), "unusable document"))
        folder = f"{ledger_path}/{uuid.uuid4().hex}"
        got.select(*CITY_KEY, "document", error.alias("error"), F.lit(attempt).alias("attempt")).write.parquet(folder)
        folders.append(folder)
    last = answers().groupBy(*CITY_KEY).agg(F.max_by(F.struct("document", "error"), "attempt").alias("last"))
    return last.select(*CITY_KEY, "last.document", "last.error")


def set_city(document, city):
    """The JSON object ``document`` with its top-level ``city`` replaced or added."""
    fields = F.from_json(document, "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit("city"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("city"), city.cast("variant"))))


def land_observations(
    spark: SparkSession,
    fetched: DataFrame,
    landing_path: str,
    manifest_path: str,
    run_id: str,
    write_seq_base: int,
    on_error: str = "fail",
    order_by: list[str] | None = None,
) -> DataFrame:
    """Tag, key and land fetched documents; append the run's keys to the manifest.

    Documents are written in the order of the columns ``order_by``, if given; of those with the same key the last one counts.

    ``on_error="fail"`` (default) aborts the run before landing anything
    when any request failed; ``"keep"`` lands the successes. Cities without
    coordinates are left out either way. Returns the
    manifest rows of this run.
    """
    staged_path = f"{landing_path}/_staging/{run_id}"
    fetched.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    failed = staged.filter(F.col("error") != NO_COORDINATES).select("city", "error").limit(1).collect()
    if failed and on_error == "fail":
        raise RuntimeError(f"fetch failed for {failed[0]['city']!r}: {failed[0]['error']}")
    good = staged.filter(F.col("error").isNull())
    if order_by:
        # Kept, so that numbering the writes sees the same partitions twice.
        good = good.orderBy(*order_by).persist()
    tagged = good.select(set_city(F.col("document"), F.col("city")).alias("payload"), "city")
    local_time = F.get_json_object(F.col("payload"), "$.current.time")
    keyed = tagged.select(
        F.when(local_time.isNull(), F.raise_error(F.lit("document has no current.time")))
        .otherwise(landing_key(F.col("city"), local_time))
        .alias("object_key"),
        "payload",
    )
    rows = assign_ids(keyed, write_seq_base, "write_seq").select(
        "object_key",
        "payload",
        F.lit(run_id).alias("run_id"),
        "write_seq",
        F.current_timestamp().alias("written_at"),
    )
    rows.write.mode("append").parquet(f"{landing_path}/writes")
    good.unpersist()
    # A retry takes the place of what the run listed before.
    (
        keyed.select(F.lit(run_id).alias("run_id"), "object_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(manifest_path)
    )
    return spark.read.parquet(manifest_path).filter(F.col("run_id") == F.lit(run_id))
