"""Topic messages: decoding, quarantine and message-level checks."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.observation import decode_documents, parse_document, utf8_text
from nimbus.functions.timefuncs import instant_epoch_micros, ntz_epoch_micros, utc_instant
from nimbus.schemas import READING_COLUMNS

POSITION = ["partition", "offset"]
JSON_KINDS = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def decode_messages(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with its rejection ``reason`` (NULL when valid) and reading columns."""
    keep = POSITION if keep is None else keep
    return decode_documents(topic, utf8_text(F.col("value")), keep)


def flatten_observations(topic: DataFrame) -> DataFrame:
    """One row per valid message: its position and the 27 reading columns."""
    return (
        decode_messages(topic)
        .filter(F.col("reason").isNull())
        .select(*POSITION, *READING_COLUMNS)
    )


def malformed_messages(topic: DataFrame) -> DataFrame:
    """Messages the readings stream rejects, with the first reason that applies."""
    return decode_messages(topic).filter(F.col("reason").isNotNull()).select(*POSITION, "reason")


def message_key_mismatch(topic: DataFrame) -> DataFrame:
    """Object messages whose key is not the UTF-8 bytes of the body's string city."""
    text = utf8_text(F.col("value"))
    v = parse_document(topic, text)
    staged = topic.select(
        *POSITION,
        "key",
        F.inline(
            F.array(
                F.struct(
                    (v.isNotNull() & text.rlike(r"^[ \t\n\r]*\{")).alias("_obj"),
                    F.try_variant_get(v, "$.city", "variant").alias("_c"),
                )
            )
        ),
    ).filter(F.col("_obj"))
    body_city = F.when(
        F.schema_of_variant(F.col("_c")) == "STRING", F.try_variant_get(F.col("_c"), "$", "string")
    )
    checked = staged.select(*POSITION, "key", body_city.alias("body_city"))
    mismatch = (
        F.col("key").isNull()
        | F.col("body_city").isNull()
        | (F.col("key") != F.col("body_city").cast("binary"))
    )
    return checked.filter(mismatch).select(
        *POSITION,
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        "body_city",
    )


def late_messages(topic: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Valid messages published more than ``max_delay_seconds`` after their observation."""
    decoded = decode_messages(topic, POSITION + ["timestamp"]).filter(F.col("reason").isNull())
    observed = utc_instant(F.col("event_time"), F.col("utc_offset_seconds"))
    staged = decoded.select(
        *POSITION,
        "city",
        observed.alias("observed_utc"),
        (instant_epoch_micros(F.col("timestamp")) - ntz_epoch_micros(observed)).alias("_delay_us"),
    ).filter(F.col("observed_utc").isNotNull())
    return staged.filter(F.col("_delay_us") > F.lit(int(max_delay_seconds) * 1_000_000)).select(
        *POSITION,
        "city",
        "observed_utc",
        F.floor(F.col("_delay_us") / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def heavy_cities(topic: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Body cities holding at least ``min_share`` of valid messages, with their counts.

    Counts are combined per task before the shuffle, so the result is exact
    and a city holding a third of the topic costs no more than any other;
    the share threshold needs only the per-city totals.
    """
    counts = (
        flatten_observations(topic)
        .filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("approx_messages"))
    )
    # The total is one row, so broadcasting it is bounded whatever the data size.
    total = counts.agg(F.sum("approx_messages").alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .filter(F.col("approx_messages") >= F.lit(min_share) * F.col("_total"))
        .select("city", "approx_messages")
    )


class _Members(list):
    """Members of a JSON object as pairs, so that repeated names stay."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def document_kinds(value: bytes | None) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON document; nothing for anything else."""
    number = lambda text: 0
    try:
        document = json.loads(
            value.decode(), object_pairs_hook=_Members, parse_int=number, parse_float=number, parse_constant=_no_constant
        )
    except (AttributeError, ValueError):
        return set()
    found, waiting = set(), [("", document)]
    while waiting:
        path, node = waiting.pop()
        if isinstance(node, _Members):
            found.add((path, "object"))
            waiting += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in node]
        else:
            found.add((path, JSON_KINDS[type(node)]))
            waiting += [(path + "/[]", item) for item in node] if isinstance(node, list) else []
    return found


def document_fields(topic: DataFrame) -> DataFrame:
    """Every ``path`` and ``type`` in the topic's JSON documents, how many ``messages`` have it, and since when until when.

    A path names members by ``/name``, with ``~`` and ``/`` in names written
    ``~0`` and ``~1``, and items of arrays by ``/[]``. Each task sums up its
    messages, so few rows are shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds = [sorted(document_kinds(v)) for v in batch["value"]]
            rows = pd.DataFrame({"kind": kinds, "at": batch["at"]}).explode("kind").dropna(subset="kind")
            found = rows.groupby("kind")["at"].agg(["size", "min", "max"])
            text = lambda i: pd.Series([k[i].encode("utf-8", "replace").decode() for k in found.index], dtype=object)
            yield pd.DataFrame({"path": text(0), "type": text(1), "n": found["size"].values, "first": found["min"].values, "last": found["max"].values})

    timed = topic.select("value", F.unix_micros("timestamp").alias("at"))
    counted = timed.mapInPandas(count, "path string, type string, n long, first long, last long")
    return counted.groupBy("path", "type").agg(
        F.sum("n").alias("messages"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )
