"""Topics kept as folders: streaming them, publishing to them, and the table that streamed readings join."""

import pytest
from pyspark.sql import functions as F

from nimbus.functions.observation import decode_documents
from nimbus.operators.collect import fetch_observations, land_observations
from nimbus.plans import landing
from nimbus.schemas import TOPIC_SCHEMA
from nimbus.sources import tables
from nimbus.sources.topic import read_topic, write_messages


@pytest.fixture()
def folder_root(spark, data_dir, scratch):
    """The smallest tables with topic and readings as folders of several files."""
    source = f"{data_dir}/sf0.001"
    tables.topic_messages(spark, source).repartition(6).write.parquet(f"{scratch}/topic_messages.parquet")
    tables.readings(spark, source).repartition(2).write.parquet(f"{scratch}/weather_readings.parquet")
    return scratch


def test_published_messages_have_unique_positions(spark, scratch):
    rows = spark.createDataFrame([(b"A", b"{}"), (b"B", b"{}"), (None, b"{}")], "key binary, value binary")
    for _ in range(3):
        write_messages(rows, f"{scratch}/topic")
    stored = read_topic(spark, f"{scratch}/topic")
    assert stored.count() == 9
    assert stored.filter("partition is null or offset is null").count() == 0
    assert stored.select("partition", "offset").distinct().count() == 9


@pytest.mark.parametrize(
    "text, reason",
    [
        ('{"city":"A"}', None),
        ('{"city":"B","city":"A"}', None),
        ('{"city":"A"} trailing', "not_json"),
        ('{"city":"A"}{"city":"B"}', "not_json"),
        ('{"city":"A"},{"city":"B"}', "not_json"),
        ('1},{"v":2', "not_json"),
        ("null x", "not_json"),
        ("", "not_json"),
        (" null ", "not_object"),
        ('{"utc_offset_seconds":3.0}', None),
        ('{"utc_offset_seconds":3.00000000000000000001}', "bad_type"),
    ],
)
def test_only_one_complete_json_text_is_decoded(spark, text, reason):
    df = spark.createDataFrame([(text,)], "t string")
    row = decode_documents(df, F.col("t"), []).first()
    assert row["reason"] == reason
    if '"A"' in text and reason is None:
        assert row["city"] == "A"


def test_retried_collection_lists_each_request_once(spark, scratch):
    # Made-up towns; the second has no coordinates.
    requests = spark.createDataFrame(
        [("A", 1.0, 2.0), ("B", None, None), ("C", 3.0, 4.0)], "city string, latitude double, longitude double"
    ).select("city", *[F.col(c).cast("decimal(9,6)") for c in ("latitude", "longitude")], F.lit("t").alias("current"), F.lit("auto").alias("timezone"))
    answer = lambda params: '{"current":{"time":"2026-11-01T00:00"}}'
    for attempt in range(2):
        fetched = fetch_observations(requests, answer, 2)
        listed = land_observations(spark, fetched, f"{scratch}/l", f"{scratch}/m", "manual__1", 10 * attempt)
    assert sorted(r["object_key"] for r in listed.collect()) == [
        "landing/A/2026-11-01T00-00.json",
        "landing/C/2026-11-01T00-00.json",
    ]


def test_latest_run_goes_by_time(spark):
    runs = spark.createDataFrame([("scheduled__2026-01-01T00:00",), ("manual__2026-02-01T00:00",)], "run_id string")
    assert landing.latest_run_id(runs) == "manual__2026-02-01T00:00"
