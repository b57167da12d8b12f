"""The readings stream and streaming reports: equality with batch, restarts, ids."""

import pytest
from pyspark.sql import functions as F

from nimbus.operators import messages, reports
from nimbus.schemas import READING_COLUMNS, STORED_READINGS_SCHEMA
from nimbus.sources import append_log, tables
from nimbus.sources.files import list_dirs, publish_file, read_file
from nimbus.sources.topic import read_topic_stream
from nimbus.sources.versioned import VersionWriter, latest_version, write_version
from nimbus.streaming import aggregates
from tests.helpers import assert_same_rows, rows_of_spark

BACKLOG = {"availableNow": True}


@pytest.fixture()
def split_topic(spark, data_dir, scratch):
    """The sf0.01 topic copied into five files, so a stream sees several batches."""
    path = f"{scratch}/topic"
    tables.topic_messages(spark, f"{data_dir}/sf0.01").repartition(5).write.parquet(path)
    return path


def _stream(spark, path):
    return read_topic_stream(spark, path, max_files_per_trigger=1)


def _content(df):
    return rows_of_spark(df.select(*READING_COLUMNS))


def test_only_one_writer_publishes_a_file(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(8) as pool:
        wins = list(pool.map(lambda i: publish_file(spark, f"{scratch}/claim", str(i)), range(8)))
        numbers = list(pool.map(lambda i: append_log.claim_number(spark, scratch), range(8)))
    assert sum(wins) == 1 and read_file(spark, f"{scratch}/claim") == str(wins.index(True))
    assert sorted(numbers) == list(range(8))


@pytest.mark.parametrize(
    "report,batch_report",
    [
        ("daily_volume", reports.daily_volume),
        ("hourly_trend", reports.hourly_trend),
        ("condition_counts", lambda df: reports.condition_mix_by_city(df.withColumn("city", F.lit(None))).drop("city")),
    ],
)
def test_streaming_reports_equal_batch(spark, split_topic, scratch, report, batch_report):
    q = aggregates.start_report_stream(_stream(spark, split_topic), report, f"{scratch}/t", f"{scratch}/c", BACKLOG)
    q.awaitTermination()
    again = aggregates.start_report_stream(_stream(spark, split_topic), report, f"{scratch}/t", f"{scratch}/c", BACKLOG)
    again.awaitTermination()
    got = rows_of_spark(aggregates.read_report(spark, report, f"{scratch}/t"))
    want = rows_of_spark(batch_report(messages.flatten_observations(spark.read.parquet(split_topic))))
    assert_same_rows(got, want)


def test_streaming_current_conditions(spark, split_topic, scratch):
    q = aggregates.start_current_conditions_stream(_stream(spark, split_topic), f"{scratch}/t", f"{scratch}/c", BACKLOG)
    q.awaitTermination()
    got = {(r["city"], r["latitude"], r["longitude"]): (r["partition"], r["offset"]) for r in aggregates.read_current_conditions(spark, f"{scratch}/t").collect()}
    flat = messages.flatten_observations(spark.read.parquet(split_topic)).collect()
    import datetime as dt

    best = {}
    for r in flat:
        if r["event_time"] is None or r["utc_offset_seconds"] is None:
            continue
        rank = (r["event_time"] - dt.timedelta(seconds=r["utc_offset_seconds"]), r["partition"], r["offset"])
        place = (r["city"], r["latitude"], r["longitude"])
        if place not in best or rank > best[place]:
            best[place] = rank
    assert got == {p: v[1:] for p, v in best.items()}


def test_current_conditions_are_kept_in_their_table_alone(spark, split_topic, scratch):
    """A second copy in a state store costs every micro-batch several files for each shuffle partition."""
    start = lambda: aggregates.start_current_conditions_stream(_stream(spark, split_topic), f"{scratch}/t", f"{scratch}/c", BACKLOG)
    start().awaitTermination()
    assert "state" not in list_dirs(spark, f"{scratch}/c")
    before = rows_of_spark(aggregates.read_current_conditions(spark, f"{scratch}/t"))
    # The same messages once more, at offsets below all others: none may replace a row.
    late = spark.read.parquet(split_topic).withColumn("offset", F.col("offset") - 1_000_000)
    late.coalesce(1).write.mode("append").parquet(split_topic)
    start().awaitTermination()
    assert rows_of_spark(aggregates.read_current_conditions(spark, f"{scratch}/t")) == before


def test_a_run_keeps_only_its_last_versions(spark, scratch):
    write_version(spark.range(1), scratch, 0)
    table = VersionWriter(scratch)
    for version in range(1, 9):
        table.write(spark.range(version), version)
    assert len(list_dirs(spark, scratch)) == VersionWriter.KEEP + 1
    assert latest_version(spark, scratch) == 8 and latest_version(spark, scratch, before=8) == 7
