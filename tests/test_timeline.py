"""The charts at every full hour, compared with charts computed anew for each hour."""

import datetime as dt
from collections import Counter

import pytest

from nimbus.functions.conditions import CONDITION_RANGES, OTHER_LABEL
from nimbus.sources import tables
from nimbus.sources.topic import read_topic_stream
from nimbus.streaming import timeline
from tests.brute import decode
from tests.helpers import assert_same_rows, norm

HOUR = dt.timedelta(hours=1)


def _label(code):
    return next((name for name, ranges in CONDITION_RANGES if any(code is not None and a <= code <= b for a, b in ranges)), OTHER_LABEL)


def _expected(messages):
    ticks = sorted({at.replace(minute=0, second=0, microsecond=0) + HOUR for at, _ in messages})
    valid = [(at, row) for at, (reason, row) in ((at, decode(value)) for at, value in messages) if reason is None and row["event_time"]]
    rows = []
    for tick in ticks:
        seen = [row for at, row in valid if at < tick]
        warm = [r["temperature_2m"] for r in seen if r["event_time"] > tick - HOUR and r["temperature_2m"] is not None]
        rows.append((tick, "recent_temperature", None, None, sum(warm) / len(warm) if warm else None))
        mix = Counter(_label(r["weathercode"]) for r in seen if r["event_time"] >= tick - 24 * HOUR)
        rows += [(tick, "condition_mix", label, n, None) for label, n in mix.items()]
    return _sorted(rows)


def _sorted(rows):
    return sorted((tuple(norm(v) for v in row) for row in rows), key=lambda row: tuple(map(str, row[:3])))


def _messages(topic):
    rows = topic.selectExpr("unix_micros(timestamp) AS at", "value").collect()
    return [(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["at"]), None if r.value is None else bytes(r.value)) for r in rows]


def _run(spark, topic_path, out):
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=2)
    timeline.start_timeline_stream(stream, f"{out}/sums", f"{out}/progress", {"availableNow": True}).awaitTermination()
    return _sorted(timeline.read_timeline(spark, f"{out}/sums").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeline_equals_charts_computed_for_each_hour(spark, data_dir, scratch, scale):
    topic = tables.topic_messages(spark, f"{data_dir}/{scale}")
    first, second = topic.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{scratch}/topic")
    assert_same_rows(_run(spark, f"{scratch}/topic", scratch), _expected(_messages(spark.read.parquet(f"{scratch}/topic"))))
    # The stream goes on with messages of the same hours, after a stop.
    second.repartition(2).write.mode("append").parquet(f"{scratch}/topic")
    assert_same_rows(_run(spark, f"{scratch}/topic", scratch), _expected(_messages(topic)))


def test_hours_on_the_edge_and_an_empty_topic(spark, scratch):
    # Made-up documents observed exactly at full hours, in the far future and at no time at all.
    times = ["2026-10-01T10:00", "2026-10-01T10:01", "2026-09-30T11:00", "9999-12-31T23:59", "no time"]
    rows = [(f'{{"current":{{"time":"{t}","temperature_2m":{i}}}}}'.encode(), f"2026-10-01 1{i % 3}:00:00+00:00") for i, t in enumerate(times)]
    topic = spark.createDataFrame(rows, "value binary, at string").selectExpr(
        "binary('k') AS key", "value", "'t' AS topic", "0 AS partition", "0L AS offset", "timestamp(at) AS timestamp", "0 AS timestampType"
    )
    topic.limit(0).write.parquet(f"{scratch}/topic")
    assert _run(spark, f"{scratch}/topic", f"{scratch}/none") == []
    topic.write.mode("append").parquet(f"{scratch}/topic")
    assert_same_rows(_run(spark, f"{scratch}/topic", f"{scratch}/some"), _expected(_messages(topic)))
