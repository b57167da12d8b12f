"""Histories, recovery of unfinished runs and the dashboard over streamed readings."""

import datetime as dt

from pyspark.sql import functions as F

from nimbus.operators import history, landing, messages
from nimbus.plans import landing as landing_jobs
from nimbus.plans import writes
from nimbus.schemas import LANDING_SCHEMA, MANIFEST_SCHEMA, PLACE
from nimbus.sources import tables
from nimbus.sources.readings_table import merge_condition_history
from tests.helpers import assert_same_rows, norm, rows_of_spark


def test_observation_history(spark, data_dir):
    root = f"{data_dir}/odd"
    landed, _ = landing.split_decoded(landing.decoded_landing(tables.landing_writes(spark, root)))
    sources = [
        ("landing", landed, lambda r: r.object_key.encode()),
        ("topic", messages.flatten_observations(tables.topic_messages(spark, root)), lambda r: (r.partition, r.offset)),
        ("stored", tables.readings(spark, root), lambda r: r.id),
    ]
    groups = {}
    for rank, (name, df, position) in enumerate(sources):
        for r in df.collect():
            if r.event_time is None or r.utc_offset_seconds is None or None in (r.city, r.latitude, r.longitude):
                continue
            instant = r.event_time - dt.timedelta(seconds=r.utc_offset_seconds)
            groups.setdefault((r.city, norm(r.latitude), norm(r.longitude), instant), []).append((rank, position(r), name, r))
    want = []
    for key, found in groups.items():
        top = max(found, key=lambda f: f[0])[0]
        _, _, name, r = max((f for f in found if f[0] == top), key=lambda f: f[1])
        t, w = r.temperature_2m, r.wind_speed_10m
        celsius = {"°C": lambda: t, "°F": lambda: (t - 32) * 5 / 9}.get(r.temperature_unit) if t is not None else None
        wind = {"km/h": lambda: w, "mp/h": lambda: w * 1.609344}.get(r.wind_speed_unit) if w is not None else None
        values = (celsius and celsius(), wind and wind(), r.precipitation, r.weathercode)
        want.append(tuple(norm(v) for v in (*key, name, len(found), *values)))
    got = history.observation_history(sources[2][1], sources[1][1], landed)
    order = lambda row: tuple(str(v) for v in row[:4])
    assert want
    assert_same_rows(sorted(rows_of_spark(got), key=order), sorted(want, key=order))


def test_history_merged_in_steps_keeps_every_version(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    readings = tables.readings(spark, root)
    at_once = rows_of_spark(writes.current_conditions_history(spark, root, f"{scratch}/once"))
    middle = readings.select(F.percentile_approx("id", 0.5)).first()[0]
    merge_condition_history(spark, readings.filter(F.col("id") <= middle), f"{scratch}/steps")
    for _ in range(2):
        stepwise = merge_condition_history(spark, readings, f"{scratch}/steps")
        assert rows_of_spark(stepwise) == at_once
    newest = stepwise.filter(F.col("replaced_by").isNull()).select(*PLACE, "id")
    assert rows_of_spark(newest) == rows_of_spark(writes.current_conditions(spark, root).select(*PLACE, "id"))


def test_recovery_publishes_unlisted_documents_once(spark, scratch):
    # Made-up landing writes: run "a" finished, runs "b" and "c" did not.
    rows = [
        ("k/listed", '{"city": "A"}', "a", 1, None),
        ("k/listed", '{"city": "B"}', "b", 2, None),
        ("k/both", '{"city": "B"}', "b", 3, None),
        ("k/both", '{"city": "C"}', "c", 4, None),
        ("k/both", '{"city": "D", "x": 1e400}', None, 5, None),
        ("k/empty", "{}", "b", 6, None),
        ("k/null", " null ", "b", 7, None),
        ("k/broken", '{"city": "B"', "b", 8, None),
        ("k/list", '["city"]', "b", 9, None),
        ("k/nobody", '{"city": "N"}', None, 10, None),
    ]
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(f"{scratch}/landing_writes.parquet")
    spark.createDataFrame([("a", "k/listed")], MANIFEST_SCHEMA).write.parquet(f"{scratch}/run_manifest.parquet")
    recover = lambda: landing_jobs.recover_unfinished_runs(
        spark, scratch, topic_path=f"{scratch}/topic", recovered_path=f"{scratch}/recovered"
    )
    assert [(r.run_id, r.object_key, bytes(r.key), bytes(r.value)) for r in recover().collect()] == [
        ("c", "k/both", b"D", b'{"city": "D", "x": 1e400}')
    ]
    assert recover().count() == 0
    assert spark.read.parquet(f"{scratch}/topic").count() == 1
    quarantine = spark.read.parquet(f"{scratch}/recovered/quarantine")
    assert sorted(map(tuple, quarantine.collect())) == [("k/broken", "not_json"), ("k/list", "no_city")]
