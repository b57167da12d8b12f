"""Date-partitioned readings, current-conditions merges and approximate bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nimbus.operators import approx, places
from nimbus.schemas import PLACE
from nimbus.sources import tables
from nimbus.sources.readings_table import (
    merge_current_conditions,
    read_readings_by_day,
    write_readings_by_day,
)


def test_readings_by_day_replaces_only_present_days(spark, data_dir, scratch):
    readings = tables.readings(spark, f"{data_dir}/odd")
    path = f"{scratch}/by_day"
    write_readings_by_day(readings, path)
    first = read_readings_by_day(spark, path)
    assert first.count() == readings.count()
    assert first.filter(F.col("event_date") != F.to_date("event_time")).count() == 0
    assert first.filter(F.col("event_time").isNull() & F.col("event_date").isNotNull()).count() == 0
    some_day = first.filter(F.col("event_date").isNotNull()).agg(F.min("event_date")).first()[0]
    write_readings_by_day(readings.filter(F.to_date("event_time") == F.lit(some_day)), path)
    write_readings_by_day(readings.filter(F.to_date("event_time") == F.lit(some_day)).limit(1), path)
    again = read_readings_by_day(spark, path)
    assert again.filter(F.col("event_date") == F.lit(some_day)).count() == 1
    assert again.filter(F.col("event_date") != F.lit(some_day)).count() == first.filter(
        F.col("event_date") != F.lit(some_day)
    ).count()


def test_current_conditions_merge_keeps_newest(spark, data_dir, scratch):
    readings = tables.readings(spark, f"{data_dir}/odd")
    cutoff = readings.agg(F.percentile_approx("id", 0.5)).first()[0]
    table = f"{scratch}/current"
    merge_current_conditions(spark, readings.filter(F.col("id") > cutoff), table)
    merged = merge_current_conditions(spark, readings.filter(F.col("id") <= cutoff), table)
    full = places.latest_per_place(readings).drop("instant")
    assert sorted(map(tuple, merged.select(*full.columns).collect()), key=str) == sorted(
        map(tuple, full.collect()), key=str
    )


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from nimbus.operators import reports

    readings = tables.readings(spark, f"{data_dir}/sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ["UTC", "Europe/Madrid", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(
                (
                    sorted(map(tuple, reports.hourly_trend(readings).select("time", "rain_intensity").collect()), key=str),
                    sorted(map(tuple, places.coverage_gaps(readings).collect()), key=str),
                )
            )
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_clock_change_wall_time_buckets(spark):
    from nimbus.functions.timefuncs import hour_start, parse_local_minute

    df = spark.createDataFrame([("2025-03-30T02:30",), ("2025-02-30T01:00",), ("bad",)], "t string")
    got = df.select(parse_local_minute(F.col("t")).alias("ts")).select("ts", hour_start(F.col("ts")).alias("h")).collect()
    assert got[0]["ts"] == dt.datetime(2025, 3, 30, 2, 30) and got[0]["h"] == dt.datetime(2025, 3, 30, 2, 0)
    assert got[1]["ts"] is None and got[2]["ts"] is None


def test_approximate_bounds(spark, data_dir):
    readings = tables.readings(spark, f"{data_dir}/sf0.1")
    rows = readings.filter(F.col("event_time").isNotNull() & F.col("city").isNotNull())
    exact = dict(rows.groupBy(F.to_date("event_time")).agg(F.countDistinct("city")).collect())
    got = dict(approx.approx_cities_per_day(readings).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)
    values = {}
    for r in readings.filter(
        (F.col("temperature_unit") == "°C") & F.col("temperature_2m").isNotNull() & F.col("event_time").isNotNull()
    ).select("event_time", "temperature_2m").collect():
        values.setdefault(r[0].replace(minute=0, second=0), []).append(r[1])
    quantiles = {r["time"]: (r["p50"], r["p90"]) for r in approx.approx_hourly_temperature_quantiles(readings).collect()}
    assert set(quantiles) == set(values)
    for hour, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), quantiles[hour]):
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in positions)


def test_transitions_with_copies_and_conflicts(spark):
    from nimbus.schemas import STORED_READINGS_SCHEMA

    fields = [f.name for f in STORED_READINGS_SCHEMA.fields]
    t0 = dt.datetime(2026, 9, 1, 23, 30)
    spec = [
        (1, "A", t0, 0), (2, "A", t0, 0), (3, "A", t0, 0),
        (4, "A", t0 + dt.timedelta(minutes=15), 61), (7, "A", t0 + dt.timedelta(minutes=15), 0),
        (5, "A", t0 + dt.timedelta(minutes=15), 95),
        (6, "A", t0 + dt.timedelta(minutes=45), None),
        (8, None, t0, 2), (9, None, t0 + dt.timedelta(hours=1), 45),
    ]
    rows = []
    for i, city, when, code in spec:
        row = dict.fromkeys(fields)
        row.update(id=i, city=city, event_time=when, utc_offset_seconds=0, weathercode=code)
        rows.append(tuple(row[f] for f in fields))
    df = spark.createDataFrame(rows, STORED_READINGS_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in places.condition_transitions(df).collect()}
    assert got == {
        ("Clear Sky", "Clear Sky"): 2,
        ("Clear Sky", "Rainy"): 1,
        ("Rainy", "Stormy"): 1,
        ("Stormy", "Clear Sky"): 1,
        ("Clear Sky", "Other"): 1,
        ("Partly Cloudy", "Foggy"): 1,
    }
