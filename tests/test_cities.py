"""City validation, first-row-wins, insert-only loads and the CSV reader."""

import io
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nimbus.operators import cities
from nimbus.plans import writes
from nimbus.schemas import CITY_COLUMNS, CITY_FILE_SCHEMA, CITY_TEXT_COLUMNS
from nimbus.sources import tables
from nimbus.sources.city_csv import read_city_csv
from nimbus.sources.city_table import InvalidCityRows, load_cities, read_cities
from tests import brute
from tests.helpers import norm


def _python_conform(raw_rows):
    valid, rejects = {}, {}
    for r in raw_rows:
        reason, typed = brute.city_row(r.asDict())
        pos = (r["src_file"], r["line_no"])
        if reason:
            rejects[pos] = reason
        else:
            valid[pos] = typed
    return valid, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_and_rejects_match_plain_rules(spark, data_dir, scale):
    raw = tables.city_file(spark, f"{data_dir}/{scale}")
    valid, rejects = _python_conform(raw.collect())
    got_valid = {
        (r["src_file"], r["line_no"]): {c: norm(r[c]) for c in CITY_COLUMNS}
        for r in cities.conform_cities(raw).collect()
    }
    want_valid = {pos: {c: norm(t[c]) for c in CITY_COLUMNS} for pos, t in valid.items()}
    assert got_valid == want_valid
    got_rejects = {(r["src_file"], r["line_no"]): r["reason"] for r in cities.city_rejects(raw).collect()}
    assert got_rejects == rejects
    assert len(got_valid) + len(got_rejects) == raw.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_wins_and_insert_new(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    raw, stored = tables.city_file(spark, root), tables.stored_cities(spark, root)
    valid, _ = _python_conform(raw.collect())
    first = {}
    for pos in sorted(valid):
        t = valid[pos]
        first.setdefault((t["city"], t["country"]), pos)
    got = {(r["city"], r["country"]): (r["src_file"], r["line_no"]) for r in cities.cities_first_wins(raw).collect()}
    assert got == first
    stored_keys = {(r["city"], r["country"]) for r in stored.collect()}
    new = {(r["city"], r["country"]) for r in cities.cities_insert_new(raw, stored).collect()}
    assert new == set(first) - stored_keys


def test_first_wins_independent_of_partitioning(spark, data_dir):
    raw = tables.city_file(spark, f"{data_dir}/sf0.01")
    a = sorted(map(tuple, cities.cities_first_wins(raw).collect()))
    b = sorted(map(tuple, cities.cities_first_wins(raw.repartition(7).sortWithinPartitions(F.rand(3))).collect()))
    assert a == b


def test_hand_written_cases(spark):
    rows = [
        ("f1.csv", 1, "Málaga", "36.7213028", "-4.4216366", "Spain", "ES", "Andalucía", "", "8.0", "1.234e+04"),
        ("f1.csv", 2, "Málaga", "1", "1", "Spain", "ES", None, None, None, None),
        ("f1.csv", 3, "Málaga", "1", "1", "Chile", "CL", None, None, None, None),
        ("f1.csv", 4, None, "1", "1", "Spain", "ES", None, None, None, None),
        ("f1.csv", 5, "X" * 101, "1", "1", "Spain", "ES", None, None, None, None),
        ("f1.csv", 6, "Y", "1000.5", "1", "Spain", "ES", None, None, None, None),
        ("f1.csv", 7, "Z", "1", "1", "Spain", "ES", None, None, "12,345", None),
        ("f1.csv", 8, "W", "1", "1", "Spain", "ES", None, None, "8.5", None),
        ("f1.csv", 10, "T", "0.00000049999999999999999999", "-0.0000005", "Spain", "ES", None, None, "1200e-2", "0e-30"),
        ("f1.csv", 11, "S", "1", "1", "Spain", "ES", None, None, "8.0000000000000000001", None),
        ("f1.csv", 12, "R", "1", "1", "Spain", "ES", None, None, "1e-19", None),
        ("f1.csv", 9, "V", " 40.4168885 ", "1", "Spain", "ESP", None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, CITY_FILE_SCHEMA)
    rejects = {r["line_no"]: r["reason"] for r in cities.city_rejects(raw).collect()}
    assert rejects == {4: "null_key", 5: "city_too_long", 6: "bad_lat", 7: "bad_population", 8: "bad_population", 9: "iso2_too_long", 11: "bad_population", 12: "bad_population"}
    first = {(r["city"], r["country"]): r for r in cities.cities_first_wins(raw).collect()}
    malaga = first[("Málaga", "Spain")]
    assert malaga["line_no"] == 1 and malaga["capital"] is None
    assert malaga["population"] == 8 and malaga["population_proper"] == 12340
    assert str(malaga["lat"]) == "36.721303"
    assert ("Málaga", "Chile") in first
    tiny = first[("T", "Spain")]
    assert (tiny["lat"], tiny["lng"]) == (0, Decimal("-0.000001"))
    assert (tiny["population"], tiny["population_proper"]) == (12, 0)


def test_file_ranges_never_change_the_rows(spark, scratch):
    """Invented cells with quotes, commas, line breaks, blanks and letters of several bytes."""
    import csv

    rng = random.Random(4)
    rows = [["".join(rng.choice(["a", "é", " ", ",", '"', "\n", "\r", "€"]) for _ in range(rng.randint(0, 9))) for _ in range(9)] for _ in range(120)]
    rows.insert(50, ["x" * 3000 + "\n"] + ["y"] * 8)
    os.makedirs(scratch)
    for name, end in (("a b+.csv", ""), ("b.csv", "\n")):
        with open(f"{scratch}/{name}", "w", newline="") as out:
            text = io.StringIO(newline="")
            csv.writer(text, lineterminator="\n").writerows([CITY_TEXT_COLUMNS, *rows])
            out.write(text.getvalue().removesuffix("\n") + end)
    expected = [(name, i + 1, *(c or None for c in row)) for name in ("a b+.csv", "b.csv") for i, row in enumerate(rows)]
    for size in (7, 64, 1000, 32_000_000):
        assert sorted(map(tuple, read_city_csv(spark, scratch, size).collect()), key=lambda r: r[:2]) == expected


def test_loads_at_the_same_time_leave_each_key_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    stored = set(map(tuple, tables.stored_cities(spark, root).select(*CITY_COLUMNS).collect()))
    raw = tables.city_file(spark, root)
    keys = lambda df: {(r["city"], r["country"]) for r in df.collect()}
    out = writes.concurrent_city_loads(spark, root)
    rejected = spark.read.parquet(out.inputFiles()[0].split("/cities/")[0] + "/cities_rejects")
    assert rejected.count() == cities.city_rejects(raw).count() and rejected.select("load").distinct().count() == 2
    rows = [tuple(r) for r in out.select(*CITY_COLUMNS).collect()]
    assert stored <= set(rows) and len(rows) == len(keys(out))
    assert keys(out) == keys(cities.conform_cities(raw)) | keys(tables.stored_cities(spark, root))
    halves = [cities.cities_first_wins(raw.filter(f"line_no % 2 = {h}")).select(*CITY_COLUMNS).collect() for h in (0, 1)]
    first, second = ({(r["city"], r["country"]): tuple(r) for r in half} for half in halves)
    new = [r for r in rows if r not in stored]
    both = [r for r in new if (k := (r[0], r[CITY_COLUMNS.index("country")])) in first and k in second]
    assert all(r in first.values() or r in second.values() for r in new)
    assert all(r in first.values() for r in both) or all(r in second.values() for r in both)


def test_load_is_insert_only_and_repeatable(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    table = f"{scratch}/cities"
    tables.stored_cities(spark, root).write.parquet(table)
    before = sorted(map(tuple, read_cities(spark, table).collect()))
    raw = tables.city_file(spark, root)
    with pytest.raises(InvalidCityRows):
        load_cities(spark, raw, table, on_bad="fail")
    assert sorted(map(tuple, read_cities(spark, table).collect())) == before
    once = sorted(map(tuple, load_cities(spark, raw, table, on_bad="divert").collect()))
    twice = sorted(map(tuple, load_cities(spark, raw, table, on_bad="divert").collect()))
    assert once == twice
    assert set(before) <= set(once)
    assert len(once) == len(before) + cities.cities_insert_new(raw, tables.stored_cities(spark, root)).count()


def test_load_creates_missing_table(spark, scratch):
    raw = spark.createDataFrame(
        [("a.csv", 1, "Soria", "41.76", "-2.46", "Spain", "ES", None, None, "40000", None)], CITY_FILE_SCHEMA
    )
    out = load_cities(spark, raw, f"{scratch}/new_cities")
    assert [r["city"] for r in out.collect()] == ["Soria"]


def test_csv_reader_binds_by_position(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/cities_a.csv", "w", encoding="utf-8") as f:
        f.write("name,latitude,longitude,nation,code,region,cap,pop,pop2\n")
        f.write('Málaga,36.72,-4.42,Spain,ES,"Andalucía, Sur","",578460,\n')
        f.write('"Quote ""Town""",1,2,Spain,ES,R,,8.0,9\n')
        f.write('"Two\nlines",1,2,Spain,ES,R,,8,9\n')
    rows = read_city_csv(spark, f"{scratch}/cities_a.csv").orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    assert rows[2]["city"] == "Two\nlines"
    assert rows[0]["city"] == "Málaga" and rows[0]["admin_name"] == "Andalucía, Sur"
    assert rows[1]["city"] == 'Quote "Town"' and rows[1]["population"] == "8.0"
    assert rows[0]["src_file"] == "cities_a.csv"


def test_coordinate_drift_grid_search_is_exact(spark):
    from nimbus.schemas import CITIES_SCHEMA, STORED_READINGS_SCHEMA
    from decimal import Decimal
    import math
    import random

    rng = random.Random(5)
    # Made-up towns sharing one name across the globe, including near the
    # antimeridian and the poles, plus places near and far from them.
    towns = []
    for i in range(300):
        lat = round(rng.uniform(-89.9, 89.9), 6)
        lng = round(rng.uniform(-180, 179.999), 6)
        towns.append(("Santa", Decimal(str(lat)), Decimal(str(lng)), f"C{i % 17}", None, None, None, None, None))
    towns.append(("Santa", Decimal("10.000000"), Decimal("179.900000"), "East", None, None, None, None, None))
    stored = spark.createDataFrame(towns, CITIES_SCHEMA)
    fields = [f.name for f in STORED_READINGS_SCHEMA.fields]
    rows = []
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    points += [(10.0, -179.95), (89.99, 0.0), (-89.99, 45.0)]
    for i, (lat, lng) in enumerate(points):
        row = dict.fromkeys(fields)
        row.update(id=i, city="Santa", latitude=lat, longitude=lng)
        rows.append(tuple(row[f] for f in fields))
    readings = spark.createDataFrame(rows, STORED_READINGS_SCHEMA)
    got = {(r["latitude"], r["longitude"]): (r["country"], r["distance_km"]) for r in cities.coordinate_drift(readings, stored).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))

    for lat, lng in points:
        best = min((hav(lat, lng, float(t[1]), float(t[2])), t[3]) for t in towns)
        country, dist = got[(lat, lng)]
        assert country == best[1] and abs(dist - best[0]) < 1e-6
