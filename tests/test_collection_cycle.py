"""Repeated requests, and the way of documents from the service into the readings table."""

import json
import os
from decimal import Decimal

import pytest

from nimbus.operators.cities import weather_requests
from nimbus.operators.collect import ask_until_answered
from nimbus.plans.collect import collection_cycle, http_sender
from nimbus.schemas import READING_COLUMNS
from nimbus.sources import tables
from tests.brute import decode
from tests.helpers import norm


def _expected(spark, root):
    """Readings of the last usable document under each city's key, one for each city, and the cities without one."""
    documents, keys, missing = {}, [], set()
    answers = tables.read_table(spark, root, "service_responses").orderBy("response_id").collect()
    for city in sorted(tables.stored_cities(spark, root).collect(), key=lambda c: (c.city.encode(), c.country.encode())):
        usable = None
        for answer in answers:
            if (answer.city, answer.country, answer.status) == (city.city, city.country, 200) and usable is None:
                try:
                    usable = json.loads(answer.body or "")
                except ValueError:
                    continue
        if usable is None:
            missing.add((city.city, city.country))
            continue
        keys.append((city.city, usable["current"]["time"]))
        documents[keys[-1]] = usable | {"city": city.city}
    rows = [decode(json.dumps(documents[key]).encode()) for key in keys]
    return [tuple(norm(row[c]) for c in READING_COLUMNS) for reason, row in rows if reason is None], missing


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cycle_appends_one_reading_for_each_landed_city(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    got = collection_cycle(spark, root, out_dir=scratch)
    expected, missing = _expected(spark, root)
    assert sorted((tuple(norm(v) for v in row) for row in got.select(*READING_COLUMNS).collect()), key=str) == sorted(expected, key=str)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/unanswered").select("city", "country").collect()} == missing
    stored = tables.readings(spark, root)
    table = tables.readings_at(spark, f"{scratch}/readings")
    assert stored.exceptAll(table).isEmpty()
    assert table.count() == table.select("id").distinct().count() == stored.count() + len(expected)


def test_only_unfinished_requests_are_sent_again(spark, scratch):
    # A made-up service that fails for odd latitudes until a file says that it is well again.
    os.makedirs(f"{scratch}/calls")

    def answer(params):
        latitude = int(params["latitude"])
        with open(f"{scratch}/calls/{latitude}", "a") as calls:
            calls.write("x")
        if latitude % 2 and not os.path.exists(f"{scratch}/well"):
            raise OSError("busy")
        return '{"current":{"time":"2026-10-01T10:00"}}'

    rows = [(f"c{i}", "X", Decimal(i), Decimal(i)) for i in range(6)] + [("none", "X", None, Decimal(1))]
    cities = spark.createDataFrame(rows, "city string, country string, lat decimal(9,6), lng decimal(9,6)")
    requests, send = weather_requests(cities, ["country"]), http_sender(answer, 2, per_second=1000)
    first = ask_until_answered(requests, send, f"{scratch}/ledger", attempts=2).toPandas()
    assert sorted(first[first.document.isna()].city) == ["c1", "c3", "c5", "none"]
    open(f"{scratch}/well", "w").close()
    second = ask_until_answered(requests, send, f"{scratch}/ledger").toPandas()
    assert list(second[second.document.isna()].city) == ["none"]
    assert [len(open(f"{scratch}/calls/{i}").read()) for i in range(6)] == [1, 3, 1, 3, 1, 3]
