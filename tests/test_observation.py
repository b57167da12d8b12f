"""Decoding topic messages: Spark against the plain-Python rules, and edge cases."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from nimbus.functions import observation
from nimbus.operators import messages
from nimbus.schemas import READING_COLUMNS, TOPIC_SCHEMA
from nimbus.sources import tables
from tests import brute
from tests.helpers import assert_same_rows, norm


def _python_decode(topic_rows):
    valid, rejected = [], []
    for r in topic_rows:
        reason, row = brute.decode(r["value"])
        if reason:
            rejected.append((r["partition"], r["offset"], reason))
        else:
            valid.append((r["partition"], r["offset"], *[row[c] for c in READING_COLUMNS]))
    return valid, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_matches_plain_rules(spark, data_dir, scale):
    topic = tables.topic_messages(spark, f"{data_dir}/{scale}")
    valid, rejected = _python_decode(topic.collect())
    got_valid = sorted(tuple(norm(v) for v in r) for r in messages.flatten_observations(topic).collect())
    got_rejected = sorted(tuple(r) for r in messages.malformed_messages(topic).collect())
    assert_same_rows(got_valid, sorted(tuple(norm(v) for v in r) for r in valid))
    assert got_rejected == sorted(rejected)


def _doc(**over):
    # A made-up observation document in the weather service's shape.
    doc = {
        "latitude": 40.4, "longitude": -3.7, "generationtime_ms": 0.1, "utc_offset_seconds": 3600,
        "timezone": "Europe/Madrid", "timezone_abbreviation": "GMT+1", "elevation": 650.0,
        "current_units": {"time": "iso8601", "temperature_2m": "°C", "wind_speed_10m": "km/h"},
        "current": {"time": "2025-03-30T02:30", "interval": 900, "temperature_2m": 12.5, "weathercode": 3},
        "city": "Madrid",
    }
    doc.update(over)
    return doc


def _messages(spark, values):
    rows = [(None, v, "weather-topic", 0, i, dt.datetime(2026, 10, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_edge_cases(spark):
    cur = _doc()["current"]
    values = [
        json.dumps(_doc()).encode(),
        json.dumps(_doc(current={**cur, "weathercode": 3.0})).encode(),
        json.dumps(_doc(current={**cur, "weathercode": 3.5})).encode(),
        json.dumps(_doc(current={**cur, "temperature_2m": "12.5"})).encode(),
        json.dumps({k: v for k, v in _doc().items() if k != "current"}).encode(),
        json.dumps(_doc(extra={"hourly": list(range(100))})).encode(),
        json.dumps(_doc(current={**cur, "time": "2025-02-30T01:00"})).encode(),
        json.dumps(_doc(current={**cur, "time": "bad"})).encode(),
        b"{}",
        b"null",
        b'{"latitude": 4',
        b"",
        None,
        b"\xff\xfe{}",
        json.dumps(_doc(city="x" * 256)).encode(),
        json.dumps(_doc(current="later")).encode(),
        b"[1, 2]",
        json.dumps(_doc(latitude=True)).encode(),
    ]
    decoded = {
        r["offset"]: r
        for r in messages.decode_messages(_messages(spark, values), ["offset"]).collect()
    }
    reasons = [decoded[i]["reason"] for i in range(len(values))]
    assert reasons == [
        None, None, "bad_type", "bad_type", None, None, None, None, None,
        "not_object", "not_json", "not_json", "not_json", "not_json", "too_long",
        "bad_type", "not_object", "bad_type",
    ]
    assert decoded[0]["event_time"] == dt.datetime(2025, 3, 30, 2, 30)
    assert decoded[1]["weathercode"] == 3
    assert decoded[4]["event_time"] is None and decoded[4]["temperature_2m"] is None
    assert decoded[4]["city"] == "Madrid"
    assert decoded[6]["event_time"] is None and decoded[7]["event_time"] is None
    assert all(decoded[8][c] is None for c in READING_COLUMNS)


def _with(path, raw):
    """A made-up document with ``raw`` as the JSON text of the field at ``path``."""
    doc = _doc()
    *parents, name = path.split(".")[1:]
    node = doc
    for parent in parents:
        node = node[parent]
    node[name] = "@"
    return json.dumps(doc).replace('"@"', raw)


def test_only_surely_valid_documents_are_read_straight(spark):
    """Made-up documents that a lenient reader would take for valid, or for other values."""
    whole = json.dumps(_doc())
    fields = ["$.city", "$.timezone", "$.latitude", "$.utc_offset_seconds", "$.current.time", "$.current.weathercode", "$.current_units.temperature_2m"]
    raws = ["5", "5 ", "-0.0", "5.0", "5.5", "1e999", "3000000000", "true", "null", "NaN", '"NaN"', '"5"', '"true"', '"-03"', '"a\\nfalse"', "'a'", "[]", "{}", '""', '"' + "x" * 300 + '"']
    texts = [_with(path, raw) for path in fields for raw in raws]
    texts += [whole + end for end in (" ", "x", ",{}", "]", "]}", ',{"a":true}]}', '],"a":[' + whole)]
    texts += [whole[:-1] + end for end in (',"city":5}', ',"city":"B"}', ',"current":null}', ',"current":[]}', ',"x":\'a\'}', ",}")]
    # Python's parser also takes constants that are not JSON.
    expected = [("not_json", None) if re.search(r": (NaN|-?Infinity)", text) else brute.decode(text.encode()) for text in texts]
    got = {r["offset"]: r for r in messages.decode_messages(_messages(spark, [t.encode() for t in texts]), ["offset"]).collect()}
    for i, (reason, row) in enumerate(expected):
        assert got[i]["reason"] == reason, texts[i]
        assert [norm(got[i][c]) for c in READING_COLUMNS] == [norm(row and row[c]) for c in READING_COLUMNS], texts[i]


def test_ordinary_documents_need_no_variant(spark, data_dir):
    """Parsing into a variant and checking each field takes several times as long."""
    topic = tables.topic_messages(spark, f"{data_dir}/sf0.01")
    parsed = observation.read_plain(topic, observation.utf8_text(F.col("value")), ["offset"])
    assert parsed.filter("_plain IS NOT NULL").count() > 0.95 * topic.count()


def test_decoder_parses_each_document_once(spark, data_dir):
    topic = tables.topic_messages(spark, f"{data_dir}/sf0.01")
    plan = messages.flatten_observations(topic)._jdf.queryExecution().executedPlan().toString()
    # Once as the member of a list and once of an object, which together admit one complete JSON text only.
    assert plan.count("parseJson") == 1


def test_key_mismatch_and_late_messages(spark, data_dir):
    topic = tables.topic_messages(spark, f"{data_dir}/odd")
    expected_mismatch, expected_late = [], []
    for r in topic.collect():
        try:
            doc = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except (UnicodeDecodeError, ValueError):
            doc = None
        if isinstance(doc, dict):
            city = doc.get("city") if isinstance(doc.get("city"), str) else None
            key = r["key"]
            if key is None or city is None or bytes(key) != city.encode("utf-8"):
                text = None if key is None else bytes(key).decode("utf-8", errors="replace")
                expected_mismatch.append((r["partition"], r["offset"], text, city))
        reason, row = brute.decode(r["value"])
        if reason is None and row["event_time"] is not None and row["utc_offset_seconds"] is not None:
            observed = row["event_time"] - dt.timedelta(seconds=row["utc_offset_seconds"])
            published = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            delay = (published - observed).total_seconds()
            if delay > 3600:
                expected_late.append((r["partition"], r["offset"], row["city"], observed, int(delay // 1)))
    got = sorted(tuple(r) for r in messages.message_key_mismatch(topic).collect())
    assert got == sorted(expected_mismatch)
    got_late = sorted(tuple(r) for r in messages.late_messages(topic).collect())
    assert got_late == sorted(expected_late)
    assert len(expected_late) > 0


def test_heavy_cities_thresholds(spark, data_dir):
    topic = tables.topic_messages(spark, f"{data_dir}/sf0.01")
    counts = {}
    for r in topic.collect():
        reason, row = brute.decode(r["value"])
        if reason is None and row["city"] is not None:
            counts[row["city"]] = counts.get(row["city"], 0) + 1
    total = sum(counts.values())
    got = dict(messages.heavy_cities(topic).collect())
    for city, n in counts.items():
        if n / total >= 0.01:
            assert abs(got[city] - n) <= 0.005 * total
        if n / total < 0.005:
            assert city not in got


def test_document_fields_cover_odd_documents(spark):
    """Invented documents: repeated names, slashes, deep lists, and texts that are not JSON."""
    values = ['{"a": 1, "a": "x", "b/~": [3.0, null, [true]]}', "[]", "7", "NaN", "{", "", None, '{"a": {"": -1e5}}', '{"a": 9999999999999999999}']
    rows = [(None if v is None else bytearray(v.encode()), 10 + i) for i, v in enumerate(values)] + [(bytearray(b"\xff"), 0)]
    topic = spark.createDataFrame(rows, "value binary, s long").select("value", F.timestamp_seconds("s").alias("timestamp"))
    found = messages.document_fields(topic).select("path", "type", "messages", F.unix_seconds("first_seen"), F.unix_seconds("last_seen"))
    assert sorted(map(tuple, found.collect())) == [
        ("", "array", 1, 11, 11),
        ("", "number", 1, 12, 12),
        ("", "object", 3, 10, 18),
        ("/a", "number", 2, 10, 18),
        ("/a", "object", 1, 17, 17),
        ("/a", "string", 1, 10, 10),
        ("/a/", "number", 1, 17, 17),
        ("/b~1~0", "array", 1, 10, 10),
        ("/b~1~0/[]", "array", 1, 10, 10),
        ("/b~1~0/[]", "null", 1, 10, 10),
        ("/b~1~0/[]", "number", 1, 10, 10),
        ("/b~1~0/[]/[]", "boolean", 1, 10, 10),
    ]


def test_decoding_stays_small_enough_to_be_compiled(spark, data_dir, capsys):
    """Java never compiles methods of more than 8000 bytes; they run many times slower."""
    messages.decode_messages(tables.topic_messages(spark, f"{data_dir}/sf0.001")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
