"""Landing keys, city tagging, run documents and publishing."""

import json

import pytest
from pyspark.sql import functions as F

from nimbus.operators import landing
from nimbus.schemas import LANDING_SCHEMA, MANIFEST_SCHEMA
from nimbus.sources import tables


def _latest(rows):
    best = {}
    for r in rows:
        if r["object_key"] not in best or r["write_seq"] > best[r["object_key"]]["write_seq"]:
            best[r["object_key"]] = r
    return best


def _obj(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_keys_and_tags(spark, data_dir, scale):
    writes = tables.landing_writes(spark, f"{data_dir}/{scale}")
    rows = writes.collect()
    want_keys, want_docs = {}, {}
    for r in rows:
        doc = _obj(r["payload"])
        if doc is None:
            continue
        city = r["object_key"][len("landing/"):].rsplit("/", 1)[0]
        want_docs[r["write_seq"]] = {**doc, "city": city}
        cur = doc.get("current")
        if isinstance(doc.get("city"), str) and isinstance(cur, dict) and isinstance(cur.get("time"), str):
            key = f"landing/{doc['city']}/{cur['time'].replace(':', '-')}.json"
            want_keys[r["write_seq"]] = (key, key == r["object_key"])
    got_keys = {r["write_seq"]: (r["landing_key"], r["matches"]) for r in landing.landing_keys(writes).collect()}
    assert got_keys == want_keys
    got_docs = {r["write_seq"]: json.loads(r["document"]) for r in landing.tag_city(writes).collect()}
    assert got_docs == want_docs


def test_run_documents_and_publish(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    manifest, writes = tables.run_manifest(spark, root), tables.landing_writes(spark, root)
    latest = _latest(writes.collect())
    run_id = manifest.agg(F.max("run_id")).first()[0]
    listed = [r["object_key"] for r in manifest.collect() if r["run_id"] == run_id]
    docs = landing.run_documents(manifest, writes, run_id).collect()
    assert sorted(r["object_key"] for r in docs) == sorted(listed)
    assert all(r["payload"] == latest[r["object_key"]]["payload"] for r in docs)
    published = landing.publish_run_messages(manifest, writes, run_id).collect()
    expected = []
    for key in listed:
        doc = json.loads(latest[key]["payload"])
        if doc:
            expected.append((key, doc["city"].encode("utf-8"), doc))
    got = sorted((r["object_key"], bytes(r["key"]), json.loads(bytes(r["value"]).decode("utf-8"))) for r in published)
    assert [g[:2] for g in got] == sorted(e[:2] for e in expected)
    assert [g[2] for g in got] == [e[2] for e in sorted(expected, key=lambda e: e[:2])]


def test_publish_failures(spark):
    # Made-up landing writes and manifest rows for the failure cases.
    writes = spark.createDataFrame(
        [
            ("landing/A/t1.json", '{"city": "A", "x": 1}', "r1", 1, None),
            ("landing/A/t1.json", "{}", None, 2, None),
            ("landing/B/t1.json", '{"x": 1}', "r2", 3, None),
            ("landing/C/t1.json", '{"city": "C"', "r3", 4, None),
            ("landing/D/t1.json", '{"city": "D"}', "r5", 5, None),
        ],
        LANDING_SCHEMA,
    )
    manifest = spark.createDataFrame(
        [("r1", "landing/A/t1.json"), ("r2", "landing/B/t1.json"), ("r3", "landing/C/t1.json"),
         ("r4", "landing/missing.json"), ("r5", "landing/D/t1.json"), ("r5", "landing/D/t1.json")],
        MANIFEST_SCHEMA,
    )
    assert landing.publish_run_messages(manifest, writes, "r1").count() == 0
    for run in ["r2", "r3", "r4", "r9"]:
        with pytest.raises(ValueError):
            landing.publish_run_messages(manifest, writes, run)
    assert landing.publish_run_messages(manifest, writes, "r5").count() == 2
    messages, quarantine = landing.split_runs(landing.backlog_documents(manifest, writes))
    assert sorted(r["run_id"] for r in messages.collect()) == ["r5", "r5"]
    assert dict((r["run_id"], r["reason"]) for r in quarantine.collect()) == {
        "r2": "no_city", "r3": "not_json", "r4": "no_object"
    }
    republished, rejected = landing.split_documents(landing.current_documents(writes))
    assert sorted(r["object_key"] for r in republished.collect()) == ["landing/D/t1.json"]
    assert dict((r["object_key"], r["reason"]) for r in rejected.collect()) == {
        "landing/B/t1.json": "no_city", "landing/C/t1.json": "not_json"
    }


def test_landing_to_readings_skips_empty_and_quarantines(spark, data_dir):
    writes = tables.landing_writes(spark, f"{data_dir}/odd")
    latest = _latest(writes.collect())
    readings, quarantine = landing.split_decoded(landing.decoded_landing(writes))
    from tests import brute

    want_ok, want_bad = set(), set()
    for key, r in latest.items():
        reason, _ = brute.decode(r["payload"].encode("utf-8"))
        doc = _obj(r["payload"]) if reason is None else None
        if reason is None and doc == {}:
            continue
        if reason == "not_object" and r["payload"].strip() == "null":
            continue
        (want_bad if reason else want_ok).add(key)
    assert {r["object_key"] for r in readings.collect()} == want_ok
    assert {r["object_key"] for r in quarantine.collect()} == want_bad


def test_tagging_keeps_the_text_of_other_fields(spark):
    # Made-up payloads with cities in every position and numbers beyond double precision.
    big = "12345678901234567890123456789012345678901234567890"
    payloads = {
        '{"city": "old", "n": %s}' % big: '{"city":"Á/B","n": %s}' % big,
        '{"n": 1e400, "city": null}': '{"city":"Á/B","n": 1e400}',
        '{"n": 1, "city": "a\\"b,}", "m": {"x": 2}}': '{"city":"Á/B","n": 1, "m": {"x": 2}}',
        ' {"city" : 5} ': '{"city":"Á/B"} ',
        " { } ": '{"city":"Á/B"} ',
        '{"m": {"city": "inner"}}': '{"city":"Á/B","m": {"city": "inner"}}',
        '{"m": {"city": "inner"}, "city": "outer"}': None,
        '{"m": {"city": "inner"}, "\\u0063ity": "outer"}': None,
        '{"city": {"a": 1}, "n": 2}': None,
    }
    rows = [("landing/Á/B/t.json", p, "r", i, None) for i, p in enumerate([*payloads, "{'city': 1}", "[1]", "{} x"])]
    got = {r.write_seq: r.document for r in landing.tag_city(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()}
    assert sorted(got) == list(range(len(payloads)))
    for i, (payload, document) in enumerate(payloads.items()):
        if document is not None and "inner" not in payload:
            assert got[i] == document
        assert json.loads(got[i]) == {**json.loads(payload), "city": "Á/B"}
