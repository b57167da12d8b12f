"""Landed documents stored parsed give the same results as their texts."""

import json
import threading

import pytest
from pyspark.sql import functions as F

from nimbus.operators import landing
from nimbus.plans.landing import landing_to_readings, parsed_landing_to_readings
from nimbus.schemas import LANDING_SCHEMA
from nimbus.sources import tables
from nimbus.sources.document_table import add_documents, read_documents
from tests.helpers import rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents_give_the_same_readings_and_keys(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    writes = tables.landing_writes(spark, root)
    want = rows_of_spark(landing_to_readings(spark, root, f"{scratch}/rejected"))
    got = rows_of_spark(parsed_landing_to_readings(spark, root, f"{scratch}/documents", f"{scratch}/rejected_parsed"))
    assert got == want and want
    rejected = [rows_of_spark(spark.read.parquet(f"{scratch}/{name}")) for name in ("rejected", "rejected_parsed")]
    assert rejected[0] == rejected[1]
    documents = read_documents(spark, f"{scratch}/documents")
    assert rows_of_spark(landing.parsed_landing_keys(documents)) == rows_of_spark(landing.landing_keys(writes))


# Texts made up for the test: one for each way in which a document can be unusual.
ODD_TEXTS = [
    "{}", " { } ", "null", " null\n", "[]", "7", '"text"', "", "{", '{"city": "a"} x', '{"city": "a", "city": "b"}',
    '{"city": 3}', '{"elevation": "12"}', '{"elevation": 3}', '{"elevation": 3.25}', '{"elevation": 1e2}',
    '{"utc_offset_seconds": 3600.0}', '{"utc_offset_seconds": 3600.5}', '{"utc_offset_seconds": 3000000000}',
    '{"current": []}', '{"current": null}', '{"current": {"time": "2026-02-30T10:00", "is_day": 1.0}}',
    '{"current": {"time": "2026-02-03T10:00", "is_day": true}}', '{"extra": {"deep": [1, {"x": null}]}}',
    json.dumps({"city": "é" * 256}), json.dumps({"latitude": 12345678901234567890123}),
]


def test_unusual_documents_are_judged_alike(spark, scratch):
    rows = [(f"k{i}", text, None, i, None) for i, text in enumerate(ODD_TEXTS)]
    writes = spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1)
    assert add_documents(spark, writes, scratch) == len(rows) - 1
    parsed = landing.decoded_parsed_landing(read_documents(spark, scratch))
    assert rows_of_spark(parsed) == rows_of_spark(landing.decoded_landing(writes))


def test_scan_reads_only_the_fields_asked_for(spark, data_dir, scratch):
    add_documents(spark, tables.landing_writes(spark, f"{data_dir}/sf0.001"), scratch)
    city = read_documents(spark, scratch).select(F.try_variant_get("document", "$.city", "string"))
    plan = city._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<document:struct<0:string>>" in plan


def test_each_write_is_stored_once(spark, data_dir, scratch):
    writes = tables.landing_writes(spark, f"{data_dir}/sf0.001")
    assert add_documents(spark, writes.limit(0), scratch) == -1
    assert read_documents(spark, scratch).count() == 0
    middle = writes.selectExpr("percentile_approx(write_seq, 0.5)").first()[0]
    add_documents(spark, writes.filter(F.col("write_seq") <= middle), scratch)
    loads = [threading.Thread(target=add_documents, args=(spark, writes, scratch)) for _ in range(2)]
    [load.start() for load in loads]
    [load.join() for load in loads]
    add_documents(spark, writes, scratch)
    stored = read_documents(spark, scratch)
    assert rows_of_spark(stored.select("write_seq")) == rows_of_spark(writes.select("write_seq"))
