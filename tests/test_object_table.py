import json
import threading

from pyspark.sql import functions as F

from nimbus.operators.landing import landing_latest
from nimbus.plans.landing import rebuild_topic
from nimbus.sources import tables
from nimbus.sources.files import list_dirs
from nimbus.sources.object_table import OBJECT_SCHEMA, ObjectTable


def _rows(df):
    return sorted(map(tuple, df.select("object_key", "payload", "write_seq").collect()), key=str)


def test_merges_in_any_order_give_the_current_objects(spark, data_dir, scratch):
    writes = tables.landing_writes(spark, f"{data_dir}/sf0.001")
    middle = writes.selectExpr("percentile_approx(write_seq, 0.5)").first()[0]
    table = ObjectTable(spark, scratch, buckets=8)
    assert table.read().count() == 0
    table.merge(writes.filter(F.col("write_seq") > middle))
    table.merge(writes.filter(F.col("write_seq") <= middle))
    table.merge(writes.limit(0))
    assert _rows(table.read()) == _rows(landing_latest(writes))


def test_lookup_reads_only_the_buckets_of_its_keys(spark, scratch):
    writes = spark.range(200).select(F.concat(F.lit("k"), "id").alias("object_key"), F.lit("{}").alias("payload"), F.col("id").alias("write_seq"))
    ObjectTable(spark, scratch, buckets=16).merge(writes)
    table = ObjectTable(spark, scratch, buckets=3)
    assert table.buckets == 16
    found = table.lookup(writes.filter("write_seq = 7"))
    assert _rows(found) == [("k7", "{}", 7)]
    assert len({f.rpartition("/")[0] for f in found.inputFiles()}) == 1
    assert table.lookup(spark.createDataFrame([("none",)], "object_key string")).count() == 0


def test_merges_at_the_same_time_keep_the_objects_of_both(spark, scratch):
    def merge(first):
        rows = [(f"k{i}", str(first), 2 * i + first) for i in range(50)]
        ObjectTable(spark, scratch, buckets=4).merge(spark.createDataFrame(rows, OBJECT_SCHEMA))

    threads = [threading.Thread(target=merge, args=(n,)) for n in (0, 1)]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert _rows(ObjectTable(spark, scratch).read()) == sorted((f"k{i}", "1", 2 * i + 1) for i in range(50))
    assert list_dirs(spark, f"{scratch}/_log/incoming") == []


def _expected(root, spark):
    """Every run's messages by a plain replay of the writes."""
    writes = sorted(tables.landing_writes(spark, root).collect(), key=lambda w: w.write_seq)
    listed = {}
    for entry in tables.run_manifest(spark, root).collect():
        listed.setdefault(entry.run_id, []).append(entry.object_key)
    ends = {w.run_id: w.write_seq for w in writes}
    current, out = {}, []
    for write in writes:
        current[write.object_key] = write
        if write.run_id not in listed or ends[write.run_id] != write.write_seq:
            continue
        messages = []
        for key in listed[write.run_id]:
            try:
                document = json.loads(current[key].payload)
                if document not in ({}, None):
                    assert isinstance(document["city"], str)
                    messages.append((write.run_id, key, current[key].write_seq, document["city"].encode(), document))
            except (KeyError, ValueError, TypeError, AssertionError):
                break
        else:
            out += messages
    return out


def _compare(spark, root, out_dir, **options):
    got = [(*row[:3], bytes(row.key), json.loads(row.value)) for row in rebuild_topic(spark, root, out_dir, **options).collect()]
    assert sorted(got, key=str) == sorted(_expected(root, spark), key=str)
    return got


def test_rebuilt_topic_equals_a_replay_of_the_writes(spark, data_dir, scratch):
    _compare(spark, f"{data_dir}/sf0.01", f"{scratch}/whole")
    got = _compare(spark, f"{data_dir}/sf0.01", f"{scratch}/steps", runs_per_step=40)
    topic = spark.read.parquet(f"{scratch}/steps/topic").orderBy("offset").collect()
    order = {row.run_id: row.end for row in spark.read.parquet(f"{scratch}/steps/runs").collect()}
    in_order = sorted(got, key=lambda m: (order[m[0]], m[1]))
    assert [bytes(m.key) for m in topic] == [m[3] for m in in_order]


def test_runs_that_cannot_be_published_are_quarantined(spark, scratch):
    # Made-up documents: one run loses its object to a later write, one wrote none, one lists a missing key.
    writes = [("a", '{"city":"A"}', "r1", 1), ("a", "broken", None, 2), ("b", '{"city":"B"}', "r2", 3), ("c", "{}", "r3", 4)]
    frame = spark.createDataFrame(writes, "object_key string, payload string, run_id string, write_seq long")
    frame.withColumn("written_at", F.current_timestamp()).write.parquet(f"{scratch}/in/landing_writes.parquet")
    manifest = [("r1", "a"), ("r1", "a"), ("r2", "a"), ("r2", "b"), ("r3", "c"), ("r3", "x"), ("r4", "a")]
    spark.createDataFrame(manifest, "run_id string, object_key string").write.parquet(f"{scratch}/in/run_manifest.parquet")
    got = rebuild_topic(spark, f"{scratch}/in", f"{scratch}/out", runs_per_step=1).collect()
    assert [tuple(r) for r in got] == [("r1", "a", 1, b"A", b'{"city":"A"}')] * 2
    reasons = spark.read.parquet(f"{scratch}/out/quarantine").select("run_id", "reason").collect()
    assert sorted(map(tuple, reasons)) == [("r2", "not_json"), ("r3", "no_object"), ("r4", "no_writes")]
