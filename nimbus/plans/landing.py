"""Jobs over the landing zone and run manifests, including publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import landing
from nimbus.schemas import MANIFEST_SCHEMA, struct
from nimbus.session import fresh_dir
from nimbus.sources import tables
from nimbus.sources.document_table import add_documents, read_documents
from nimbus.sources.files import path_exists
from nimbus.sources.landing_files import read_landing_files
from nimbus.sources.object_table import ObjectTable
from nimbus.sources.topic import DEFAULT_TOPIC, write_messages
from nimbus.sources.versioned import latest_version, read_latest, write_version


def latest_run_id(manifest: DataFrame) -> str:
    """The most recent run listed in a manifest, by the UTC time after ``scheduled__`` or ``manual__``."""
    started = F.regexp_extract("run_id", "^[a-z]+__(.*)$", 1)
    row = manifest.agg(F.max_by("run_id", F.struct(started, "run_id"))).first()
    if row is None or row[0] is None:
        raise ValueError("the manifest lists no runs")
    return row[0]


def landing_latest(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_latest(tables.landing_writes(spark, root))


def landing_keys(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_keys(tables.landing_writes(spark, root))


def tag_city(spark: SparkSession, root: str) -> DataFrame:
    return landing.tag_city(tables.landing_writes(spark, root))


def landing_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_key_collisions(tables.run_manifest(spark, root))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return landing.run_health(tables.landing_writes(spark, root), tables.run_manifest(spark, root))


def run_documents(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Documents of one run (default: the latest listed run)."""
    manifest = tables.run_manifest(spark, root)
    run_id = run_id or latest_run_id(manifest)
    return landing.run_documents(manifest, tables.landing_writes(spark, root), run_id)


def publish_run(
    spark: SparkSession,
    root: str,
    run_id: str | None = None,
    topic_path: str | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Publish one run's documents (default: the latest listed run) and return the messages."""
    manifest = tables.run_manifest(spark, root)
    run_id = run_id or latest_run_id(manifest)
    messages = landing.publish_run_messages(manifest, tables.landing_writes(spark, root), run_id)
    return _publish(spark, messages, ["object_key", "key", "value"], topic_path, kafka_options, "publish_run")


def publish_backlog(
    spark: SparkSession,
    root: str,
    topic_path: str | None = None,
    kafka_options: dict | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Publish every listed run at once; runs that cannot publish go to a quarantine."""
    base = fresh_dir(spark, "publish_backlog")
    docs = landing.backlog_documents(tables.run_manifest(spark, root), tables.landing_writes(spark, root))
    messages, quarantine = landing.split_runs(_stored(docs, f"{base}/documents"))
    quarantine.write.mode("append").parquet(quarantine_path or f"{base}/quarantine")
    columns = ["run_id", "object_key", "key", "value"]
    return _publish(spark, messages, columns, topic_path or f"{base}/topic", kafka_options, "publish_backlog")


def republish_landing(
    spark: SparkSession,
    root: str,
    topic_path: str | None = None,
    kafka_options: dict | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Republish every key's current document; unusable objects go to a quarantine."""
    base = fresh_dir(spark, "republish_landing")
    docs = _stored(landing.current_documents(tables.landing_writes(spark, root)), f"{base}/documents")
    messages, quarantine = landing.split_documents(docs)
    quarantine.write.mode("append").parquet(quarantine_path or f"{base}/quarantine")
    _send(spark, messages, topic_path or f"{base}/topic", kafka_options)
    return messages


def recover_unfinished_runs(
    spark: SparkSession,
    root: str,
    topic_path: str | None = None,
    kafka_options: dict | None = None,
    recovered_path: str | None = None,
) -> DataFrame:
    """Publish documents of runs that never finished; unusable objects go to a quarantine.

    ``recovered_path`` keeps a manifest of what was recovered, and the
    quarantine. With the same path a second recovery publishes nothing again;
    one that stopped before its manifest was written publishes again.
    """
    recovered_path = recovered_path or fresh_dir(spark, "recovered_runs")
    manifest = tables.run_manifest(spark, root)
    if path_exists(spark, f"{recovered_path}/manifest"):
        manifest = manifest.unionByName(spark.read.schema(MANIFEST_SCHEMA).parquet(f"{recovered_path}/manifest"))
    base = fresh_dir(spark, "recover_unfinished_runs")
    docs = _stored(
        landing.unfinished_documents(manifest, tables.landing_writes(spark, root)), f"{base}/documents"
    )
    messages, quarantine = landing.split_documents(docs)
    messages = messages.select("run_id", "object_key", "key", "value")
    _send(spark, messages, topic_path or f"{base}/topic", kafka_options)
    quarantine.write.mode("append").parquet(f"{recovered_path}/quarantine")
    docs.select("run_id", "object_key").write.mode("append").parquet(f"{recovered_path}/manifest")
    return messages


REBUILT_SCHEMA = struct("run_id string, object_key string, write_seq bigint, key binary, value binary")


def rebuild_topic(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    kafka_options: dict | None = None,
    runs_per_step: int = 150,
) -> DataFrame:
    """Publish anew what each listed run published right after it ended, and return the messages.

    The runs are replayed in order of their last write, ``runs_per_step`` at a time. A step compares
    its writes with the table of current objects (``<out_dir>/objects``) that the steps before it
    left, appends its messages to the topic and then brings the table up to date. A run with a
    missing or unusable object, or without writes, publishes nothing and is listed in
    ``<out_dir>/quarantine``. A rebuild that was stopped starts again with a new ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "rebuild_topic")
    manifest, writes = tables.run_manifest(spark, root), tables.landing_writes(spark, root)
    runs = _stored(landing.run_ends(manifest, writes), f"{out_dir}/runs")
    silent = runs.filter(F.col("end").isNull())
    silent.select("run_id", F.lit("no_writes").alias("reason"), F.lit(None).cast("string").alias("object_key")).write.parquet(
        f"{out_dir}/quarantine/step=0"
    )
    objects, done, steps = ObjectTable(spark, f"{out_dir}/objects"), None, []
    while True:
        waiting = runs.filter(F.col("end").isNotNull() if done is None else F.col("end") > done)
        ends = [row.end for row in waiting.select("end").distinct().orderBy("end").limit(runs_per_step).collect()]
        if not ends:
            break
        listed = manifest.join(waiting.filter(F.col("end") <= ends[-1]), "run_id")
        new = writes.filter(F.col("write_seq") <= ends[-1])
        new = new if done is None else new.filter(F.col("write_seq") > done)
        step = f"step={len(steps) + 1}"
        docs = _stored(landing.documents_at_ends(listed, ends, objects.lookup(listed), new), f"{out_dir}/documents/{step}")
        messages, quarantine = landing.split_runs(docs)
        quarantine.write.parquet(f"{out_dir}/quarantine/{step}")
        each_entry = messages.withColumn("_entry", F.explode(F.sequence(F.lit(1), F.col("entries"))))
        # Kept, so that the topic numbers the messages in the order in which it writes them.
        ordered = each_entry.orderBy("end", "run_id", "object_key").select(*REBUILT_SCHEMA.names).persist()
        steps.append(f"{out_dir}/messages/{step}")
        ordered.write.parquet(steps[-1])
        _send(spark, ordered, f"{out_dir}/topic", kafka_options)
        ordered.unpersist()
        objects.merge(new)
        done = ends[-1]
    return spark.read.schema(REBUILT_SCHEMA).parquet(*steps) if steps else spark.createDataFrame([], REBUILT_SCHEMA)


COMPACTED_SCHEMA = struct(
    "object_key string, payload string, city string, observed_at timestamp_ntz, obs_date date"
)


def compact_landing_files(spark: SparkSession, tree: str, table_path: str | None = None) -> DataFrame:
    """Compact a landing zone of one file for each object into a table partitioned by observation day.

    Each run writes the whole state of the tree as the table's next version.
    """
    table_path = table_path or fresh_dir(spark, "compact_landing_files")
    last = latest_version(spark, table_path)
    documents = landing.observed_documents(read_landing_files(spark, tree)).hint("rebalance", "obs_date")
    write_version(documents, table_path, 0 if last is None else last + 1, partition_by=["obs_date"])
    return read_latest(spark, table_path, COMPACTED_SCHEMA)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back, so that what follows does not compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _send(spark: SparkSession, messages: DataFrame, topic_path: str, kafka_options: dict | None) -> None:
    if kafka_options:
        write_messages(messages, topic=kafka_options.get("topic", DEFAULT_TOPIC), kafka_options=kafka_options)
    else:
        write_messages(messages, topic_path)


def _publish(spark, messages, columns, topic_path, kafka_options, label) -> DataFrame:
    """Store the messages with their extra columns, send them and return them as stored."""
    base = fresh_dir(spark, label)
    stored = _stored(messages.select(*columns), f"{base}/messages")
    _send(spark, stored, topic_path or f"{base}/topic", kafka_options)
    return stored


def landing_to_readings(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Readings rebuilt from the landing zone's current documents."""
    base = fresh_dir(spark, "landing_to_readings")
    decoded = _stored(landing.decoded_landing(tables.landing_writes(spark, root)), f"{base}/decoded")
    readings, quarantine = landing.split_decoded(decoded)
    quarantine.write.mode("append").parquet(quarantine_path or f"{base}/quarantine")
    return readings


def parsed_landing_to_readings(
    spark: SparkSession, root: str, documents_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """As :func:`landing_to_readings`, from a table that keeps the landed documents parsed.

    With the same ``documents_path`` each run parses only what was landed since the last one.
    """
    base = fresh_dir(spark, "parsed_landing_to_readings")
    documents_path = documents_path or f"{base}/documents"
    add_documents(spark, tables.landing_writes(spark, root), documents_path)
    decoded = _stored(landing.decoded_parsed_landing(read_documents(spark, documents_path)), f"{base}/decoded")
    readings, quarantine = landing.split_decoded(decoded)
    quarantine.write.mode("append").parquet(quarantine_path or f"{base}/quarantine")
    return readings
