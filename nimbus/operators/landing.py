"""Landing zone: raw JSON documents keyed by ``landing/<city>/<local time>.json``.

The landing table holds one row per write; the current object of a key is its
write with the largest ``write_seq``, whoever wrote it. Collection runs list
the keys they wrote in a manifest; publishing reads each listed key's current
object and turns it into a keyed message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.observation import decode_documents, decode_fields, mapped_fields, parse_document, top_level_city
from nimbus.functions.timefuncs import local_date, parse_local_minute
from nimbus.schemas import READING_COLUMNS
from nimbus.session import fresh_dir

_EMPTY_OBJECT = r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$"


def landing_key(city: Column, local_time: Column) -> Column:
    """``landing/<city>/<time with ':' as '-'>.json``; city is neither escaped nor normalised."""
    return F.concat(F.lit("landing/"), city, F.lit("/"), F.replace(local_time, F.lit(":"), F.lit("-")), F.lit(".json"))


def landing_latest(writes: DataFrame) -> DataFrame:
    """Current object of every key, with the number of writes the key received."""
    newest = writes.groupBy("object_key").agg(
        F.max_by(F.struct("payload", "run_id", "write_seq", "written_at"), F.col("write_seq")).alias("_w"),
        F.count(F.lit(1)).alias("writes"),
    )
    return newest.select(
        "object_key",
        F.col("_w.payload").alias("payload"),
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.write_seq").alias("write_seq"),
        F.col("_w.written_at").alias("written_at"),
        "writes",
    )


def landing_keys(writes: DataFrame) -> DataFrame:
    """Key rebuilt from each document's city and local time, checked against the stored key."""
    v = parse_document(writes, F.col("payload"))
    parsed = writes.select(
        "write_seq",
        "object_key",
        F.inline(
            F.array(
                F.struct(
                    F.try_variant_get(v, "$.city", "variant").alias("_c"),
                    F.try_variant_get(v, "$.current.time", "variant").alias("_t"),
                    F.col("payload").rlike(r"^[ \t\n\r]*\{").alias("_obj"),
                )
            )
        ),
    )
    return _rebuilt_keys(parsed)


def parsed_landing_keys(documents: DataFrame) -> DataFrame:
    """As :func:`landing_keys`, from stored parsed documents (see :mod:`nimbus.sources.document_table`)."""
    return _rebuilt_keys(
        documents.select(
            "write_seq",
            "object_key",
            F.try_variant_get("document", "$.city", "variant").alias("_c"),
            F.try_variant_get("document", "$.current.time", "variant").alias("_t"),
            F.col("kind").isin("object", "empty").alias("_obj"),
        )
    )


def _rebuilt_keys(parsed: DataFrame) -> DataFrame:
    usable = (
        F.col("_obj")
        & (F.schema_of_variant(F.col("_c")) == "STRING")
        & (F.schema_of_variant(F.col("_t")) == "STRING")
    )
    key = landing_key(
        F.try_variant_get(F.col("_c"), "$", "string"), F.try_variant_get(F.col("_t"), "$", "string")
    )
    return (
        parsed.filter(F.coalesce(usable, F.lit(False)))
        .select("write_seq", key.alias("landing_key"), "object_key")
        .select("write_seq", "landing_key", (F.col("landing_key") == F.col("object_key")).alias("matches"))
    )


def key_city(object_key: Column) -> Column:
    """City segment of a landing key: the text between ``landing/`` and the last ``/``."""
    return F.regexp_extract(object_key, r"^landing/(.*)/[^/]*$", 1)


# A member named city with a plain value, and the comma that goes with it.
_CITY_NAME = r'"city"[ \t\n\r]*:'
_CITY_MEMBER = _CITY_NAME + r'[ \t\n\r]*(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|null|true|false|-?[0-9][0-9.eE+-]*+)'
_CITY_REMOVED = rf"(?s),[ \t\n\r]*{_CITY_MEMBER}|{_CITY_MEMBER}[ \t\n\r]*,?"
# Letters of a name may be written as escapes, such as \\u0063 for c.
_ESCAPED_LETTER = r"\\u00[67]"


def observed_documents(documents: DataFrame) -> DataFrame:
    """Landed documents with the ``city`` and local time that their keys name (NULL where a key lacks them)."""
    key = F.col("object_key")
    city = F.when(key.rlike(r"(?s)^landing/.*/[^/]*\z"), F.regexp_extract(key, r"(?s)^landing/(.*)/[^/]*\z", 1))
    stamp = r"(?:^|/)(\d{4}-\d\d-\d\dT\d\d)-(\d\d)(?:\.json)?\z"
    local_time = F.concat(F.regexp_extract(key, stamp, 1), F.lit(":"), F.regexp_extract(key, stamp, 2))
    return documents.select(
        "object_key", "payload", city.alias("city"), parse_local_minute(local_time).alias("observed_at")
    ).withColumn("obs_date", local_date(F.col("observed_at")))


def tag_city(writes: DataFrame) -> DataFrame:
    """Each JSON-object document with its top-level city set from its landing key.

    The text of all other fields stays as it is, so numbers keep every digit.
    Only documents with several fields named city, or an object or list as
    city, are written anew from their parsed values.
    """
    v = parse_document(writes, F.col("payload"))
    docs = writes.select(
        "write_seq",
        "object_key",
        "payload",
        F.inline(
            F.array(
                F.struct(
                    (v.isNotNull() & F.col("payload").rlike(r"^[ \t\n\r]*\{")).alias("_obj"),
                    F.try_variant_get(v, "$.city", "variant").isNotNull().alias("_has_city"),
                )
            )
        ),
    ).filter(F.col("_obj"))
    city = key_city(F.col("object_key"))
    plain = (
        (F.regexp_count("payload", F.lit(_CITY_NAME)) == 1)
        & F.col("payload").rlike(_CITY_MEMBER)
        & ~F.col("payload").rlike(_ESCAPED_LETTER)
    )
    others = F.when(F.col("_has_city"), F.regexp_replace("payload", _CITY_REMOVED, "")).otherwise(F.col("payload"))
    fields = F.regexp_replace(others, r"^[ \t\n\r]*\{[ \t\n\r]*", "")
    first = F.regexp_replace(F.to_json(F.struct(city.alias("city"))), r"\}$", "")
    as_text = F.concat(first, F.when(fields.startswith("}"), "").otherwise(","), fields)
    parsed = F.map_filter(F.from_json("payload", "map<string,variant>"), lambda k, _: k != F.lit("city"))
    anew = F.to_json(F.map_concat(parsed, F.create_map(F.lit("city"), city.cast("variant"))))
    return docs.select("write_seq", F.when(~F.col("_has_city") | plain, as_text).otherwise(anew).alias("document"))


def _current_of(keys: DataFrame, writes: DataFrame) -> DataFrame:
    """Current object of each distinct key in ``keys`` (restricted before aggregating)."""
    wanted = keys.select("object_key").distinct()
    return landing_latest(writes.join(wanted, "object_key", "left_semi")).select(
        "object_key", "payload", "write_seq"
    )


def _kept(documents: DataFrame) -> DataFrame:
    """``documents`` written to the shared folder once, for the checks and the result to read."""
    path = fresh_dir(documents.sparkSession, "run_documents")
    documents.write.parquet(path)
    return documents.sparkSession.read.schema(documents.schema).parquet(path)


def _listed_documents(manifest: DataFrame, writes: DataFrame, run_id: str) -> DataFrame:
    listed = manifest.filter(F.col("run_id") == F.lit(run_id)).select("object_key")
    if listed.isEmpty():
        raise ValueError(f"run {run_id!r} lists no keys")
    return listed.join(_current_of(listed, writes), "object_key", "left").select("object_key", "payload", "write_seq")


def _require_objects(docs: DataFrame, run_id: str) -> None:
    missing = docs.filter(F.col("write_seq").isNull()).select("object_key").limit(1).collect()
    if missing:
        raise ValueError(f"run {run_id!r} lists {missing[0][0]!r}, which has no write")


def run_documents(manifest: DataFrame, writes: DataFrame, run_id: str) -> DataFrame:
    """Documents one run handed over: one row per manifest row, repeats kept.

    Raises when the run lists no keys or a listed key has no write.
    """
    docs = _kept(_listed_documents(manifest, writes, run_id))
    _require_objects(docs, run_id)
    return docs


def _message_rows(docs: DataFrame) -> DataFrame:
    """Classify current documents for publishing.

    Adds ``problem`` (``no_object``, ``not_json``, ``no_city`` or NULL),
    ``skip`` for ``{}`` and JSON null, and the message ``key``/``value``.
    The value is the stored JSON text itself, so it parses to the same value.
    """
    v = parse_document(docs, F.col("payload"))
    staged = docs.select(
        "*",
        F.inline(F.array(F.struct(v.isNotNull().alias("_json"), F.is_variant_null(v).alias("_null"), top_level_city(v).alias("_city")))),
    )
    skip = F.col("_json") & (F.col("_null") | F.col("payload").rlike(_EMPTY_OBJECT))
    problem = (
        F.when(F.col("write_seq").isNull(), "no_object")
        .when(~F.col("_json"), "not_json")
        .when(~skip & F.col("_city").isNull(), "no_city")
    )
    return staged.select(
        *docs.columns,
        problem.alias("problem"),
        F.coalesce(skip, F.lit(False)).alias("skip"),
        F.col("_city").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def publish_run_messages(manifest: DataFrame, writes: DataFrame, run_id: str) -> DataFrame:
    """Messages for one run: one per manifest row whose current document is not empty.

    Raises when the run lists no keys, a key has no write, a current payload
    is not JSON, or a non-empty document has no string city.
    """
    docs = _kept(_message_rows(_listed_documents(manifest, writes, run_id)).drop("payload"))
    _require_objects(docs, run_id)
    bad = docs.filter(F.col("problem").isNotNull()).select("object_key", "problem").limit(1).collect()
    if bad:
        raise ValueError(f"run {run_id!r} cannot be published: {bad[0][1]} at {bad[0][0]!r}")
    return docs.filter(~F.col("skip")).select("object_key", "key", "value")


def backlog_documents(manifest: DataFrame, writes: DataFrame) -> DataFrame:
    """Current document of every manifest row, classified for publishing."""
    listed = manifest.select("run_id", "object_key")
    return _message_rows(listed.join(_current_of(listed, writes), "object_key", "left")).drop("payload")


def run_ends(manifest: DataFrame, writes: DataFrame) -> DataFrame:
    """``run_id`` and ``end``, its last write's ``write_seq``, of each listed run; NULL for a run without writes."""
    ends = writes.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.max("write_seq").alias("end"))
    return manifest.select("run_id").distinct().join(ends, "run_id", "left")


def documents_at_ends(
    listed: DataFrame, ends: list[int], stored: DataFrame, writes: DataFrame
) -> DataFrame:
    """Each listed key's object as it was when its run ended, classified for publishing.

    ``listed`` has ``run_id``, ``object_key`` and ``end``; ``ends`` are all its ends in order.
    ``stored`` holds the current objects before ``writes``, which reach up to the last end.
    Writes are first summed up to one row for each key and end, so a key that is
    written very often has no more rows than there are ends.
    """
    due = F.array_min(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("write_seq")))
    changes = (
        stored.select("object_key", F.lit(ends[0]).alias("end"), "write_seq")
        .unionByName(writes.select("object_key", due.alias("end"), "write_seq"))
        .unionByName(listed.select("object_key", "end", F.lit(None).cast("bigint").alias("write_seq")))
        .groupBy("object_key", "end")
        .agg(F.max("write_seq").alias("write_seq"))
    )
    so_far = Window.partitionBy("object_key").orderBy("end").rowsBetween(Window.unboundedPreceding, 0)
    newest = changes.withColumn("write_seq", F.max("write_seq").over(so_far))
    objects = stored.unionByName(writes.select(*stored.columns))
    entries = listed.groupBy("run_id", "object_key", "end").agg(F.count(F.lit(1)).alias("entries"))
    docs = entries.join(newest, ["object_key", "end"]).join(objects, ["object_key", "write_seq"], "left")
    return _message_rows(docs).drop("payload")


def split_runs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(messages, quarantine)`` of classified documents, each run as a whole.

    A run with any problem publishes nothing; others are unaffected.
    """
    problems = docs.filter(F.col("problem").isNotNull()).groupBy("run_id").agg(
        F.min_by(F.col("problem"), F.col("object_key")).alias("reason"),
        F.min("object_key").alias("object_key"),
    )
    messages = (
        docs.filter(~F.col("skip"))
        .join(problems.select("run_id"), "run_id", "left_anti")
        .drop("problem", "skip")
    )
    return messages, problems.select("run_id", "reason", "object_key")


def current_documents(writes: DataFrame) -> DataFrame:
    """Current document of every key, classified for publishing."""
    return _message_rows(landing_latest(writes).select("object_key", "payload", "write_seq")).drop("payload")


def unfinished_documents(manifest: DataFrame, writes: DataFrame) -> DataFrame:
    """Current documents that only unfinished runs landed, classified for publishing.

    A run without manifest rows never finished. Keys listed by any run are left
    out; ``run_id`` is the unfinished run that wrote the key last.
    """
    landed = (
        writes.filter(F.col("run_id").isNotNull())
        .join(manifest.select("run_id").distinct(), "run_id", "left_anti")
        .join(manifest.select("object_key").distinct(), "object_key", "left_anti")
        .groupBy("object_key")
        .agg(F.max_by("run_id", "write_seq").alias("run_id"))
    )
    return _message_rows(landed.join(_current_of(landed, writes), "object_key")).drop("payload")


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(messages, quarantine)`` of classified documents, each on its own.

    The quarantine gives the ``object_key`` and ``reason`` of objects that are
    not JSON or have no string city.
    """
    messages = docs.filter(F.col("problem").isNull() & ~F.col("skip")).drop("problem", "skip", "write_seq")
    quarantine = docs.filter(F.col("problem").isNotNull()).select("object_key", F.col("problem").alias("reason"))
    return messages, quarantine


def decoded_landing(writes: DataFrame) -> DataFrame:
    """Every key's current document decoded, with a ``reason`` where a reading cannot be made of it.

    ``{}`` and JSON null are left out.
    """
    latest = landing_latest(writes).select("object_key", "payload")
    return _without_empty(decode_documents(latest, F.col("payload"), ["object_key"]))


def _without_empty(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~(F.col("is_empty_object") | F.col("is_json_null"))).select(
        "object_key", "reason", *READING_COLUMNS
    )


def decoded_parsed_landing(documents: DataFrame) -> DataFrame:
    """As :func:`decoded_landing`, from stored parsed documents (see :mod:`nimbus.sources.document_table`).

    No text is parsed again, and only the fields that readings are made of are read and shuffled.
    """
    fields = documents.select("object_key", "write_seq", "kind", *mapped_fields(F.col("document")))
    of_document = [c for c in fields.columns if c not in ("object_key", "write_seq")]
    newest = fields.groupBy("object_key").agg(F.max_by(F.struct(*of_document), "write_seq").alias("_newest"))
    decoded = decode_fields(newest.select("object_key", "_newest.*"), F.col("kind"), ["object_key"])
    return _without_empty(decoded)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readings, quarantine)`` of decoded documents."""
    valid = F.col("reason").isNull()
    return decoded.filter(valid).drop("reason"), decoded.filter(~valid).select("object_key", "reason")


def landing_key_collisions(manifest: DataFrame) -> DataFrame:
    """(run, key) pairs listed more than once by the run."""
    return (
        manifest.groupBy("run_id", "object_key")
        .agg(F.count(F.lit(1)).alias("listed"))
        .filter(F.col("listed") > 1)
    )


def run_health(writes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per run: writes, distinct keys, manifest rows, listed keys with no write, finished."""
    per_key = (
        writes.filter(F.col("run_id").isNotNull())
        .groupBy("run_id", "object_key")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    landed = per_key.groupBy("run_id").agg(
        F.sum("_w").alias("writes"), F.count(F.lit(1)).alias("distinct_keys")
    )
    written_keys = writes.select("object_key").distinct().withColumn("_has", F.lit(True))
    listed = (
        manifest.join(written_keys, "object_key", "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("manifest_rows"),
            F.count_if(F.col("_has").isNull()).alias("missing_objects"),
        )
    )
    both = landed.join(listed, "run_id", "full_outer")
    return both.select(
        "run_id",
        F.coalesce("writes", F.lit(0)).cast("bigint").alias("writes"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("manifest_rows", F.lit(0)).cast("bigint").alias("manifest_rows"),
        F.coalesce("missing_objects", F.lit(0)).cast("bigint").alias("missing_objects"),
        (F.coalesce("manifest_rows", F.lit(0)) > 0).alias("finished"),
    )


# Reference SQL (DuckDB dialect) stating what the manifest and landing views return.
LANDING_LATEST_SQL = """
SELECT object_key, payload, run_id, write_seq, written_at,
       count(*) OVER (PARTITION BY object_key) AS writes
FROM landing_writes
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY write_seq DESC) = 1
"""

LANDING_KEY_COLLISIONS_SQL = """
SELECT run_id, object_key, count(*) AS listed FROM run_manifest GROUP BY 1, 2 HAVING count(*) > 1
"""

RUN_HEALTH_SQL = """
WITH w AS (SELECT run_id, count(*) AS writes, count(DISTINCT object_key) AS distinct_keys
           FROM landing_writes WHERE run_id IS NOT NULL GROUP BY 1),
m AS (SELECT run_id, count(*) AS manifest_rows,
             count(*) FILTER (WHERE object_key NOT IN (SELECT object_key FROM landing_writes)) AS missing_objects
      FROM run_manifest GROUP BY 1)
SELECT coalesce(w.run_id, m.run_id) AS run_id, coalesce(writes, 0) AS writes,
       coalesce(distinct_keys, 0) AS distinct_keys, coalesce(manifest_rows, 0) AS manifest_rows,
       coalesce(missing_objects, 0) AS missing_objects, coalesce(manifest_rows, 0) > 0 AS finished
FROM w FULL OUTER JOIN m ON w.run_id = m.run_id
"""
