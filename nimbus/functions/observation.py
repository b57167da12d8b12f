"""Decode observation documents (JSON text) into typed reading columns.

A document is parsed once into Spark's ``variant`` type; every mapped field
is then read from the binary variant, which keeps the JSON type of each value.
That makes the validity rules exact: a quoted number is text, not a number,
and ``3.0`` in an integer field is accepted because it is integral.

Validity, checked in this order, gives the rejection ``reason``:

``not_json``    value missing, not UTF-8 or not one complete JSON text;
``not_object``  JSON, but not an object (``null`` included);
``bad_type``    a mapped field is present and non-null with the wrong JSON type;
``too_long``    a text field exceeds its column's length limit.

Valid documents map to the 27 reading columns: top-level fields by name,
``current.time`` parsed as a local wall-clock minute, ``current.interval`` as
``interval_sec``, the fifteen measures from ``current`` and the two units from
``current_units``. Missing fields give NULL and unknown fields are ignored.

Most documents are plain: every mapped field has its column's own type. These are
read straight into typed columns, which takes a fraction of the time; only the others are
parsed into a variant and checked field by field.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.timefuncs import parse_local_minute
from nimbus.schemas import INT_MEASURES, MEASURES, READING_COLUMNS, READING_TEXT_LIMITS

# JSON kinds of the mapped fields.
NUMBER, INTEGER, TEXT, OBJECT = "number", "integer", "text", "object"

# (output column, JSON path, kind); output None marks a container that is
# only type-checked.
FIELD_MAP: list[tuple[str | None, str, str]] = [
    ("city", "$.city", TEXT),
    ("latitude", "$.latitude", NUMBER),
    ("longitude", "$.longitude", NUMBER),
    ("generationtime_ms", "$.generationtime_ms", NUMBER),
    ("utc_offset_seconds", "$.utc_offset_seconds", INTEGER),
    ("timezone", "$.timezone", TEXT),
    ("timezone_abbreviation", "$.timezone_abbreviation", TEXT),
    ("elevation", "$.elevation", NUMBER),
    (None, "$.current", OBJECT),
    (None, "$.current_units", OBJECT),
    ("event_time", "$.current.time", TEXT),
    ("interval_sec", "$.current.interval", INTEGER),
]
FIELD_MAP += [
    (m, f"$.current.{m}", INTEGER if m in INT_MEASURES else NUMBER) for m in MEASURES
]
FIELD_MAP += [
    ("temperature_unit", "$.current_units.temperature_2m", TEXT),
    ("wind_speed_unit", "$.current_units.wind_speed_10m", TEXT),
]

# The mapped fields below another one are read through it.
CONTAINERS = [path for _, path, kind in FIELD_MAP if kind == OBJECT]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_JSON_OBJECT_START = r"^[ \t\n\r]*\{"
_EMPTY_OBJECT = r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$"
_JSON_NULL = r"^[ \t\n\r]*null[ \t\n\r]*$"
#: In several texts, one a line: what could also be a number, boolean, list or object that was read as text.
_MAYBE_NO_TEXT = r'(?m)^\s*(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*)\s*$)'
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}
_NUMERIC = r"BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)"


def utf8_text(value: Column) -> Column:
    """Binary value as text, NULL unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _parse_marked(df: DataFrame, text: Column) -> tuple[Column, str]:
    """Variant of a text column of ``df`` inside a list, with a random mark behind it, and the mark.

    The parser stops after the first value, so only after exactly one complete JSON text is the mark
    the second member. Of a repeated key the last value counts; this needs a setting, which is switched
    on for the whole session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = uuid.uuid4().hex
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))), mark


def parse_document(df: DataFrame, text: Column) -> Column:
    """Variant of a text column of ``df`` that is exactly one complete JSON text, else NULL."""
    listed, mark = _parse_marked(df, text)
    marked = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == mark, F.try_variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(listed), marked)[0]


def _present(node: Column) -> Column:
    return node.isNotNull() & ~F.is_variant_null(node)


def _is_integer(node: Column) -> Column:
    """True when a JSON number is integral and fits an integer column."""
    schema = F.schema_of_variant(node)
    as_double = F.try_variant_get(node, "$", "double")
    # Decimals are exact in the variant, so their digits decide; a double may have been rounded.
    digits = F.try_variant_get(node, "$", "string")
    integral = F.when(schema.startswith("DECIMAL"), digits.rlike(r"^-?\d+(\.0*)?$")).otherwise(
        as_double == F.floor(as_double)
    )
    return integral & as_double.between(_INT_MIN, _INT_MAX)


def _types_pattern(kinds: dict[str, str], integer: str) -> str:
    """What ``schema_of_variant`` gives for an object of fields that have the expected kinds or are null."""
    types = {NUMBER: _NUMERIC, INTEGER: integer, TEXT: "STRING"}
    members = ", ".join(f"{node}: (?:VOID|{types[kinds[node]]})" for node in sorted(kinds))
    return f"^OBJECT<{members}>$"


def _node_name(i: int) -> str:
    return f"_n{i:02d}"


def _below(document: Column, path: str) -> Column:
    """The field at ``path`` in a struct of the mapped fields."""
    return reduce(lambda node, name: node[name], path.split(".")[1:], document)


def _computed(df: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """``keep`` and the ``columns``, each evaluated exactly once, whatever is made of them later."""
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def read_plain(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Plain documents as a struct ``_plain`` of their mapped fields, all others as ``_text``; one of them is NULL.

    A document is plain if it surely is valid and its values are those that the full check gives.
    ``_time`` is the parsed time of plain documents.
    """
    # As with variants, the reader stops after the first value, so a last member shows that the text was
    # exactly one. No text can hold the random name, so none can end the list or bring its own last member.
    name = f"mark_{uuid.uuid4().hex}"
    whole = F.concat(F.lit(f'{{"{name}":['), F.col("_text"), F.lit(f',{{"{name}":true}}]}}'))
    document = _members_type("$", {NUMBER: "double", INTEGER: "int", TEXT: "string"}).removesuffix(">")
    schema = f"struct<{name}: array<{document}, {name}: boolean>>, _corrupt: string>"
    texts = _computed(df, keep, text.alias("_text"))
    read = _computed(texts, [*keep, "_text"], F.from_json(whole, schema, _STRICT_JSON).alias("_read"))
    members = F.col("_read")[name]
    complete = F.col("_read")["_corrupt"].isNull() & (F.size(members) == 2) & F.get(members, F.lit(1))[name]
    first = _computed(read, [*keep, "_text"], F.when(complete, F.get(members, F.lit(0))).alias("_first"))
    values = {column: _below(F.col("_first"), path) for column, path, kind in FIELD_MAP if kind == TEXT}
    plain = values["event_time"].isNotNull() & ~F.concat_ws("\n", *values.values()).rlike(_MAYBE_NO_TEXT)
    for column, limit in READING_TEXT_LIMITS.items():
        plain &= F.coalesce(F.length(values[column]) <= limit, F.lit(True))
    return _computed(first, [*keep, "_text"], F.when(plain, F.col("_first")).alias("_plain")).select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    "_plain",
                    parse_local_minute(_below(F.col("_plain"), "$.current.time")).alias("_time"),
                    F.when(F.col("_plain").isNull(), F.col("_text")).alias("_text"),
                )
            )
        ),
    )


def decode_documents(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Decode JSON documents in ``text``.

    Returns ``keep`` columns, ``reason`` (NULL for a valid document), the
    booleans ``is_empty_object`` and ``is_json_null``, and the 27 reading
    columns (NULL where ``reason`` is set).
    """
    # Each parse sits inside a generator so that filters on the decoded
    # columns are not pushed below it, which would parse every document twice.
    sorted_out = read_plain(df, text, keep)
    outer, keep = keep, [*keep, "_plain", "_time"]
    listed, mark = _parse_marked(df, F.col("_text"))
    parsed = sorted_out.select(*keep, F.inline(F.array(F.struct("_text", listed.alias("_v")))))
    # One pass over the document finds all mapped fields.
    found = parsed.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    "_text",
                    "_v",
                    (~F.coalesce(F.try_variant_get("_v", "$[1]", "string") == mark, F.lit(False))).alias("_not_json"),
                    F.try_variant_get("_v", "$[0]", _members_type("$")).alias("_found"),
                )
            )
        ),
    )
    member = lambda path: _below(F.col("_found"), path)
    bad_container = F.lit(False)
    for path in CONTAINERS:
        bad_container |= member(path).isNull() & _present(F.try_variant_get("_v", f"$[0]{path[1:]}", "variant"))
    text, not_json, is_object = F.col("_text"), F.col("_not_json"), F.col("_found").isNotNull()
    checked = _checked_readings(
        found,
        keep,
        {path: member(path) for _, path, kind in FIELD_MAP if kind != OBJECT},
        not_json,
        is_object,
        bad_container,
        is_empty_object=~not_json & is_object & text.rlike(_EMPTY_OBJECT),
        is_json_null=~not_json & ~is_object & text.rlike(_JSON_NULL),
    )
    # Adding zero turns -0.0 into 0.0, as in a variant's exact decimals.
    plain = {
        column: _below(F.col("_plain"), path) + F.lit(0.0) if kind == NUMBER else _below(F.col("_plain"), path)
        for column, path, kind in FIELD_MAP
        if column
    } | {"event_time": F.col("_time")}
    is_plain = F.col("_plain").isNotNull()
    return checked.select(
        *outer,
        F.when(~is_plain, F.col("reason")).alias("reason"),
        "is_empty_object",
        "is_json_null",
        *[F.when(is_plain, plain[c]).otherwise(F.col(c)).alias(c) for c in READING_COLUMNS],
    )


def _members_type(parent: str, types: dict[str, str] | None = None) -> str:
    """Type of the object at ``parent`` with its mapped fields, each of any JSON type or of its kind's one in ``types``."""
    members = [(path, kind) for _, path, kind in FIELD_MAP if path.rpartition(".")[0] == parent]
    own = lambda path, kind: _members_type(path, types) if kind == OBJECT else types[kind] if types else "variant"
    return f"struct<{', '.join(f'{path.rpartition('.')[2]}: {own(path, kind)}' for path, kind in members)}>"


def document_kind(text: Column, document: Column) -> Column:
    """What a JSON text holds: ``not_json``, ``null``, ``empty`` (an object without fields), ``object`` or ``other``.

    ``document`` is the text parsed by :func:`parse_document`.
    """
    return (
        F.when(document.isNull(), "not_json")
        .when(text.rlike(_JSON_NULL), "null")
        .when(text.rlike(_EMPTY_OBJECT), "empty")
        .when(text.rlike(_JSON_OBJECT_START), "object")
        .otherwise("other")
    )


def mapped_fields(document: Column) -> list[Column]:
    """The fields that readings are made of, as one column each.

    Select them straight from a table of stored documents: the scan then reads no other field.
    """
    return [F.try_variant_get(document, path, "variant").alias(_node_name(i)) for i, (_, path, _) in enumerate(FIELD_MAP)]


def decode_fields(fields: DataFrame, kind: Column, keep: list[str]) -> DataFrame:
    """As :func:`decode_documents`, from the :func:`mapped_fields` and the :func:`document_kind` of each document."""
    nodes = {path: F.col(_node_name(i)) for i, (_, path, _) in enumerate(FIELD_MAP)}
    bad_container = F.lit(False)
    for path in CONTAINERS:
        bad_container |= _present(nodes[path]) & F.try_variant_get(nodes[path], "$", _members_type(path)).isNull()
    return _checked_readings(
        fields,
        keep,
        nodes,
        kind == "not_json",
        kind.isin("object", "empty"),
        bad_container,
        is_empty_object=kind == "empty",
        is_json_null=kind == "null",
    )


def _checked_readings(
    documents: DataFrame,
    keep: list[str],
    nodes: dict[str, Column],
    not_json: Column,
    is_object: Column,
    bad_container: Column,
    is_empty_object: Column,
    is_json_null: Column,
) -> DataFrame:
    """Readings from the ``nodes`` of each document, by path."""
    # A small variant of the mapped fields alone has all their types in one text. Checks of
    # single fields would add up to a method too long for Java to compile.
    fields = {_node_name(i): (name, path, kind) for i, (name, path, kind) in enumerate(FIELD_MAP) if name}
    kinds = {node: kind for node, (_, _, kind) in fields.items()}
    packed = documents.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.when(not_json, "not_json").when(~is_object, "not_object").when(bad_container, "bad_type").alias("_reason"),
                    is_empty_object.alias("is_empty_object"),
                    is_json_null.alias("is_json_null"),
                    F.when(
                        is_object, F.to_variant_object(F.struct(*[nodes[path].alias(node) for node, (_, path, _) in fields.items()]))
                    ).alias("_fields"),
                )
            )
        ),
    )
    # Texts and integers are needed for the checks; other numbers are read only where a column is used.
    read_types = [f"{node}: {'string' if kind == TEXT else 'bigint'}" for node, kind in kinds.items() if kind != NUMBER]
    read = packed.select(
        *keep,
        "_reason",
        "is_empty_object",
        "is_json_null",
        F.inline(
            F.array(
                F.struct(
                    "_fields",
                    F.schema_of_variant("_fields").alias("_types"),
                    F.try_variant_get("_fields", "$", f"struct<{', '.join(read_types)}>").alias("_values"),
                )
            )
        ),
    )
    values = {name: F.col("_values")[node] for node, (name, _, kind) in fields.items() if kind != NUMBER}
    integers = [node for node, kind in kinds.items() if kind == INTEGER]
    too_large = F.lit(False)
    for name in [fields[node][0] for node in integers]:
        too_large |= F.coalesce(~values[name].between(_INT_MIN, _INT_MAX), F.lit(False))
        values[name] = values[name].try_cast("int")
    # Integers are rarely written as 3.0, so only then is each looked at by itself.
    not_integral = F.exists(
        F.array(*[F.try_variant_get("_fields", f"$.{node}", "variant") for node in integers]),
        lambda node: _present(node) & ~_is_integer(node),
    )
    bad_type = F.when(F.col("_types").rlike(_types_pattern(kinds, "BIGINT")), too_large).when(
        F.col("_types").isNotNull(), ~F.col("_types").rlike(_types_pattern(kinds, _NUMERIC)) | not_integral
    )
    too_long = F.lit(False)
    for name, limit in READING_TEXT_LIMITS.items():
        too_long |= F.coalesce(F.length(values[name]) > limit, F.lit(False))
    reason = F.coalesce("_reason", F.when(bad_type, "bad_type").when(too_long, "too_long"))
    values["event_time"] = parse_local_minute(values["event_time"])
    # Another generator hands the checks and values on as plain attributes,
    # so each large expression is evaluated once and later filters neither
    # copy it nor derive constraints from it.
    checked = F.struct(reason.alias("reason"), *[value.alias(name) for name, value in values.items()])
    staged = read.select(*keep, "is_empty_object", "is_json_null", "_fields", F.inline(F.array(checked)))
    numbers = {name: F.try_variant_get("_fields", f"$.{node}", "double") for node, (name, _, kind) in fields.items() if kind == NUMBER}
    valid = F.col("reason").isNull()
    return staged.select(
        *keep,
        "reason",
        "is_empty_object",
        "is_json_null",
        *[F.when(valid, numbers.get(c, F.col(c))).alias(c) for c in READING_COLUMNS],
    )


def top_level_city(document: Column) -> Column:
    """Top-level ``city`` of a parsed document when it is a string, else NULL."""
    node = F.try_variant_get(document, "$.city", "variant")
    return F.when(
        F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string")
    )
