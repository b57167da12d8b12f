"""Schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen current-condition variables requested from the weather service,
# in request order; each is flattened into a reading column of the same name.
MEASURES = [
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "is_day",
    "precipitation",
    "rain",
    "showers",
    "snowfall",
    "weathercode",
    "cloud_cover",
    "pressure_msl",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
]

# Measures stored as integers; all other measures are doubles.
INT_MEASURES = {"is_day", "weathercode", "cloud_cover", "wind_direction_10m"}

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("interval_sec", T.IntegerType()),
    ]
    + [
        T.StructField(m, T.IntegerType() if m in INT_MEASURES else T.DoubleType())
        for m in MEASURES
    ]
    + [
        T.StructField("temperature_unit", T.StringType()),
        T.StructField("wind_speed_unit", T.StringType()),
    ]
)

# The 27 reading columns in table order (the stored table adds ``id`` first).
READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

STORED_READINGS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + list(READINGS_SCHEMA.fields)
)

# Maximum text lengths of the readings table.
READING_TEXT_LIMITS = {
    "city": 255,
    "timezone": 100,
    "timezone_abbreviation": 50,
    "temperature_unit": 20,
    "wind_speed_unit": 20,
}

CITY_TEXT_COLUMNS = [
    "city",
    "lat",
    "lng",
    "country",
    "iso2",
    "admin_name",
    "capital",
    "population",
    "population_proper",
]

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DecimalType(9, 6)),
        T.StructField("lng", T.DecimalType(9, 6)),
        T.StructField("country", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("capital", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("population_proper", T.LongType()),
    ]
)
CITY_COLUMNS = [f.name for f in CITIES_SCHEMA.fields]
CITY_KEY = ["city", "country"]

# Maximum text lengths of the cities table, checked in this order.
CITY_TEXT_LIMITS = [
    ("city", 100),
    ("country", 50),
    ("iso2", 2),
    ("admin_name", 100),
    ("capital", 20),
]

# Raw city rows: file name, 1-based data line and the nine CSV cells as text.
CITY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CITY_TEXT_COLUMNS]
)

# The message topic in the Kafka source's own schema.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("write_seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

#: Answers of the weather service, in the order of ``response_id`` for each city.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("answered_at", T.TimestampType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("object_key", T.StringType()),
    ]
)

# A place is a reporting location: the same name at other coordinates is
# another place.
PLACE = ["city", "latitude", "longitude"]


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def struct(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind]))
    return T.StructType(fields)
