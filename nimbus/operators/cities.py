"""City list: validation, first-row-wins per key, insert-only merge.

Raw rows carry ``src_file``, ``line_no`` and the nine CSV cells as text.
A cell that is null, empty or only white space is NULL; other text is kept
exactly as given (case, inner blanks and accent forms included). Numbers are
trimmed and may use exponents; coordinates round half away from zero to six
places. Keys ``(city, country)`` compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.geo import EARTH_RADIUS_KM, haversine_km
from nimbus.functions.text import blank_to_null, parse_coordinate, parse_whole_number
from nimbus.functions.timefuncs import hour_start
from nimbus.schemas import CITY_COLUMNS, CITY_KEY, CITY_TEXT_LIMITS, MEASURES, PLACE

POSITION = ["src_file", "line_no"]
TEXT_CELLS = ["city", "country", "iso2", "admin_name", "capital"]


def typed_city_rows(raw: DataFrame) -> DataFrame:
    """Typed city columns plus ``reason``: the first failed check, NULL when valid.

    Checks in order: null_key, <column>_too_long for city, country, iso2,
    admin_name and capital, bad_lat, bad_lng, bad_population,
    bad_population_proper.
    """
    cells = {c: blank_to_null(F.col(c)) for c in CITY_COLUMNS}
    typed = raw.select(
        *POSITION,
        *[cells[c].alias(c) for c in TEXT_CELLS],
        cells["lat"].alias("_lat_text"),
        cells["lng"].alias("_lng_text"),
        cells["population"].alias("_pop_text"),
        cells["population_proper"].alias("_popp_text"),
        parse_coordinate(cells["lat"]).alias("lat"),
        parse_coordinate(cells["lng"]).alias("lng"),
        parse_whole_number(cells["population"]).alias("population"),
        parse_whole_number(cells["population_proper"]).alias("population_proper"),
    )
    reason = F.when(F.col("city").isNull() | F.col("country").isNull(), "null_key")
    for name, limit in CITY_TEXT_LIMITS:
        reason = reason.when(F.length(name) > limit, f"{name}_too_long")
    for text, value, label in [
        ("_lat_text", "lat", "bad_lat"),
        ("_lng_text", "lng", "bad_lng"),
        ("_pop_text", "population", "bad_population"),
        ("_popp_text", "population_proper", "bad_population_proper"),
    ]:
        reason = reason.when(F.col(text).isNotNull() & F.col(value).isNull(), label)
    return typed.select(*POSITION, *CITY_COLUMNS, reason.alias("reason"))


def conform_cities(raw: DataFrame) -> DataFrame:
    """Valid raw rows, typed for the cities table, with their file position."""
    return (
        typed_city_rows(raw)
        .filter(F.col("reason").isNull())
        .select(*POSITION, *CITY_COLUMNS)
    )


def city_rejects(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with the first reason each fails."""
    return typed_city_rows(raw).filter(F.col("reason").isNotNull()).select(*POSITION, "reason")


def first_wins(valid: DataFrame) -> DataFrame:
    """For each key, the valid row first in file order (``src_file``, ``line_no``).

    An aggregation rather than a window: each task keeps only its current
    first row per key, so a key repeated everywhere costs no more than others.
    """
    others = [c for c in valid.columns if c not in CITY_KEY]
    best = valid.groupBy(*CITY_KEY).agg(
        F.min_by(F.struct(*others), F.struct(*POSITION)).alias("_w")
    )
    return best.select(*[F.col(c) if c in CITY_KEY else F.col("_w." + c) for c in valid.columns])


def cities_first_wins(raw: DataFrame) -> DataFrame:
    """First valid row per key, with its typed values and file position."""
    return first_wins(conform_cities(raw)).select(*CITY_COLUMNS, *POSITION)


def cities_insert_new(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """First-wins rows whose key is not stored yet: what a load inserts."""
    return (
        cities_first_wins(raw)
        .join(stored.select(*CITY_KEY), CITY_KEY, "left_anti")
        .select(*CITY_COLUMNS)
    )


def city_updates_ignored(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid rows for stored keys whose values differ; an insert-only load drops them."""
    compared = [c for c in CITY_COLUMNS if c not in CITY_KEY]
    s = stored.select(*CITY_KEY, *[F.col(c).alias("_s_" + c) for c in compared])
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_s_" + c)), F.lit(c)) for c in compared])
    )
    return (
        conform_cities(raw)
        .join(s, CITY_KEY)
        .select(*POSITION, *CITY_KEY, changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def weather_requests(stored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One weather-service request per stored city row, with the columns ``keep`` of that row."""
    return stored.select(
        "city",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.lit(",".join(MEASURES)).alias("current"),
        F.lit("auto").alias("timezone"),
        *keep or [],
    )


def ambiguous_city_names(stored: DataFrame) -> DataFrame:
    """Names stored under two or more countries, with those countries sorted."""
    pairs = stored.select("city", "country").distinct()
    return (
        pairs.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_countries"), F.sort_array(F.collect_list("country")).alias("countries"))
        .filter(F.col("n_countries") >= 2)
    )


def unknown_cities(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Reading city names matching no stored city, with volume and time range.

    Readings are aggregated per name first, so the anti-join sees one row per
    name instead of one per reading.
    """
    per_name = readings.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    names = stored.select("city").distinct()
    return per_name.join(names, "city", "left_anti")


GRID_DEGREES = 1.0
_LNG_CELLS = int(360 / GRID_DEGREES)


def _nearest(pairs: DataFrame) -> DataFrame:
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lng"))
    return pairs.groupBy(*PLACE, "readings").agg(
        F.min(F.struct(dist.alias("d"), F.col("country").alias("c"))).alias("_n")
    )


def _block_clearance_km(lat: Column, lng: Column) -> Column:
    """Smallest distance from a point to anything outside its 3x3 block of grid cells."""
    g = GRID_DEGREES
    cell_lat, cell_lng = F.floor(lat / g), F.floor(lng / g)
    dlat = F.least(lat - (cell_lat - 1) * g, (cell_lat + 2) * g - lat)
    dlng = F.least(lng - (cell_lng - 1) * g, (cell_lng + 2) * g - lng, F.lit(90.0))
    across_lat = F.radians(dlat) * EARTH_RADIUS_KM
    across_lng = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.radians(dlng)))) * EARTH_RADIUS_KM
    return F.least(across_lat, across_lng)


def coordinate_drift(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Distance from each reading place to the nearest stored city of its name.

    Places are aggregated from the readings first. Towns are then searched
    on a grid: each place is compared only with same-name towns in its own
    and the eight neighbouring cells. The nearest of those is provably the
    nearest overall when it is closer than the edge of that 3x3 block; the
    few places where it is not (or where the block holds no town) are
    compared with every town of their name, so the result stays exact
    without pairing every place with every same-name town.
    """
    places = (
        readings.filter(
            F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        )
        .groupBy(*PLACE)
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    towns = stored.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "city",
        "country",
        F.col("lat").cast("double").alias("_lat"),
        F.col("lng").cast("double").alias("_lng"),
    )
    cells = towns.select(
        "*",
        F.floor(F.col("_lat") / GRID_DEGREES).alias("_cy"),
        F.pmod(F.floor(F.col("_lng") / GRID_DEGREES), F.lit(_LNG_CELLS)).alias("_cx"),
    )
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probes = places.select(
        "*",
        F.explode(offsets).alias("_o"),
    ).select(
        *PLACE,
        "readings",
        (F.floor(F.col("latitude") / GRID_DEGREES) + F.col("_o.dy")).alias("_cy"),
        F.pmod(F.floor(F.col("longitude") / GRID_DEGREES) + F.col("_o.dx"), F.lit(_LNG_CELLS)).alias("_cx"),
    )
    near = _nearest(probes.join(cells, ["city", "_cy", "_cx"]))
    clearance = _block_clearance_km(F.col("latitude"), F.col("longitude"))
    settled = near.filter(F.col("_n.d") < clearance)
    unsettled = places.join(settled.select(*PLACE), PLACE, "left_anti")
    far = _nearest(unsettled.join(towns, "city"))
    return settled.unionByName(far).select(
        *PLACE,
        F.col("_n.c").alias("country"),
        F.col("_n.d").alias("distance_km"),
        "readings",
    )


def regional_hourly_temperature(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Hourly Celsius mean per (country, admin_name) for unambiguously named cities.

    Readings are pre-aggregated per (city, hour), joined to the names stored
    under exactly one country, and re-aggregated per region.
    """
    unique_names = (
        stored.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("country").alias("country"),
            F.first("admin_name").alias("admin_name"),
        )
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    hourly = (
        readings.filter((F.col("temperature_unit") == "°C") & F.col("event_time").isNotNull())
        .groupBy("city", hour_start(F.col("event_time")).alias("hour"))
        .agg(
            F.sum("temperature_2m").alias("_s"),
            F.count("temperature_2m").alias("_c"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return (
        hourly.join(unique_names, "city")
        .groupBy("country", "admin_name", "hour")
        .agg(
            F.try_divide(F.sum("_s"), F.sum("_c")).alias("mean_temp"),
            F.sum("_rows").alias("readings"),
        )
        .select(
            "country",
            "admin_name",
            "hour",
            F.when(F.col("mean_temp").isNotNull(), F.col("mean_temp")).alias("mean_temp"),
            "readings",
        )
    )


# Reference SQL (DuckDB dialect) stating what the name-level views return.
WEATHER_REQUESTS_SQL = """
SELECT city, lat AS latitude, lng AS longitude,
       'temperature_2m,apparent_temperature,relative_humidity_2m,is_day,precipitation,rain,showers,snowfall,weathercode,cloud_cover,pressure_msl,surface_pressure,wind_speed_10m,wind_direction_10m,wind_gusts_10m' AS current,
       'auto' AS timezone
FROM stored_cities
"""

AMBIGUOUS_CITY_NAMES_SQL = """
SELECT city, count(DISTINCT country) AS n_countries, list_sort(list(DISTINCT country)) AS countries
FROM stored_cities GROUP BY city HAVING count(DISTINCT country) >= 2
"""

UNKNOWN_CITIES_SQL = """
SELECT city, count(*) AS readings, min(event_time) AS first_event, max(event_time) AS last_event
FROM weather_readings r
WHERE NOT EXISTS (SELECT 1 FROM stored_cities s WHERE s.city = r.city)
GROUP BY city
"""

COORDINATE_DRIFT_SQL = """
WITH p AS (SELECT city, latitude, longitude, count(*) AS readings FROM weather_readings
           WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT p.*, s.country,
             2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(CAST(s.lat AS DOUBLE)) - radians(p.latitude)) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(CAST(s.lat AS DOUBLE)))
                 * pow(sin((radians(CAST(s.lng AS DOUBLE)) - radians(p.longitude)) / 2), 2)))) AS distance_km
      FROM p JOIN stored_cities s ON s.city = p.city AND s.lat IS NOT NULL AND s.lng IS NOT NULL)
SELECT city, latitude, longitude, arg_min(country, (distance_km, country)) AS country,
       min(distance_km) AS distance_km, any_value(readings) AS readings
FROM d GROUP BY 1, 2, 3
"""

REGIONAL_HOURLY_TEMPERATURE_SQL = """
WITH u AS (SELECT city, any_value(country) AS country, any_value(admin_name) AS admin_name
           FROM stored_cities GROUP BY city HAVING count(*) = 1)
SELECT u.country, u.admin_name, date_trunc('hour', r.event_time) AS hour,
       avg(r.temperature_2m) AS mean_temp, count(*) AS readings
FROM weather_readings r JOIN u ON u.city = r.city
WHERE r.temperature_unit = '°C' AND r.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""
