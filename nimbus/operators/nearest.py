"""The nearest reporting point of every stored city.

Points on the unit sphere are grouped into nested cubes. Each city starts with
the few largest cubes and goes down to smaller ones, keeping only cubes that
can still hold its nearest point. So no city meets all points, however far the
nearest is, and the result is exact, also across the date line and the poles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.geo import haversine_km
from nimbus.functions.timefuncs import utc_instant

#: Halvings of the cube around the sphere at each step; the last cubes are about 6 km wide.
LEVELS = [2, 5, 8, 11]
AXES = ["x", "y", "z"]
#: Room for rounding, in squared units of the sphere's radius.
SLACK = 1e-12


def _on_sphere(points: DataFrame, lat: str, lng: str) -> DataFrame:
    phi, theta = F.radians(F.col(lat).cast("double")), F.radians(F.col(lng).cast("double"))
    return points.withColumns({"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)})


def _cube(level: int, numbers: list[Column]) -> Column:
    """One number for the cube with these numbers along the three axes."""
    return reduce(lambda so_far, n: so_far * (1 << level) + n, numbers)


def _cube_of_point(level: int) -> Column:
    side = 1 << level
    return _cube(level, [F.least(F.floor((F.col(a) + 1) / 2 * side), F.lit(side - 1)) for a in AXES])


def _cubes(points: DataFrame, level: int, parent: Column) -> DataFrame:
    """Cubes holding points, each with the exact box around them and the cube it lies in."""
    bounds = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    return points.groupBy(_cube_of_point(level).alias("cube"), parent.alias("parent")).agg(*bounds)


def _still_possible(pairs: DataFrame) -> DataFrame:
    """Drop cubes whose nearest corner is farther than the farthest corner of another one."""
    at_least = sum(
        F.pow(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in AXES
    )
    at_most = sum(
        F.pow(F.greatest(F.abs(F.col(a) - F.col(f"low_{a}")), F.abs(F.col(a) - F.col(f"high_{a}"))), 2) for a in AXES
    )
    best = F.min(at_most).over(Window.partitionBy("lat", "lng"))
    return (
        pairs.withColumns({"_at_least": at_least, "_best": best})
        .filter(F.col("_at_least") <= F.col("_best") + SLACK)
        .select("lat", "lng", *AXES, "cube")
    )


def nearest_points(targets: DataFrame, points: DataFrame) -> DataFrame:
    """For each distinct ``(lat, lng)`` of ``targets`` its nearest ``(latitude, longitude)`` and ``distance_km``.

    Equal distances go to the smaller latitude, then longitude.
    """
    placed = _on_sphere(points.select("latitude", "longitude").distinct(), "latitude", "longitude")
    placed = placed.filter(~F.isnan(F.col("x") + F.col("y") + F.col("z")))
    cities = _on_sphere(targets.select("lat", "lng").distinct(), "lat", "lng")
    top = LEVELS[0]
    # At most 64 rows, whatever the number of points.
    largest = F.broadcast(_cubes(placed, top, F.lit(0)))
    found = _still_possible(
        cities.withColumn("cube", F.explode(F.sequence(F.lit(0), F.lit((1 << 3 * top) - 1)).cast("array<bigint>"))).join(
            largest, "cube"
        )
    )
    for above, level in zip(LEVELS, LEVELS[1:]):
        smaller = _cubes(placed, level, _cube_of_point(above))
        found = _still_possible(found.withColumnRenamed("cube", "parent").join(smaller, "parent"))
    inside = placed.select("latitude", "longitude", _cube_of_point(LEVELS[-1]).alias("cube"))
    distance = haversine_km(
        F.col("lat").cast("double"), F.col("lng").cast("double"), F.col("latitude"), F.col("longitude")
    )
    return (
        found.join(inside, "cube")
        .groupBy("lat", "lng")
        .agg(F.min(F.struct(distance.alias("distance_km"), "latitude", "longitude")).alias("_n"))
        .select("lat", "lng", "_n.*")
    )


def nearest_conditions(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Latest conditions for every stored city with coordinates, from the nearest point that reports.

    A point is a distinct pair of reading coordinates, whatever its city name;
    its conditions are those of its latest instant (ties: largest id).
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    rows = readings.select(
        "latitude",
        "longitude",
        utc_instant(F.col("event_time"), F.col("utc_offset_seconds")).alias("instant"),
        F.col("id").alias("reading_id"),
        "temperature_2m",
        "temperature_unit",
        "weathercode",
    ).filter(known[0] & known[1] & F.col("instant").isNotNull())
    conditions = F.struct("reading_id", "instant", "temperature_2m", "temperature_unit", "weathercode")
    latest = rows.groupBy("latitude", "longitude").agg(
        F.max_by(conditions, F.struct("instant", "reading_id")).alias("_c")
    )
    cities = stored.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("city", "country", "lat", "lng")
    return (
        cities.join(nearest_points(cities, rows), ["lat", "lng"])
        .join(latest, ["latitude", "longitude"])
        .select("city", "country", "distance_km", "_c.*")
    )


# Reference SQL (DuckDB dialect) comparing every city with every point.
NEAREST_CONDITIONS_SQL = """
WITH r AS (SELECT *, event_time - to_seconds(utc_offset_seconds) AS instant FROM weather_readings
           WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (SELECT * FROM r WHERE instant IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY instant DESC, id DESC) = 1),
d AS (SELECT s.city, s.country, p.*,
             2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(p.latitude) - radians(CAST(s.lat AS DOUBLE))) / 2), 2)
               + cos(radians(CAST(s.lat AS DOUBLE))) * cos(radians(p.latitude))
                 * pow(sin((radians(p.longitude) - radians(CAST(s.lng AS DOUBLE))) / 2), 2)))) AS distance_km
      FROM stored_cities s CROSS JOIN p WHERE s.lat IS NOT NULL AND s.lng IS NOT NULL)
SELECT city, country, distance_km, id AS reading_id, instant, temperature_2m, temperature_unit, weathercode
FROM d QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY distance_km, latitude, longitude) = 1
"""
