"""City entries that mean one town under different spellings.

Entries are linked when their names agree without accents, case and extra blanks and they lie
at most 5 km apart; chains of links form a group. Places are put into cubes of a grid through the globe, which
works alike at the poles and at the date line. Entries in one cube are always close enough, so
each is tied to the cube's smallest entry only; distances are computed between neighbouring cubes.
"""

from __future__ import annotations

import unicodedata
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nimbus.functions.geo import EARTH_RADIUS_KM, haversine_km
from nimbus.operators.components import connected_components
from nimbus.session import fresh_dir

ENTRY = ["city", "country", "lat", "lng"]
MAX_DISTANCE_KM = 5.0
#: Side of a cube in km. Its diagonal is below the distance limit, which spans less than two sides.
CUBE_KM = 2.8
#: One half of the cubes up to two steps away; the other half sees each pair from its other end.
NEIGHBOURS = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]


def plain_text(text: str | None) -> str | None:
    """``text`` without accents, in lower case, with single blanks between words."""
    if text is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text)


def _cube(lat: Column, lng: Column) -> dict[str, Column]:
    lat, lng = F.radians(lat.cast("double")), F.radians(lng.cast("double"))
    at = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return {axis: F.floor(value * (EARTH_RADIUS_KM / CUBE_KM)) for axis, value in at.items()}


def same_town_groups(entries: DataFrame) -> DataFrame:
    """Every entry of each group with two or more different (``city``, ``country``), with the group's smallest entry and size.

    ``entries`` has the columns ``city``, ``country``, ``lat`` and ``lng``. Repeated rows
    count once; entries without coordinates are left out.
    """
    spark = entries.sparkSession
    named = (
        entries.select(*ENTRY)
        .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .distinct()
        .select(F.struct(*ENTRY).alias("entry"), _plain("city").alias("name"), _plain("country").alias("land"))
    )
    folder = fresh_dir(spark, "same_towns")
    named.write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")

    # Names that are always spelled alike can't give a group.
    spelling = F.struct("entry.city", "entry.country")
    varied = named.groupBy("name", "land").agg(F.min(spelling).alias("a"), F.max(spelling).alias("b")).filter("a <> b")
    placed = named.join(varied.select("name", "land"), ["name", "land"]).withColumns(_cube(F.col("entry.lat"), F.col("entry.lng")))
    cube = ["name", "land", "x", "y", "z"]
    placed = placed.join(placed.groupBy(*cube).agg(F.min("entry").alias("first")), cube)
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    steps = F.array(*[F.struct(*[F.lit(n).alias(axis) for axis, n in zip("xyz", step)]) for step in NEIGHBOURS])
    moved = placed.withColumn("step", F.explode(steps)).select(
        "name", "land", *[(F.col(axis) + F.col(f"step.{axis}")).alias(axis) for axis in "xyz"], F.col("entry").alias("other"), F.col("first").alias("a")
    )
    distance = haversine_km(*[F.col(c).cast("double") for c in ("entry.lat", "entry.lng", "other.lat", "other.lng")])
    across = placed.join(moved, cube).filter(distance <= MAX_DISTANCE_KM).select("a", F.col("first").alias("b")).distinct()
    groups = connected_components(placed.select(F.col("entry").alias("a"), F.col("first").alias("b")).union(across))

    spelled = F.struct("node.city", "node.country")
    sizes = groups.groupBy("component").agg(F.count("*").alias("entries"), F.min(spelled).alias("a"), F.max(spelled).alias("b"))
    return groups.join(sizes.filter("a <> b"), "component").select(
        *[F.col(f"node.{c}").alias(c) for c in ENTRY], *[F.col(f"component.{c}").alias(f"first_{c}") for c in ENTRY], "entries"
    )
