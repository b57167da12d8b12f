"""Approximate summaries with bounded error, for very large reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.timefuncs import hour_start, local_date

CELSIUS = "°C"


def approx_cities_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cities per wall-clock day."""
    return (
        readings.filter(F.col("event_time").isNotNull() & F.col("city").isNotNull())
        .groupBy(local_date(F.col("event_time")).alias("day"))
        .agg(F.approx_count_distinct("city", rsd=rsd).alias("approx_cities"))
    )


def approx_hourly_temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of Celsius temperature per wall-clock hour.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("temperature_2m", [0.5, 0.9], accuracy)
    return (
        readings.filter(
            (F.col("temperature_unit") == CELSIUS)
            & F.col("temperature_2m").isNotNull()
            & F.col("event_time").isNotNull()
        )
        .groupBy(hour_start(F.col("event_time")).alias("time"))
        .agg(q.alias("_q"))
        .select("time", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
