"""Weather-condition labels and temperature bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather-code ranges (inclusive) and the dashboard label of each; any
# other code, NULL included, is labelled "Other".
CONDITION_RANGES = [
    ("Clear Sky", [(0, 0)]),
    ("Partly Cloudy", [(1, 3)]),
    ("Foggy", [(45, 45), (48, 48)]),
    ("Rainy", [(51, 67)]),
    ("Snowy", [(71, 77)]),
    ("Stormy", [(80, 99)]),
]
OTHER_LABEL = "Other"
CONDITION_LABELS = [label for label, _ in CONDITION_RANGES] + [OTHER_LABEL]

# Gauge bands of the temperature dial: [low, high) except the last, which
# includes 50; anything outside -10..50 has no band.
TEMPERATURE_BANDS = [("Cold", -10.0, 15.0), ("Moderate", 15.0, 30.0), ("Hot", 30.0, 50.0)]


def condition_label(code: Column) -> Column:
    """Label of a weather code; NULL and unknown codes give ``Other``."""
    expr = None
    for label, ranges in CONDITION_RANGES:
        test = None
        for low, high in ranges:
            part = code == low if low == high else code.between(low, high)
            test = part if test is None else test | part
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(OTHER_LABEL)


def temperature_band(t: Column) -> Column:
    """Gauge band of a temperature: Cold, Moderate, Hot or NULL."""
    cold, moderate, hot = TEMPERATURE_BANDS
    return (
        F.when((t >= cold[1]) & (t < cold[2]), cold[0])
        .when((t >= moderate[1]) & (t < moderate[2]), moderate[0])
        .when((t >= hot[1]) & (t <= hot[2]), hot[0])
    )
