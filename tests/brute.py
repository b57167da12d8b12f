"""Plain-Python statements of the decoding and validation rules, row by row.

They are slow and simple on purpose: tests compare the Spark operators with
them on the test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

MEASURES = [
    "temperature_2m", "apparent_temperature", "relative_humidity_2m", "is_day", "precipitation",
    "rain", "showers", "snowfall", "weathercode", "cloud_cover", "pressure_msl",
    "surface_pressure", "wind_speed_10m", "wind_direction_10m", "wind_gusts_10m",
]
INTS = {"is_day", "weathercode", "cloud_cover", "wind_direction_10m", "utc_offset_seconds", "interval"}
TOP_NUM = ["latitude", "longitude", "generationtime_ms", "utc_offset_seconds", "elevation"]
TOP_TEXT = ["city", "timezone", "timezone_abbreviation"]
LIMITS = {"city": 255, "timezone": 100, "timezone_abbreviation": 50}
UNIT_LIMIT = 20


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ok(v, kind):
    if v is None:
        return True
    if kind == "text":
        return isinstance(v, str)
    if kind == "object":
        return isinstance(v, dict)
    if kind == "number":
        return _is_num(v)
    return _is_num(v) and float(v).is_integer() and -(2**31) <= v <= 2**31 - 1


def _kind(name):
    return "integer" if name in INTS else "number"


def parse_minute(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def decode(value: bytes | None):
    """(reason, row dict or None) for one message value."""
    if value is None:
        return "not_json", None
    try:
        text = value.decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    cur = doc.get("current")
    units = doc.get("current_units")
    checks = [(doc.get(k), "text") for k in TOP_TEXT]
    checks += [(doc.get(k), _kind(k)) for k in TOP_NUM]
    checks += [(cur, "object"), (units, "object")]
    if isinstance(cur, dict):
        checks += [(cur.get("time"), "text"), (cur.get("interval"), "integer")]
        checks += [(cur.get(m), _kind(m)) for m in MEASURES]
    if isinstance(units, dict):
        checks += [(units.get("temperature_2m"), "text"), (units.get("wind_speed_10m"), "text")]
    if not all(_ok(v, k) for v, k in checks):
        return "bad_type", None
    cur = cur if isinstance(cur, dict) else {}
    units = units if isinstance(units, dict) else {}
    row = {k: doc.get(k) for k in TOP_TEXT + TOP_NUM}
    row["event_time"] = parse_minute(cur.get("time"))
    row["interval_sec"] = cur.get("interval")
    for m in MEASURES:
        row[m] = cur.get(m)
    row["temperature_unit"] = units.get("temperature_2m")
    row["wind_speed_unit"] = units.get("wind_speed_10m")
    texts = {**{k: row[k] for k in LIMITS}, "temperature_unit": row["temperature_unit"], "wind_speed_unit": row["wind_speed_unit"]}
    for k, v in texts.items():
        if isinstance(v, str) and len(v) > LIMITS.get(k, UNIT_LIMIT):
            return "too_long", None
    for k in ["latitude", "longitude", "generationtime_ms", "elevation"] + [m for m in MEASURES if m not in INTS]:
        if row[k] is not None:
            row[k] = float(row[k])
    for k in ["utc_offset_seconds", "interval_sec"] + [m for m in MEASURES if m in INTS]:
        if row[k] is not None:
            row[k] = int(row[k])
    return None, row


def blank(cell):
    return None if cell is None or cell.strip() == "" else cell


def number(cell):
    if cell is None:
        return None
    try:
        return Decimal(cell.strip())
    except InvalidOperation:
        return "bad"


def city_row(r: dict):
    """(reason, typed dict) for one raw city row."""
    c = {k: blank(r[k]) for k in ["city", "lat", "lng", "country", "iso2", "admin_name", "capital", "population", "population_proper"]}
    if c["city"] is None or c["country"] is None:
        return "null_key", None
    for k, limit in [("city", 100), ("country", 50), ("iso2", 2), ("admin_name", 100), ("capital", 20)]:
        if c[k] is not None and len(c[k]) > limit:
            return f"{k}_too_long", None
    out = dict(c)
    for k in ["lat", "lng"]:
        v = number(c[k])
        if v == "bad" or (v is not None and (not v.is_finite() or abs(v.quantize(Decimal("0.000001"), ROUND_HALF_UP)) >= 1000)):
            return f"bad_{k}", None
        out[k] = None if v is None else v.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    for k in ["population", "population_proper"]:
        v = number(c[k])
        if v == "bad" or (v is not None and (not v.is_finite() or v != v.to_integral_value() or not -(2**63) <= v <= 2**63 - 1)):
            return f"bad_{k}", None
        out[k] = None if v is None else int(v)
    return None, out
