"""Wall-clock time helpers.

Readings carry ``event_time`` as a ``timestamp_ntz``: the city's local wall
clock with no zone attached. Every helper here works on that wall clock with
pure calendar arithmetic, so results never depend on the session time zone
(``date_trunc`` and ``window`` on session timestamps would move times across
daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"


def _epoch_ntz() -> Column:
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")

# Shape of a local observation time such as 2024-01-30T21:15.
LOCAL_MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def parse_local_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` into a ``timestamp_ntz``.

    Impossible dates (``2026-02-30T01:00``) and any other text give NULL.
    """
    return F.when(text.rlike(LOCAL_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def local_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return ts.cast("date")


def day_start(ts: Column) -> Column:
    """Midnight of the wall-clock day, as a ``timestamp_ntz``."""
    return ts.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the wall-clock hour, as a ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def minus_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` moved back by a whole number of seconds (NULL if either is NULL)."""
    return F.timestamp_add("SECOND", -seconds.cast("bigint"), ts)


def utc_instant(event_time: Column, utc_offset_seconds: Column) -> Column:
    """UTC wall-clock time of a local reading, using its stored offset."""
    return minus_seconds(event_time, utc_offset_seconds)


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def ntz_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz`` read as UTC."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts)


def instant_epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zoned ``timestamp`` (an instant)."""
    return F.unix_micros(ts)


def as_ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ISO text."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_now_literal() -> Column:
    """The current UTC wall-clock time, fixed when the plan is built."""
    import datetime as _dt

    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return as_ntz_literal(now)
