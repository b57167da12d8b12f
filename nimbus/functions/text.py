"""Text cells of raw city rows: blanks, trimming and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware leading/trailing white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ALL_SPACE = r"(?U)^\s*$"


def blank_to_null(cell: Column) -> Column:
    """NULL for a null, empty or all-white-space cell; other text unchanged."""
    return F.when(cell.isNull() | cell.rlike(_ALL_SPACE), F.lit(None).cast("string")).otherwise(
        cell
    )


def trimmed(cell: Column) -> Column:
    """Cell text without leading or trailing white space."""
    return F.regexp_replace(cell, _EDGE_SPACE, "")


def parse_coordinate(cell: Column) -> Column:
    """Coordinate rounded once, half away from zero, to six places.

    NULL when the text is unreadable or rounds to an absolute value of 1000 or
    more, which ``decimal(9,6)`` cannot hold.
    """
    rounded = trimmed(cell).try_cast("decimal(38,6)")
    return F.when(F.abs(rounded) < 1000, rounded.cast("decimal(9,6)"))


def parse_whole_number(cell: Column) -> Column:
    """Integral number within ``bigint`` (``8.0`` and ``1.234e+04`` allowed).

    NULL when unreadable, fractional or out of range; thousands separators
    make the text unreadable.
    """
    text = trimmed(cell)
    part = lambda i: F.regexp_extract(text, r"^[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$", i)
    digits = F.concat(part(1), part(2))
    significant = F.regexp_replace(digits, "0+$", "")
    # Decimal places left after trailing zeros and the exponent; the digits decide, so nothing is rounded.
    places = (
        F.length(part(2)) - (F.length(digits) - F.length(significant)) - F.coalesce(part(3).try_cast("int"), F.lit(0))
    )
    value = text.try_cast("decimal(38,0)")
    whole = ((places <= 0) | significant.rlike("^0*$")) & value.between(
        F.lit(-(2**63)).cast("decimal(38,0)"), F.lit(2**63 - 1).cast("decimal(38,0)")
    )
    return F.when(whole, value.cast("bigint"))
