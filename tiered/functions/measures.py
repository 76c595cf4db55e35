"""Validity rules for playback measures and labels for categorical codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_nan(c) -> Column:
    return ~F.isnan(_col(c))


def is_valid_minutes(c="watch_minutes") -> Column:
    """Minutes are usable when present, a number, and not negative."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col) & (col >= 0)


def valid_minutes(c="watch_minutes") -> Column:
    """The minutes when valid, else null (so sums and means skip them)."""
    return F.when(is_valid_minutes(c), _col(c))


def exact_minutes(c="watch_minutes") -> Column:
    """The valid minutes as a decimal, whose sums don't depend on the order of the rows."""
    return valid_minutes(c).cast("decimal(18,6)")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def device_label(c="device") -> Column:
    """Device codes trimmed and lower-cased; null or blank becomes 'unknown'."""
    cleaned = F.lower(strip_ws(c))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)
