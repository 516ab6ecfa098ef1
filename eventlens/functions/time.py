"""Epoch time arithmetic, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOUR_S = 3600
DAY_S = 24 * HOUR_S

_UNIT_MS = {
    "millisecond": 1,
    "second": SECOND_MS,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": DAY_MS,
}


def duration_ms(duration: str) -> int:
    """Parse a duration string such as ``"5 minutes"`` into milliseconds."""
    match = re.fullmatch(rf"(\d+) +({'|'.join(_UNIT_MS)})s?", duration.strip())
    if match is None:
        raise ValueError(f"expected a duration such as '5 minutes', got {duration!r}")
    return int(match[1]) * _UNIT_MS[match[2]]


def duration_s(duration: str) -> int:
    """Parse a duration string into whole seconds, rounding down."""
    return duration_ms(duration) // SECOND_MS


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Divide ``value`` by ``step`` using exact integer floor division."""
    return F.call_function("div", floor_to_multiple(value, step), F.lit(step))


def seconds_to_ms(column: str = "epoch_s") -> Column:
    """Convert a column of epoch seconds to epoch milliseconds."""
    return F.col(column) * SECOND_MS


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def format_utc_timestamp(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.S`` in UTC."""
    units = (
        (DAY_MS, HOUR_MS),
        (HOUR_MS, MINUTE_MS),
        (MINUTE_MS, SECOND_MS),
        (SECOND_MS, 100),
    )
    time_fields = [
        floor_div(F.pmod(epoch_ms, F.lit(period_ms)), unit_ms)
        for period_ms, unit_ms in units
    ]
    return F.format_string(
        "%s %02d:%02d:%02d.%d", utc_date(epoch_ms).cast("string"), *time_fields
    )
