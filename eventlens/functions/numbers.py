"""Strict numeric parsing. A plain cast would also accept surrounding whitespace, exponents and literals like NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``. Return null if it is malformed or out of range."""
    return _cast_if_matches(text, "[+-]?[0-9]+", data_type)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse one to ten digits as epoch seconds. Return null otherwise, which rejects millisecond timestamps."""
    return _cast_if_matches(text, "[0-9]{1,10}", "bigint")


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double. Return null for any other input."""
    return _cast_if_matches(text, r"[+-]?[0-9]+(\.[0-9]+)?", "double")


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return F.when(is_finite(value), value)
