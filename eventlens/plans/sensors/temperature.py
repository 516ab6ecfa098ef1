"""Temperature aggregation helpers. Null, NaN and infinite values count as readings but are excluded from statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import finite_or_null, is_finite
from eventlens.operators.measures import Measures, row_count, total
from eventlens.operators.rows import filter_not_null


def finite_temperature() -> Column:
    return finite_or_null(F.col("temperature"))


def filter_valid_readings(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Return readings with a sensor ID, a finite temperature and no nulls in ``required_cols``."""
    return filter_not_null(readings, "sensor_id", *required_cols).filter(
        is_finite(F.col("temperature"))
    )


def partial_mean_measures() -> Measures:
    """Return the partial aggregates (sum and count) used by :func:`mean_from_partials`."""
    return {
        "degrees": total(finite_temperature()),
        "finite": row_count(is_finite(F.col("temperature"))),
    }


def mean_from_partials() -> Column:
    return F.try_divide("degrees", "finite").alias("avg_temperature")
