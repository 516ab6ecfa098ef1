"""Mergeable aggregates, whose partial results are combined with the same function that produced them.

This property allows windows, sessions and running totals to be computed from partial aggregates: per task, per block
of a hot key and per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Measure:
    """A per-row input expression and the associative, commutative Spark aggregate function applied to it."""

    value: Column
    combine: Callable[[str], Column]


Measures = Mapping[str, Measure]


def row_count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return Measure(increment.cast("long"), F.sum)


def total(value: Column) -> Measure:
    return Measure(value, F.sum)


def least(value: Column) -> Measure:
    return Measure(value, F.min)


def greatest(value: Column) -> Measure:
    return Measure(value, F.max)


def select_measure_inputs(
    df: DataFrame, keep_cols: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Select ``keep_cols`` and the input expression of each measure."""
    return df.select(
        *keep_cols, *[measure.value.alias(name) for name, measure in measures.items()]
    )


def combine(
    df: DataFrame, keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Aggregate measure inputs, partial aggregates or a mix of both into one row per key."""
    if not measures:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(
        *[measure.combine(name).alias(name) for name, measure in measures.items()]
    )
