"""User-defined row transforms for batch and streaming DataFrames.

A transform maps a column to a column, so it can be a native expression, a ``pandas_udf``, or a plain Python function
wrapped in :func:`python_transform`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transform = Callable[[Column], Column]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions and classes with the tasks that use them, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def python_transform(func: Callable[[Any], Any], return_type: str) -> Transform:
    """Wrap a single-argument function as an Arrow-optimized UDF. Native expressions are still much faster."""
    return F.udf(func, return_type, useArrow=True)


def map_column(
    df: DataFrame, column: str, transform: Transform, output_column: str
) -> DataFrame:
    """Replace a column with the result of applying ``transform`` to it."""
    return df.select(
        *_other_columns(df, column), transform(F.col(column)).alias(output_column)
    )


def flat_map_column(
    df: DataFrame,
    column: str,
    transform: Transform,
    output_column: str,
    position_column: str,
) -> DataFrame:
    """Explode the array returned by ``transform`` into one row per element, with its 1-based position."""
    elements = F.posexplode(transform(F.col(column))).alias(
        position_column, output_column
    )
    return df.select(*_other_columns(df, column), elements).withColumn(
        position_column, F.col(position_column) + 1
    )


def filter_column(df: DataFrame, column: str, predicate: Transform) -> DataFrame:
    """Keep the rows whose ``column`` satisfies the predicate."""
    return df.where(predicate(F.col(column)))


def _other_columns(df: DataFrame, column: str) -> list[str]:
    return [name for name in df.columns if name != column]
