"""Create DataFrames from in-memory collections."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def from_collection(
    spark: SparkSession, elements: Iterable[Any], schema: str
) -> DataFrame:
    """Create a DataFrame from scalars, tuples, mappings or dataclasses, adding the 1-based position as ``seq``."""
    fields = StructType.fromDDL(schema)
    rows = [
        (seq, *_values(element, fields.names))
        for seq, element in enumerate(elements, start=1)
    ]
    return spark.createDataFrame(
        rows, StructType([StructField("seq", LongType(), nullable=False), *fields])
    )


def _values(element: Any, field_names: list[str]) -> Iterable[Any]:
    if isinstance(element, Mapping):
        return [element[name] for name in field_names]
    if dataclasses.is_dataclass(element):
        return [getattr(element, name) for name in field_names]
    return element if isinstance(element, tuple) else [element]
