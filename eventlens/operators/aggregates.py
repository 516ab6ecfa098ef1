"""User-defined mergeable aggregates with map-side partial aggregation."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, islice
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.operators.callbacks import register_pickle_by_value

register_pickle_by_value(__name__)

Accumulator = TypeVar("Accumulator")

ACCUMULATOR = "accumulator"
MAX_OPEN_GROUPS = 100_000
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Aggregate(Generic[Accumulator]):
    """A user-defined aggregate made of four functions. The accumulator can be any picklable value.

    ``add`` receives a non-empty array of values per call, and ``result`` returns one value per column of ``schema``.
    """

    start: Callable[[], Accumulator]
    add: Callable[[Accumulator, np.ndarray], Accumulator]
    merge: Callable[[Accumulator, Accumulator], Accumulator]
    result: Callable[[Accumulator], Sequence[Any]]
    schema: str


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate
) -> DataFrame:
    """Aggregate the non-null values of each group. Only accumulators are shuffled, so hot keys cause no skew."""
    return finalize_accumulators(
        accumulate_groups(rows, keys, value, aggregate), keys, aggregate
    )


def accumulate_groups(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate
) -> DataFrame:
    """Compute each task's pickled partial ``accumulator`` per group. These can be stored and merged with later ones."""
    keys = list(keys)

    def accumulate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        accumulators: dict[tuple, Any] = {}
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(value, "list")])
            )
            for key, values in zip(
                _iter_tuples(grouped.select(keys)), grouped[f"{value}_list"]
            ):
                accumulator = (
                    accumulators[key] if key in accumulators else aggregate.start()
                )
                accumulators[key] = aggregate.add(
                    accumulator, values.values.to_numpy(zero_copy_only=False)
                )
            if len(accumulators) > MAX_OPEN_GROUPS:
                yield from _flush_accumulators(accumulators)
        yield from _flush_accumulators(accumulators)

    schema = rows.select(*keys).schema.toNullable().add(ACCUMULATOR, "binary")
    return _map_to_rows(
        rows.select(*keys, value).dropna(subset=[value]), accumulate_partition, schema
    )


def merge_accumulators(
    partials_df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Merge partial accumulators into one ``accumulator`` per group."""
    merge_only = replace(
        aggregate,
        result=lambda acc: [pickle.dumps(acc)],
        schema=f"{ACCUMULATOR} binary",
    )
    return finalize_accumulators(partials_df, keys, merge_only)


def finalize_accumulators(
    partials_df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Merge each group's partial accumulators and compute its final result."""

    def finalize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in _iter_tuples(batch))
        for key, group in groupby(rows, key=lambda row: row[:-1]):
            yield *key, *aggregate.result(
                reduce(aggregate.merge, (pickle.loads(row[-1]) for row in group))
            )

    schema = StructType(
        [
            *partials_df.select(*keys).schema.toNullable(),
            *StructType.fromDDL(aggregate.schema),
        ]
    )
    sorted_df = (
        partials_df.select(*keys, ACCUMULATOR)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return _map_to_rows(sorted_df, finalize_partition, schema)


def _map_to_rows(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(batches)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return rows.mapInArrow(map_partition, schema)


def _iter_tuples(table: pa.Table | pa.RecordBatch) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _flush_accumulators(accumulators: dict[tuple, Any]) -> Iterator[tuple]:
    while accumulators:
        key, accumulator = accumulators.popitem()
        yield *key, pickle.dumps(accumulator)
