"""Skew-resistant running aggregates, row numbers and previous-row lookups.

A window partitioned only by key sorts all rows of that key in a single task. To avoid this, hot keys are
range-partitioned into blocks on the ordering columns. Each block is pre-aggregated and receives the aggregate of all
preceding blocks as a prefix row, and the window then runs per key and block. Other keys are not split, so they need
only one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.operators.measures import (
    Measures,
    combine,
    select_measure_inputs,
    greatest,
    row_count,
)
from eventlens.operators.rows import union_by_name
from eventlens.operators.skew import (
    ColumnDistribution,
    key_hash,
    estimate_distributions,
    with_bucket,
)

PREVIOUS = "previous"

_BLOCK = "_block"
_IS_ROW = "_is_row"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Measures,
    *,
    inclusive: bool = True,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each measure, including the current row only if ``inclusive`` is set.

    ``order_cols`` must be non-null integer columns, except that the last may also be a finite double. ``seed`` has one
    row of measures per key, aggregated over all data preceding ``df``. With no keys, the aggregates are global.
    """
    key_dist, *order_dists = estimate_distributions(
        df, [key_hash(keys), *map(F.col, order_cols)]
    )
    inputs_df = select_measure_inputs(df, ["*", F.lit(True).alias(_IS_ROW)], measures)
    partition_cols, prefixes_df = list(keys), None
    if key_dist.hot:
        is_hot = key_hash(keys).isin(key_dist.hot)
        inputs_df = _with_block(inputs_df, is_hot, order_cols, order_dists)
        prefixes_df = _compute_block_prefixes(
            inputs_df, None if seed is None else seed.filter(is_hot), keys, measures
        )
        partition_cols.append(_BLOCK)
    window_spec = Window.partitionBy(*partition_cols).orderBy(_IS_ROW, *order_cols)
    running_df = union_by_name(inputs_df, prefixes_df, seed).withColumns(
        _aggregate_over_frame(measures, window_spec, inclusive)
    )
    return running_df.filter(F.col(_IS_ROW)).select(*df.columns, *measures)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_aggregates(df, keys, order_cols, {output_col: row_count()})


def latest_row_measure(order_cols: Sequence[str], columns: Sequence[str]) -> Measures:
    """Return the measure used by :func:`with_previous`: a struct of the latest row's ``order_cols`` and ``columns``."""
    return {PREVIOUS: greatest(F.struct(*order_cols, *columns))}


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_cols`` and ``columns``; null for a key's first row."""
    return with_running_aggregates(
        df, keys, order_cols, latest_row_measure(order_cols, columns), inclusive=False
    )


def _aggregate_over_frame(
    measures: Measures, window_spec: WindowSpec, inclusive: bool
) -> dict[str, Column]:
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return {
        name: measure.combine(name).over(window_spec)
        for name, measure in measures.items()
    }


def _with_block(
    df: DataFrame,
    is_hot: Column,
    order_cols: Sequence[str],
    dists: Sequence[ColumnDistribution],
) -> DataFrame:
    """Add a block number that is non-decreasing in sort order for hot keys, and null for other keys.

    Rows that tie on a hot value of one ordering column are split further by the next column. A hot value is the lower
    bound of its bucket, so the remaining rows of that bucket go into one trailing block.
    """
    block = F.lit(0).cast("long")
    is_tied = F.lit(True)
    for column, dist in zip(order_cols, dists):
        bucket_col = f"_bucket_{column}"
        trailing_bucket = len(dist.cuts) + 1
        df = with_bucket(df, F.col(column), dist.cuts, bucket_col)
        block = block * (trailing_bucket + 1) + F.when(
            is_tied, F.col(bucket_col)
        ).otherwise(trailing_bucket)
        if not dist.hot:
            break
        is_tied = is_tied & F.col(column).isin(dist.hot)
    return df.withColumn(_BLOCK, F.when(is_hot, block))


def _compute_block_prefixes(
    inputs_df: DataFrame,
    seed: DataFrame | None,
    keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """For each block, aggregate the seed and all preceding blocks. The number of blocks per key is bounded."""
    has_block = F.col(_BLOCK).isNotNull()
    block_aggs_df = union_by_name(
        combine(inputs_df.filter(has_block), [*keys, _BLOCK], measures), seed
    )
    window_spec = Window.partitionBy(*keys).orderBy(_BLOCK)
    return block_aggs_df.withColumns(
        _aggregate_over_frame(measures, window_spec, inclusive=False)
    ).filter(has_block)
