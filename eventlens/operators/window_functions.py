"""Functions evaluated over the full contents of a time window.

The contents are deduplicated rows with their occurrence count in ``copies``. A window function takes those rows and
the grouping columns that identify a window (its keys, if any, and ``window_end_ms``). It returns the grouping columns
and its result columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.folders import materialize
from eventlens.operators.joins import salted_join
from eventlens.operators.measures import (
    combine,
    select_measure_inputs,
    row_count,
    total,
)
from eventlens.operators.ordered import with_running_aggregates
from eventlens.operators.windows import (
    SPAN_COLUMNS,
    WINDOW_END,
    SlidingWindows,
    explode_windows,
    with_window_span,
)

COPIES = "copies"

WindowFunction = Callable[[DataFrame, list[str]], DataFrame]


def apply_to_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    window_func: WindowFunction,
) -> DataFrame:
    """Apply a window function to rows that already have span and ``copies`` columns."""
    return window_func(explode_windows(spans_df, windows), [*keys, WINDOW_END])


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_ms: Column,
    windows: SlidingWindows,
    window_func: WindowFunction,
) -> DataFrame:
    """Apply a window function to ``columns`` of a batch DataFrame per key and window, or per window with no keys."""
    group_cols = [*keys, *columns, *SPAN_COLUMNS]
    measures = {COPIES: row_count()}
    spans_df = combine(
        select_measure_inputs(
            with_window_span(df, time_ms, windows), group_cols, measures
        ),
        group_cols,
        measures,
    )
    return apply_to_spans(materialize(spans_df), keys, windows, window_func)


def exact_median(column: str, output_col: str) -> WindowFunction:
    """Return a window function that computes ``cnt`` and the exact median of a column of finite values.

    Hot windows are split across tasks.
    """

    def compute_median(df: DataFrame, group_cols: list[str]) -> DataFrame:
        counts_df = df.groupBy(*group_cols).agg(F.sum(COPIES).alias("cnt"))
        ranked_df = salted_join(
            with_running_aggregates(
                df, group_cols, [column], {"_through": total(F.col(COPIES))}
            ),
            counts_df,
            group_cols,
        )
        covers_midpoint = F.col("cnt").between(
            2 * (F.col("_through") - F.col(COPIES)), 2 * F.col("_through")
        )
        return (
            ranked_df.where(covers_midpoint)
            .groupBy(*group_cols, "cnt")
            .agg(F.avg(column).alias(output_col))
        )

    return compute_median


def pandas_window_function(
    func: Callable[[tuple, tuple[int, int], pd.DataFrame], Sequence[Any]],
    schema: str,
    windows: SlidingWindows,
) -> WindowFunction:
    """Wrap a Python function of ``(key, (start_ms, end_ms), pdf)`` as a window function.

    ``func`` must return one value per column of ``schema``. A window's distinct rows must fit in one task's memory.
    """
    size_ms = windows.size_ms

    def process_group(group_key, pdf):
        *key, end_ms = group_key
        values_pdf = pdf.iloc[:, len(group_key) :]
        return pd.DataFrame(
            [[*group_key, *func(tuple(key), (end_ms - size_ms, end_ms), values_pdf)]]
        )

    def apply(df: DataFrame, group_cols: list[str]) -> DataFrame:
        output_schema = StructType(
            [*df.select(*group_cols).schema.toNullable(), *StructType.fromDDL(schema)]
        )
        reordered_df = df.select(
            *group_cols, *[name for name in df.columns if name not in group_cols]
        )
        return reordered_df.groupBy(*group_cols).applyInPandas(
            process_group, output_schema
        )

    return apply
