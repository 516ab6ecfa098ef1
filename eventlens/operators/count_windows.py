"""Count-based tumbling and sliding windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.operators.measures import (
    Measures,
    combine,
    select_measure_inputs,
    row_count,
)
from eventlens.operators.ordered import with_row_number
from eventlens.operators.rows import union_by_name

ROW_NO = "row_no"
WINDOW_NO = "window_no"
WINDOW_ROWS = "window_rows"


@dataclass(frozen=True)
class CountWindows:
    """Per-key windows of ``size`` rows, numbered from 1, with a new one starting every ``slide`` rows."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    def fill(
        self,
        numbered_df: DataFrame,
        keys: Sequence[str],
        measures: Measures,
        open_windows_df: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate rows into windows by ``row_no``, merging in earlier incomplete windows from ``open_windows_df``."""
        index = F.col(ROW_NO) - 1
        first_window = F.greatest(
            floor_div(index - self.size, self.slide) + 2, F.lit(1)
        )
        windowed_df = numbered_df.withColumn(
            WINDOW_NO,
            F.explode(F.sequence(first_window, floor_div(index, self.slide) + 1)),
        )
        group_keys = [*keys, WINDOW_NO]
        measures = {**measures, WINDOW_ROWS: row_count()}
        return combine(
            union_by_name(
                select_measure_inputs(windowed_df, group_keys, measures),
                open_windows_df,
            ),
            group_keys,
            measures,
        )

    def is_full(self) -> Column:
        return F.col(WINDOW_ROWS) == self.size


def aggregate_count_windows(
    df: DataFrame, keys: Sequence[str], windows: CountWindows, measures: Measures
) -> DataFrame:
    """Compute the measures of each complete window, with rows ordered by ``seq``."""
    aggregated_df = windows.fill(
        with_row_number(df, keys, ["seq"], ROW_NO), keys, measures
    )
    return aggregated_df.filter(windows.is_full()).drop(WINDOW_ROWS)
