"""Tumbling and sliding time windows whose cost does not grow with window overlap.

Instead of being replicated to each of its windows, a row is assigned a *span*: the end times of the first and last
windows that include it. Rows with the same key and span are pre-aggregated before any shuffle, and spans are exploded
into windows only for the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_ms, floor_to_multiple
from eventlens.operators.joins import semi_join
from eventlens.operators.rows import repartition_for_explode

WINDOW_END = "window_end_ms"
FIRST_END = "first_end_ms"
LAST_END = "last_end_ms"
SPAN_COLUMNS = (FIRST_END, LAST_END)

_SEGMENT = "_stretch"
_MIN_SEGMENT_WINDOWS = 256


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned windows ``[end - size, end)`` that start at every multiple of the slide."""

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def of(cls, size: str, slide: str | None = None) -> SlidingWindows:
        """Create windows from durations such as ``"1 hour"``. Omit ``slide`` for tumbling windows."""
        return cls(duration_ms(size), duration_ms(slide or size))

    @property
    def tumbling(self) -> bool:
        return self.size_ms == self.slide_ms

    def first_end(self, time_ms: Column) -> Column:
        """Return the earliest window end after ``time_ms``."""
        return floor_to_multiple(time_ms - self.size_ms, self.slide_ms) + (
            self.size_ms + self.slide_ms
        )

    def last_end(self, time_ms: Column) -> Column:
        """Return the end of the last window that contains ``time_ms``."""
        return floor_to_multiple(time_ms, self.slide_ms) + self.size_ms


HOURLY_WINDOWS = SlidingWindows.of("1 hour")


def with_window_span(
    df: DataFrame, time_ms: Column, windows: SlidingWindows
) -> DataFrame:
    """Add the span of all windows that contain each row. Rows with a null time belong to no window and are dropped."""
    valid_df = df.filter(time_ms.isNotNull())
    return valid_df.withColumns(
        {FIRST_END: windows.first_end(time_ms), LAST_END: windows.last_end(time_ms)}
    )


def is_nonempty_span() -> Column:
    """Return a predicate that is true when the span contains at least one window."""
    return F.col(FIRST_END) <= F.col(LAST_END)


def clip(
    spans_df: DataFrame,
    windows: SlidingWindows,
    after: int | None = None,
    through: int | None = None,
) -> DataFrame:
    """Clip spans to the windows that end in ``(after, through]``, dropping spans that become empty."""
    if after is not None:
        min_end = windows.first_end(F.lit(after).cast("long"))
        spans_df = spans_df.withColumn(FIRST_END, F.greatest(FIRST_END, min_end))
    if through is not None:
        max_end = windows.first_end(F.lit(through).cast("long")) - windows.slide_ms
        spans_df = spans_df.withColumn(LAST_END, F.least(LAST_END, max_end))
    return spans_df.filter(is_nonempty_span())


def explode_windows(spans_df: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each row into one row per window in its span."""
    window_end = (
        F.col(FIRST_END)
        if windows.tumbling
        else F.explode(F.sequence(*SPAN_COLUMNS, F.lit(windows.slide_ms)))
    )
    return spans_df.withColumn(WINDOW_END, window_end).drop(*SPAN_COLUMNS)


def count_per_span(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key and span as ``cnt``."""
    return spans_df.groupBy(*keys, *SPAN_COLUMNS).agg(F.count("*").alias("cnt"))


def to_disjoint_span_counts(
    spans_df: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Convert overlapping span counts into disjoint spans, each with a constant total ``cnt`` for its key.

    This is a sweep line: each span adds a positive delta at its start and a negative delta after its end, so the
    running sum of deltas gives the total for every window. Time is split into segments with a fixed number of windows,
    which bounds the deltas that one task sorts per key, even for hot keys.
    """
    segment_ms = (
        max(_MIN_SEGMENT_WINDOWS, windows.size_ms // windows.slide_ms)
        * windows.slide_ms
    )

    def get_segment_start(end_col: str) -> Column:
        return (
            floor_to_multiple(F.col(end_col) - windows.size_ms, segment_ms)
            + windows.size_ms
        )

    segments = F.explode(
        F.sequence(
            get_segment_start(FIRST_END), get_segment_start(LAST_END), F.lit(segment_ms)
        )
    )
    increment = F.struct(
        F.greatest(FIRST_END, _SEGMENT).alias(FIRST_END), F.col("cnt").alias("step")
    )
    decrement_at = F.least(
        F.col(LAST_END) + windows.slide_ms, F.col(_SEGMENT) + segment_ms
    )
    decrement = F.struct(decrement_at.alias(FIRST_END), (-F.col("cnt")).alias("step"))
    deltas_df = spans_df.withColumn(_SEGMENT, segments).select(
        *keys, _SEGMENT, F.inline(F.array(increment, decrement))
    )
    window_spec = Window.partitionBy(*keys, _SEGMENT).orderBy(FIRST_END)
    running_total = F.sum("step").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    last_end = F.lead(FIRST_END).over(window_spec) - windows.slide_ms
    totals_df = repartition_for_explode(deltas_df, *keys, _SEGMENT).select(
        *keys, FIRST_END, last_end.alias(LAST_END), running_total.alias("cnt")
    )
    return totals_df.filter(is_nonempty_span() & (F.col("cnt") > 0))


def sum_spans_per_window(
    spans_df: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Sum the per-span ``cnt`` by key and window."""
    if windows.tumbling:
        return (
            explode_windows(spans_df, windows)
            .groupBy(*keys, WINDOW_END)
            .agg(F.sum("cnt").alias("cnt"))
        )
    return explode_windows(
        to_disjoint_span_counts(spans_df, keys, windows), windows
    ).select(*keys, WINDOW_END, "cnt")


def sum_spans_for_windows(
    spans_df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
) -> DataFrame:
    """Like :func:`sum_spans_per_window`, but only for the keys and windows in ``targets_df``, without exploding others.

    A zero-count marker span at each target window forces a disjoint span to start there.
    """
    targets_df = targets_df.select(*keys, WINDOW_END).distinct()
    markers_df = targets_df.select(
        *keys,
        *[F.col(WINDOW_END).alias(end_col) for end_col in SPAN_COLUMNS],
        F.lit(0).alias("cnt"),
    )
    disjoint_df = to_disjoint_span_counts(
        spans_df.select(*keys, *SPAN_COLUMNS, "cnt").unionByName(markers_df),
        keys,
        windows,
    )
    return semi_join(
        disjoint_df.select(*keys, F.col(FIRST_END).alias(WINDOW_END), "cnt"),
        targets_df,
        [*keys, WINDOW_END],
    )


def count_per_window(
    df: DataFrame, keys: Sequence[str], time_ms: Column, windows: SlidingWindows
) -> DataFrame:
    """Count rows per key and window. Empty windows are omitted."""
    spans_df = count_per_span(with_window_span(df, time_ms, windows), keys)
    disjoint_df = (
        spans_df
        if windows.tumbling
        else to_disjoint_span_counts(spans_df, keys, windows)
    )
    return explode_windows(disjoint_df, windows).select(*keys, WINDOW_END, "cnt")


def count_distinct_per_window(
    df: DataFrame, column: str, time_ms: Column, windows: SlidingWindows
) -> DataFrame:
    """Compute the exact distinct count of a column's non-null values per window.

    Each span is trimmed to exclude the windows covered by the same value's previous span, so counting spans counts
    distinct values. A value has at most two spans per slide interval, regardless of its row count.
    """
    spans_df = (
        with_window_span(df.filter(F.col(column).isNotNull()), time_ms, windows)
        .select(column, *SPAN_COLUMNS)
        .distinct()
    )
    if not windows.tumbling:
        prev_last_end = F.lag(LAST_END).over(
            Window.partitionBy(column).orderBy(LAST_END, FIRST_END)
        )
        spans_df = spans_df.withColumn(
            FIRST_END, F.greatest(FIRST_END, prev_last_end + windows.slide_ms)
        ).filter(is_nonempty_span())
    return sum_spans_per_window(count_per_span(spans_df, []), [], windows)
