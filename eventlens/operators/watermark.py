"""A per-row event-time watermark.

Spark's built-in watermark advances once per micro-batch, so lateness depends on batch boundaries, and late rows are
silently dropped. Here each row is compared with the maximum event time that preceded it in ``seq`` order. Lateness
then depends only on the data, so backfills, live runs and restarts give the same results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import duration_ms, floor_to_multiple
from eventlens.operators.high_water import SeqRangeValidator, with_high_water_mark
from eventlens.operators.windows import (
    FIRST_END,
    LAST_END,
    SlidingWindows,
    is_nonempty_span,
    with_window_span,
)

FRONTIER = "frontier_ms"
MIN_TIME_MS = -(2**62)
MAX_TIME_MS = 2**62


@dataclass(frozen=True)
class LatenessPolicy:
    """The watermark delay behind the maximum event time, and the allowed lateness after a window fires."""

    delay_ms: int
    allowed_ms: int = 0

    @classmethod
    def of(cls, delay: str, allowed_lateness: str = "0 seconds") -> LatenessPolicy:
        return cls(duration_ms(delay), duration_ms(allowed_lateness))


def with_open_span(
    df: DataFrame,
    time_ms: Column,
    windows: SlidingWindows,
    lateness: LatenessPolicy,
    start: int = MIN_TIME_MS,
    tick_ms: int = 0,
    check_seq_range: SeqRangeValidator | None = None,
) -> tuple[DataFrame, int]:
    """Add the frontier at arrival and the span of still-open windows to each row with a non-null event time.

    Windows that end at or before the *frontier* have fired. A window fires when the watermark reaches its last
    millisecond. The frontier advances in the largest steps that keep this exact, and by steps of at most ``tick_ms``
    if that is set. A row that is too late for all of its windows gets an empty span.

    ``start`` is the initial frontier. Returns the DataFrame and the frontier after the last row.
    """
    step_ms = math.gcd(windows.size_ms, windows.slide_ms, lateness.allowed_ms, tick_ms)
    row_frontier = floor_to_multiple(time_ms - (lateness.delay_ms - 1), step_ms)
    spans_df, final_frontier = with_high_water_mark(
        with_window_span(df, time_ms, windows),
        row_frontier,
        FRONTIER,
        start,
        check_seq_range,
    )
    first_open_end = windows.first_end(F.col(FRONTIER) - lateness.allowed_ms)
    return (
        spans_df.withColumn(FIRST_END, F.greatest(FIRST_END, first_open_end)),
        final_frontier,
    )


def restrict_to_unfired_windows(
    spans_df: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Narrow each row's open span to the windows that had not fired when it arrived."""
    return spans_df.withColumn(
        FIRST_END, F.greatest(FIRST_END, windows.first_end(F.col(FRONTIER)))
    ).filter(is_nonempty_span())


def restrict_to_fired_windows(
    spans_df: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Narrow each row's open span to the windows that had already fired, for which the row is a late update."""
    last_fired_end = windows.first_end(F.col(FRONTIER)) - windows.slide_ms
    return spans_df.withColumn(LAST_END, F.least(LAST_END, last_fired_end)).filter(
        is_nonempty_span()
    )
