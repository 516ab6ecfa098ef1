"""Event-time windowing across micro-batches, using a per-row watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.aggregates import (
    Aggregate,
    accumulate_groups,
    finalize_accumulators,
    merge_accumulators,
)
from eventlens.operators.measures import Measures, combine, select_measure_inputs
from eventlens.operators.rows import union_by_name
from eventlens.operators.watermark import (
    MAX_TIME_MS,
    MIN_TIME_MS,
    FRONTIER,
    LatenessPolicy,
    restrict_to_fired_windows,
    with_open_span,
)
from eventlens.operators.windows import (
    SPAN_COLUMNS,
    WINDOW_END,
    SlidingWindows,
    clip,
    explode_windows,
    is_nonempty_span,
)
from eventlens.streaming.microbatch import MicroBatch

OPEN_WINDOWS_TABLE = "open_windows"


class WindowUpdate:
    """Applies one micro-batch to a job's event-time windows.

    ``events`` must include every row that advances the watermark, so filter ``accepted`` and ``too_late`` rather than
    the input. Events must have a higher ``seq`` than those of earlier batches. The watermark frontier advances from
    ``before`` to ``after``; windows that end at or before it have fired.
    """

    def __init__(
        self,
        batch: MicroBatch,
        events: DataFrame,
        event_time_ms: Column,
        windows: SlidingWindows,
        lateness: LatenessPolicy,
        tick_ms: int = 0,
    ):
        batch.pin(windows=windows, lateness=lateness, tick_ms=tick_ms)
        self.batch = batch
        self.windows = windows
        self.lateness = lateness
        self.before = batch.progress.get(FRONTIER, MIN_TIME_MS)
        events = batch.without_out_of_order(events)
        spans_df, frontier_ms = with_open_span(
            events,
            event_time_ms,
            windows,
            lateness,
            self.before,
            tick_ms,
            batch.check_order,
        )
        self.after = batch.progress[FRONTIER] = (
            MAX_TIME_MS if batch.ends_input else frontier_ms
        )
        self.accepted = spans_df.filter(is_nonempty_span())
        self.too_late = spans_df.filter(~is_nonempty_span())

    def accumulate(
        self, df: DataFrame, keys: Sequence[str], measures: Measures
    ) -> DataFrame:
        """Add accepted rows to the open windows, and return the measures per key and span.

        Only windows that can still change are saved for the next batch, so expired windows are evicted from state.
        """
        self.batch.pin(keys=list(keys))
        group_cols = [*keys, *SPAN_COLUMNS]
        partials_df = union_by_name(
            select_measure_inputs(df, group_cols, measures),
            self.batch.carried(OPEN_WINDOWS_TABLE),
        )
        spans_df = combine(partials_df, group_cols, measures)
        if not self.batch.ends_input:
            spans_df = self.batch.cache(spans_df)
            self.batch.carry(OPEN_WINDOWS_TABLE, self.still_open(spans_df))
        return spans_df

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], value_col: str, aggregate: Aggregate
    ) -> DataFrame:
        """Add accepted rows to a user-defined aggregate, and return its result per key for the newly fired windows.

        Each value is added once, to the accumulator of its span. When a window fires, the accumulators of all spans
        that cover it are merged.
        """
        self.batch.pin(keys=list(keys), result=aggregate.schema)
        group_cols = [*keys, *SPAN_COLUMNS]
        partials_df = union_by_name(
            accumulate_groups(df, group_cols, value_col, aggregate),
            self.batch.carried(OPEN_WINDOWS_TABLE),
        )
        spans_df = self.batch.cache(
            merge_accumulators(partials_df, group_cols, aggregate)
        )
        self.batch.carry(OPEN_WINDOWS_TABLE, self.still_open(spans_df))
        return finalize_accumulators(
            explode_windows(self.newly_fired(spans_df), self.windows),
            [*keys, WINDOW_END],
            aggregate,
        )

    def newly_fired(self, spans_df: DataFrame) -> DataFrame:
        """Clip spans to the windows that fired in this batch."""
        return clip(spans_df, self.windows, after=self.before, through=self.after)

    def fired(self, spans_df: DataFrame) -> DataFrame:
        """Clip spans to the windows that fired in this batch or earlier."""
        return clip(spans_df, self.windows, through=self.after)

    def fired_or_revised(
        self, results_df: DataFrame, events_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Filter fired-window results to those that fired in this batch or were updated by late ``events_df`` rows."""
        if self.before == MIN_TIME_MS:
            return results_df
        join_keys = [*keys, WINDOW_END]
        revised_df = explode_windows(
            restrict_to_fired_windows(events_df, self.windows), self.windows
        ).select(*join_keys, F.lit(True).alias("_revised"))
        flagged_df = results_df.join(revised_df.distinct(), join_keys, "left")
        return flagged_df.filter(
            (F.col(WINDOW_END) > self.before) | F.col("_revised")
        ).select(*results_df.columns)

    def still_open(self, spans_df: DataFrame) -> DataFrame:
        """Clip spans to the windows that can still accept rows in a later batch."""
        return clip(spans_df, self.windows, after=self.after - self.lateness.allowed_ms)
