"""Processing-time windows for a stream that has no event timestamps."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_ms
from eventlens.operators.measures import (
    combine,
    select_measure_inputs,
    row_count,
    total,
)
from eventlens.operators.rows import union_by_name
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    explode_windows,
    with_window_span,
)
from eventlens.sinks.tables import KeyedTable
from eventlens.streaming.event_time import OPEN_WINDOWS_TABLE
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.sessions import SessionTable

_WINDOW_KEY = ["window_kind", "classes", "window_start_ms", WINDOW_END]
_PROCESSING_TIME_COL = "now_ms"


class ClassActivity(NamedTuple):
    """Output tables of record counts and grade totals per class, by fixed-size window and by session."""

    windows: KeyedTable
    sessions: SessionTable

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``window_kind`` set to tumbling, sliding or session."""
        return self.windows.read().union(
            self.sessions.read().select(F.lit("session"), "*")
        )


def track_class_activity(
    students: DataFrame,
    output: HadoopPath,
    *,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    gap: str = "10 minutes",
    clock: Column | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> ClassActivity:
    """Maintain record counts and grade totals per class in ``windows`` (tumbling and sliding) and ``sessions``.

    Each record gets its micro-batch timestamp, which Spark logs and reuses on replay. This timestamp never decreases,
    so state is evicted once a window has ended. ``clock`` overrides it and must provide the same guarantees.
    """
    windows_by_kind = {
        "tumbling": SlidingWindows.of(window),
        "sliding": SlidingWindows.of(window, slide),
    }
    measures = {"cnt": row_count(), "grade_total": total(F.col("grade"))}
    activity = ClassActivity(
        KeyedTable(output / "windows", _WINDOW_KEY),
        SessionTable(
            output / "sessions", ["classes"], duration_ms(gap), "ms", measures
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.pin(windows=windows_by_kind)
        activity.sessions.add(batch, F.col(_PROCESSING_TIME_COL))
        input_dfs = [
            select_measure_inputs(
                _assign_labelled_windows(batch.rows, *item), _WINDOW_KEY, measures
            )
            for item in windows_by_kind.items()
        ]
        totals_df = batch.cache(
            combine(
                union_by_name(*input_dfs, batch.carried(OPEN_WINDOWS_TABLE)),
                _WINDOW_KEY,
                measures,
            )
        )
        activity.windows.upsert(totals_df, batch.id)
        [now_ms] = batch.rows.agg(F.max(_PROCESSING_TIME_COL)).first()
        batch.carry(
            OPEN_WINDOWS_TABLE,
            (
                totals_df
                if now_ms is None
                else totals_df.filter(F.col(WINDOW_END) > now_ms)
            ),
        )

    processing_time_ms = F.unix_millis(
        F.current_timestamp() if clock is None else clock
    )
    run_stream(
        students.select(
            "classes", "grade", processing_time_ms.alias(_PROCESSING_TIME_COL)
        ),
        output,
        process_batch,
        trigger,
    )
    return activity


def _assign_labelled_windows(
    df: DataFrame, kind: str, windows: SlidingWindows
) -> DataFrame:
    windowed_df = explode_windows(
        with_window_span(df, F.col(_PROCESSING_TIME_COL), windows), windows
    )
    return windowed_df.withColumns(
        {
            "window_kind": F.lit(kind),
            "window_start_ms": F.col(WINDOW_END) - windows.size_ms,
        }
    )
