"""Sessionization: grouping each key's rows into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to_multiple
from eventlens.operators.measures import (
    Measures,
    combine,
    select_measure_inputs,
    greatest,
    least,
)

FIRST_TIME = "first_time"
LAST_TIME = "last_time"


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    gap: int,
    measures: Measures,
    prior_sessions_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session with its ``first_time``, ``last_time`` and measures.

    Consecutive rows at most ``gap`` apart, in the unit of ``event_time``, share a session. Sessions in
    ``prior_sessions_df`` are extended by new rows, and merged when a row bridges two of them.

    Rows are first pre-aggregated into time buckets of width ``gap``. Everything that starts in one bucket belongs to
    the same session, so a hot key is reduced to one row per bucket before the sort, whereas ``session_window`` would
    sort all of its rows in a single task.
    """
    measures = {
        FIRST_TIME: least(event_time),
        LAST_TIME: greatest(event_time),
        **measures,
    }
    inputs_df = select_measure_inputs(df.filter(event_time.isNotNull()), keys, measures)
    if prior_sessions_df is not None:
        inputs_df = inputs_df.unionByName(prior_sessions_df)
    buckets_df = combine(
        inputs_df,
        [*keys, floor_to_multiple(F.col(FIRST_TIME), gap).alias("_cell")],
        measures,
    )
    window_spec = Window.partitionBy(*keys).orderBy(FIRST_TIME)
    last_activity = F.max(LAST_TIME).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "_opens", F.col(FIRST_TIME) - last_activity > gap
    )
    numbered_df = flagged_df.withColumn(
        "_session", F.count_if("_opens").over(window_spec)
    )
    return combine(numbered_df, [*keys, "_session"], measures).drop("_session")
