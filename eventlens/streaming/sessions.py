"""Incremental sessionization that handles arbitrarily late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import DAY_MS
from eventlens.operators.measures import Measures
from eventlens.operators.sessions import FIRST_TIME, LAST_TIME, sessionize
from eventlens.sinks.intervals import IntervalTable
from eventlens.streaming.microbatch import MicroBatch

_DAY_LENGTH_BY_UNIT = {"ms": DAY_MS, "us": 1000 * DAY_MS}


class SessionTable(IntervalTable):
    """One row per key and session, from ``session_start_<unit>`` to ``session_end_<unit>`` (last event plus ``gap``).

    Spark's streaming session windows are emitted only after the watermark closes them, and drop late rows. In this
    table, open sessions are visible immediately, and a late row can extend a stored session or merge two sessions.
    """

    def __init__(
        self,
        table_dir: HadoopPath,
        keys: Sequence[str],
        gap: int,
        unit: str,
        measures: Measures,
    ):
        super().__init__(
            table_dir,
            keys,
            f"session_start_{unit}",
            f"session_end_{unit}",
            _DAY_LENGTH_BY_UNIT[unit],
        )
        self._gap = gap
        self._measures = measures

    def add(self, batch: MicroBatch, event_time: Column) -> None:
        """Merge the batch's rows into stored sessions within ``gap`` of them, writing only the sessions that change."""
        batch.pin(gap=self._gap)
        stored_df = self.touching(
            batch.rows, event_time, event_time + self._gap, before=batch.id
        )
        prior_sessions_df = None
        if stored_df is not None:
            bounds = F.col(self.start).alias(FIRST_TIME), (
                F.col(self.end) - self._gap
            ).alias(LAST_TIME)
            prior_sessions_df = batch.cache(stored_df).select(
                *self.owners, *bounds, *self._measures
            )
        merged_df = sessionize(
            batch.rows,
            self.owners,
            event_time,
            self._gap,
            self._measures,
            prior_sessions_df,
        )
        bounds = F.col(FIRST_TIME).alias(self.start), (
            F.col(LAST_TIME) + self._gap
        ).alias(self.end)
        self.replace(
            stored_df,
            merged_df.select(*self.owners, *bounds, *self._measures),
            batch.id,
        )
