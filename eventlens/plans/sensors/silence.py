"""Detect sensors that have stopped reporting. This module runs on executors.

Readings are pre-aggregated into *bursts*: the start and end second of each run of readings with no gap over the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from eventlens.functions.time import SECOND_MS
from eventlens.operators.callbacks import register_pickle_by_value
from eventlens.streaming.native import CLOCK_SHIFT_MS
from eventlens.streaming.timers import KeyedProcess

register_pickle_by_value(__name__)

BURST_SCHEMA = "sensor_id string, first_s bigint, last_s bigint"

RAISED = "raised"
WITHDRAWN = "withdrawn"
LATE_BURST = "late_burst"


def collapse_into_bursts(readings: pd.DataFrame, limit_s: int) -> pd.DataFrame:
    """Collapse a chunk of readings into bursts, so high-volume sensors shuffle few rows to the stateful operator."""
    sorted_readings = readings.sort_values(["sensor_id", "epoch_s"])
    sensor_ids = sorted_readings["sensor_id"].to_numpy()
    times = sorted_readings["epoch_s"].to_numpy()
    is_burst_start = np.ones(len(times), dtype=bool)
    is_burst_start[1:] = (sensor_ids[1:] != sensor_ids[:-1]) | (
        np.diff(times) > limit_s
    )
    return pd.DataFrame(
        {
            "sensor_id": sensor_ids[is_burst_start],
            "first_s": times[is_burst_start],
            "last_s": times[np.roll(is_burst_start, -1)],
        }
    )


@dataclass(frozen=True)
class SilenceDetector(KeyedProcess):
    """Emits ``raised`` for each gap between bursts, and for the open gap after the last burst when its timer fires.

    State size is constant: a sensor's earliest and latest event time, plus whether it is currently silent. A burst
    within that range may fill a previously raised gap, so it is emitted as a ``late_burst`` for the downstream
    writer to correct the stored alerts.
    """

    limit_s: int

    state_schema = "earliest_s bigint, latest_s bigint, silent_now boolean"
    output_schema = "sensor_id string, news string, from_s bigint, to_s bigint"

    def on_rows(
        self, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        starts, ends, events = [], [], []
        for chunk in chunks:
            starts, ends = self._merge(
                [*starts, *chunk["first_s"]], [*ends, *chunk["last_s"]]
            )
        silent_since = None
        if state.exists:
            earliest, latest, was_silent = state.get
            silent_since = latest if was_silent else None
            events += [
                (LATE_BURST, *burst)
                for burst in zip(starts, ends)
                if burst[0] < latest and burst[1] > earliest
            ]
            starts, ends = self._merge([earliest, *starts], [latest, *ends])
        events += [(RAISED, *gap) for gap in zip(ends, starts[1:])]
        deadline_ms = CLOCK_SHIFT_MS + (ends[-1] + self.limit_s) * SECOND_MS
        is_silent = state.getCurrentWatermarkMs() > deadline_ms
        if silent_since not in (None, ends[-1]):
            events.append((WITHDRAWN, silent_since, None))
        if not is_silent:
            state.setTimeoutTimestamp(deadline_ms)
        elif silent_since != ends[-1]:
            events.append((RAISED, ends[-1], None))
        state.update((starts[0], ends[-1], is_silent))
        yield _build_alert_rows(key, events)

    def on_timer(self, key: tuple, state: GroupState) -> Iterator[pd.DataFrame]:
        earliest, latest, _ = state.get
        state.update((earliest, latest, True))
        yield _build_alert_rows(key, [(RAISED, latest, None)])

    def _merge(self, starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
        sort_order = np.argsort(starts)
        sorted_starts = np.asarray(starts)[sort_order]
        running_max_end = np.maximum.accumulate(np.asarray(ends)[sort_order])
        is_burst_start = np.concatenate(
            [[True], sorted_starts[1:] - running_max_end[:-1] > self.limit_s]
        )
        return (
            sorted_starts[is_burst_start].tolist(),
            running_max_end[np.roll(is_burst_start, -1)].tolist(),
        )


def _build_alert_rows(key: tuple, events: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        [(*key, *event) for event in events],
        columns=["sensor_id", "news", "from_s", "to_s"],
        dtype=object,
    )
