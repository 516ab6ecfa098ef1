"""User-defined stateful processing per key, with event-time timers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.callbacks import register_pickle_by_value

register_pickle_by_value(__name__)

_WATERMARK_COL = "_clock"


class KeyedProcess(ABC):
    """Base class for per-key logic backed by Spark's state store. State and timers are checkpointed with the stream.

    ``state.setTimeoutTimestamp`` sets the key's timer, which fires once the watermark has passed it. Each callback
    invocation clears the timer, so set it again if it is still needed.
    """

    state_schema: str
    output_schema: str

    @abstractmethod
    def on_rows(
        self, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process a key's rows for one micro-batch. Rows arrive in chunks, in no particular order."""

    @abstractmethod
    def on_timer(self, key: tuple, state: GroupState) -> Iterator[pd.DataFrame]:
        """Handle a key whose timer has fired."""


def process_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    processor: KeyedProcess,
    watermark_delay: str = "0 seconds",
) -> DataFrame:
    """Apply ``processor`` to each key of a stream, for an update-mode sink. Late rows are also delivered.

    Spark drops rows whose event-time column is behind the watermark. To avoid this, the column is set to null after
    ``withWatermark`` while its watermark metadata is preserved, so timers run on event time and no row counts as late.
    """

    def dispatch(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            return processor.on_timer(key, state)
        return processor.on_rows(
            key, (chunk.drop(columns=_WATERMARK_COL) for chunk in chunks), state
        )

    watermarked_df = stream.withColumn(_WATERMARK_COL, event_time).withWatermark(
        _WATERMARK_COL, watermark_delay
    )
    null_event_time = F.nullif(F.col(_WATERMARK_COL), F.col(_WATERMARK_COL)).alias(
        _WATERMARK_COL, metadata=watermarked_df.schema[_WATERMARK_COL].metadata
    )
    return (
        watermarked_df.select(*stream.columns, null_event_time)
        .groupBy(*keys)
        .applyInPandasWithState(
            dispatch,
            processor.output_schema,
            processor.state_schema,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
