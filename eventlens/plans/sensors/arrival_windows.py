"""Sensor statistics windowed by arrival time or arrival order. Event time is not used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_ms
from eventlens.operators.count_windows import WINDOW_NO, CountWindows
from eventlens.operators.measures import greatest, least, row_count
from eventlens.operators.rows import filter_not_null
from eventlens.operators.windows import WINDOW_END, SlidingWindows
from eventlens.plans.sensors.temperature import (
    finite_temperature,
    mean_from_partials,
    partial_mean_measures,
)
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.streaming.keyed import update_count_windows
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import aggregate_windows, upsert_stream
from eventlens.streaming.sessions import SessionTable


def track_recent_stats(
    readings: DataFrame,
    output: HadoopPath,
    *,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    keep_for: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert each sensor's count and mean temperature per sliding arrival-time window into ``stats``.

    Windows older than ``keep_for`` are evicted from state and ignore further readings. By default none are evicted.
    """
    keyed_readings = filter_not_null(readings, "sensor_id")
    windows = SlidingWindows.of(window, slide)
    aggregates = [
        F.count("*").alias("cnt"),
        F.avg(finite_temperature()).alias("avg_temperature"),
    ]
    stats = aggregate_windows(
        keyed_readings,
        ["sensor_id"],
        F.unix_millis("arrived_at"),
        windows,
        aggregates,
        keep_for,
    )
    return upsert_stream(
        stats,
        output,
        "stats",
        ["sensor_id", WINDOW_END],
        trigger,
        windows=windows,
        keep_for=keep_for,
    )


def track_connections(
    readings: DataFrame,
    output: HadoopPath,
    *,
    gap: str = "10 minutes",
    trigger: Trigger = AVAILABLE_NOW,
) -> SessionTable:
    """Maintain each sensor's arrival-time sessions in ``sessions``. Inactivity longer than ``gap`` ends a session."""
    sessions = SessionTable(
        output / "sessions",
        ["sensor_id"],
        1000 * duration_ms(gap),
        "us",
        {"cnt": row_count()},
    )
    stream = filter_not_null(readings, "sensor_id").select("sensor_id", "arrived_at")
    run_stream(
        stream,
        output,
        lambda batch: sessions.add(batch, F.unix_micros("arrived_at")),
        trigger,
    )
    return sessions


def summarize_count_windows(
    readings: DataFrame,
    output: HadoopPath,
    *,
    size: int = 10,
    slide: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append a summary of each count window of ``size`` consecutive readings per sensor to ``summaries``.

    A new window starts every ``slide`` readings. By default the windows are tumbling.
    """
    windows = CountWindows(size, size if slide is None else slide)
    summaries = AppendTable(output / "summaries")
    min_max_measures = {
        "first_seq": least(F.col("seq")),
        "last_seq": greatest(F.col("seq")),
        "min_temperature": least(finite_temperature()),
        "max_temperature": greatest(finite_temperature()),
    }

    def process_batch(batch: MicroBatch) -> None:
        completed_windows = update_count_windows(
            batch,
            batch.rows,
            ["sensor_id"],
            windows,
            {**min_max_measures, **partial_mean_measures()},
        )
        summaries.append(
            completed_windows.select(
                "sensor_id", WINDOW_NO, *min_max_measures, mean_from_partials()
            ),
            batch.id,
        )

    stream = filter_not_null(readings, "sensor_id").select(
        "seq", "sensor_id", "temperature"
    )
    run_stream(stream, output, process_batch, trigger, in_seq_order=True)
    return summaries
