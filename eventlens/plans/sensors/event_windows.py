"""Temperature statistics over event-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.folders import HadoopPath
from eventlens.functions.time import seconds_to_ms
from eventlens.operators.aggregates import Aggregate
from eventlens.operators.changelog import to_changelog
from eventlens.operators.measures import row_count
from eventlens.operators.rows import filter_not_null
from eventlens.operators.watermark import LatenessPolicy
from eventlens.operators.window_functions import (
    COPIES,
    WindowFunction,
    apply_to_spans,
    exact_median,
)
from eventlens.operators.windows import WINDOW_END, SlidingWindows, explode_windows
from eventlens.plans.sensors.temperature import (
    mean_from_partials,
    partial_mean_measures,
    filter_valid_readings,
)
from eventlens.plans.sensors.trends import COUNT_MEAN_AND_RANGE
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.sources.records import accepted
from eventlens.sources.sensors import READING_FIELDS, parse_sensor_lines
from eventlens.sources.views import register_temp_view, run_sql_on_view
from eventlens.streaming.event_time import WindowUpdate
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.quarantine import quarantine_invalid_records

WINDOW = "10 seconds"
WATERMARK_DELAY = "2 seconds"
READINGS_VIEW = "sensor_feed"
MEDIAN_AGGREGATE = exact_median("temperature", "median_temperature")

WINDOW_STATS_SQL = f"""
SELECT sensor_id, unix_millis(window.end) AS window_end_ms, count(*) AS cnt,
       avg(temperature) FILTER (WHERE abs(temperature) < double('Infinity')) AS avg_temperature
FROM {READINGS_VIEW}
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, window(ts, :window)
"""


def publish_window_stats(
    readings: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append each sensor's count and mean temperature to ``stats`` and ``changelog`` when a window closes.

    The input is either typed readings or raw ``id,seconds,temperature`` lines; invalid lines are written to
    ``quarantine``. The stream is also registered as the temporary view ``sensor_feed``.
    """
    windows = SlidingWindows.of(window)
    policy = LatenessPolicy.of(delay)
    stats = AppendTable(output / "stats")
    changelog = AppendTable(output / "changelog")
    is_raw_input = "line" in readings.columns

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch,
            quarantine_invalid_records(batch) if is_raw_input else batch.rows,
            seconds_to_ms(),
            windows,
            policy,
        )
        measures = {"cnt": row_count(), **partial_mean_measures()}
        spans = update.accumulate(
            filter_not_null(update.accepted, "sensor_id"), ["sensor_id"], measures
        )
        closed_windows = explode_windows(update.newly_fired(spans), windows).select(
            "sensor_id", WINDOW_END, "cnt", mean_from_partials()
        )
        stats.append(closed_windows, batch.id)
        changelog.append(to_changelog(closed_windows), batch.id)

    stream = (
        parse_sensor_lines(readings)
        if is_raw_input
        else readings.select("seq", *READING_FIELDS)
    )
    register_temp_view(
        accepted(stream) if is_raw_input else stream,
        READINGS_VIEW,
        ["sensor_id", "temperature"],
        delay,
    )
    run_stream(stream, output, process_batch, trigger, waits_for_time=True)
    return stats


def compute_window_stats_in_sql(
    readings: DataFrame, window: str = WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute the window statistics in SQL. Batch input counts every reading; a stream uses Spark's native watermark."""
    view = register_temp_view(
        readings, READINGS_VIEW, ["sensor_id", "temperature"], delay
    )
    return run_sql_on_view(WINDOW_STATS_SQL, READINGS_VIEW, view, window=window)


def publish_window_aggregates(
    readings: DataFrame,
    output: HadoopPath,
    *,
    aggregate: Aggregate = COUNT_MEAN_AND_RANGE,
    window: str = "1 hour",
    slide: str | None = None,
    delay: str = WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append a mergeable aggregate of each sensor's temperatures to ``aggregates`` when a window closes.

    The default aggregate computes count, mean and range. Accumulators of open windows persist across restarts.
    """
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay)
    results = AppendTable(output / "aggregates")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(batch, batch.rows, seconds_to_ms(), windows, policy)
        results.append(
            update.aggregate(
                filter_valid_readings(update.accepted),
                ["sensor_id"],
                "temperature",
                aggregate,
            ),
            batch.id,
        )

    run_stream(
        readings.select("seq", *READING_FIELDS),
        output,
        process_batch,
        trigger,
        waits_for_time=True,
    )
    return results


def publish_window_results(
    readings: DataFrame,
    output: HadoopPath,
    *,
    function: WindowFunction = MEDIAN_AGGREGATE,
    keys: Sequence[str] = ("sensor_id",),
    window: str = WINDOW,
    slide: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    lateness: str = "1 minute",
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Apply ``function`` (the median by default) to each sliding window's temperatures and upsert into ``results``.

    With empty ``keys``, each window covers all sensors. A fired window is recomputed for every batch that adds
    readings within the allowed lateness. Readings too late for all of their windows are written to ``late_readings``.
    """
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay, lateness)
    results = KeyedTable(output / "results", [*keys, WINDOW_END])
    late_readings = AppendTable(output / "late_readings")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(batch, batch.rows, seconds_to_ms(), windows, policy)
        if not batch.ends_input:
            late_readings.append(
                filter_valid_readings(update.too_late).select("seq", *READING_FIELDS),
                batch.id,
            )
        valid_readings = filter_valid_readings(update.accepted)
        value_counts = update.accumulate(
            valid_readings, [*keys, "temperature"], {COPIES: row_count()}
        )
        window_results = apply_to_spans(
            update.fired(value_counts), keys, windows, function
        )
        results.upsert(
            update.fired_or_revised(window_results, valid_readings, keys), batch.id
        )

    stream = readings.select("seq", *READING_FIELDS)
    run_stream(stream, output, process_batch, trigger, waits_for_time=True)
    return results
