"""Alerts for sudden temperature changes and for sensors that stop reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import DAY_S, duration_s, seconds_to_ms
from eventlens.operators.changelog import IS_ADD, compute_changelog
from eventlens.operators.ordered import PREVIOUS, latest_row_measure
from eventlens.operators.rows import union_by_name, filter_not_null
from eventlens.plans.sensors.silence import (
    BURST_SCHEMA,
    LATE_BURST,
    RAISED,
    SilenceDetector,
    collapse_into_bursts,
)
from eventlens.plans.sensors.temperature import filter_valid_readings
from eventlens.sinks.intervals import IntervalTable
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.streaming.keyed import update_running_aggregates
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    pin_settings,
    run_stream,
)
from eventlens.streaming.native import to_shifted_timestamp
from eventlens.streaming.timers import process_by_key


def alert_on_jumps(
    readings: DataFrame,
    output: HadoopPath,
    *,
    degrees: float = 10.0,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append to ``alerts`` each reading that differs by more than ``degrees`` from its sensor's previous one."""
    alerts = AppendTable(output / "alerts")

    def process_batch(batch: MicroBatch) -> None:
        last_reading = latest_row_measure(["seq"], ["temperature"])
        reading_pairs = update_running_aggregates(
            batch, batch.rows, ["sensor_id"], ["seq"], last_reading, inclusive=False
        )
        prev_temperature = F.col(PREVIOUS)["temperature"]
        jumps = reading_pairs.where(
            F.abs(F.col("temperature") - prev_temperature) > degrees
        )
        alerts.append(
            jumps.select(
                "seq",
                "sensor_id",
                prev_temperature.alias("prev_temperature"),
                "temperature",
            ),
            batch.id,
        )

    run_stream(
        filter_valid_readings(readings).select("seq", "sensor_id", "temperature"),
        output,
        process_batch,
        trigger,
        in_seq_order=True,
    )
    return alerts


def alert_on_silence(
    readings: DataFrame,
    output: HadoopPath,
    *,
    limit: str = "1 minute",
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Maintain a row in ``alerts`` for each event-time gap longer than ``limit`` in a sensor's readings.

    ``resumed_epoch_s`` is set when the sensor reports again. A late reading corrects or retracts the alert.
    """
    limit_s = duration_s(limit)
    pin_settings(output, limit_s=limit_s)
    alerts = IntervalTable(
        output / "alerts", ["sensor_id"], "last_epoch_s", "resumed_epoch_s", DAY_S
    )

    def process_batch(batch: MicroBatch) -> None:
        is_late = F.col("news") == LATE_BURST
        column_mapping = {"from_s": alerts.start, "to_s": alerts.end}
        alert_changes = batch.rows.where(~is_late).withColumn(
            IS_ADD, F.col("news") == RAISED
        )
        changelog = alert_changes.withColumnsRenamed(column_mapping).select(
            IS_ADD, *alerts.keys
        )
        late_bursts = batch.rows.where(is_late).drop("news")
        if (
            affected_alerts := alerts.touching(
                late_bursts, F.col("from_s"), F.col("to_s"), before=batch.id
            )
        ) is not None:
            changelog = union_by_name(
                changelog,
                compute_changelog(
                    batch.cache(affected_alerts),
                    _find_remaining_gaps(affected_alerts, late_bursts, limit_s),
                ),
            )
        alerts.apply(changelog, batch.id)

    reading_times = filter_not_null(readings, "sensor_id", "epoch_s").select(
        "sensor_id", "epoch_s"
    )
    bursts = reading_times.mapInPandas(
        lambda chunks: (collapse_into_bursts(chunk, limit_s) for chunk in chunks),
        BURST_SCHEMA,
    )
    alert_events = process_by_key(
        bursts,
        ["sensor_id"],
        to_shifted_timestamp(seconds_to_ms("last_s")),
        SilenceDetector(limit_s),
    )
    run_stream(alert_events, output, process_batch, trigger, stateful=True)
    return alerts


def _find_remaining_gaps(
    alerts: DataFrame, late_bursts: DataFrame, limit_s: int
) -> DataFrame:
    """Subtract late bursts from the stored gaps and return the remaining intervals longer than ``limit_s``.

    Both gaps and bursts are spaced more than the limit apart, so each sensor's window partition stays small
    regardless of how often it reports.
    """
    timeline = union_by_name(
        late_bursts,
        alerts.selectExpr(
            "sensor_id",
            "last_epoch_s AS from_s",
            "last_epoch_s AS to_s",
            "resumed_epoch_s AS until_s",
        ),
        alerts.selectExpr(
            "sensor_id", "resumed_epoch_s AS from_s", "resumed_epoch_s AS to_s"
        ),
    )
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("from_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = timeline.select(
        "sensor_id",
        F.max("to_s").over(preceding_window).alias("last_epoch_s"),
        F.col("from_s").alias("resumed_epoch_s"),
        (F.col("from_s") <= F.max("until_s").over(preceding_window)).alias("in_pause"),
    )
    return gaps.where(
        F.col("in_pause") & (F.col("resumed_epoch_s") - F.col("last_epoch_s") > limit_s)
    ).drop("in_pause")
