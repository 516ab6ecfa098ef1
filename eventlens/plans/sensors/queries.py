"""Entry points for the sensor queries. Each reads from a directory of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.sensors import alerts, arrival_windows, event_windows, trends
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.microbatch import AVAILABLE_NOW_AND_FINALIZE


def sensor_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's count and mean temperature per 10-second window, as emitted by the streaming job."""
    return event_windows.publish_window_stats(
        _stream_sensor_readings(spark, tables),
        create_scratch_dir(spark),
        trigger=AVAILABLE_NOW_AND_FINALIZE,
    ).read()


def sensor_window_stats_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ``sensor_window_stats`` statistics with a batch SQL query, including late readings."""
    return event_windows.compute_window_stats_in_sql(
        read_table(spark, tables, "sensor_readings")
    )


def sensor_sliding_median(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's median temperature per 10-second window (5-second slide, 1-minute allowed lateness)."""
    return event_windows.publish_window_results(
        _stream_sensor_readings(spark, tables),
        create_scratch_dir(spark),
        trigger=AVAILABLE_NOW_AND_FINALIZE,
    ).read()


def fleet_sliding_median(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sliding median across all sensors, as a baseline for spotting outliers."""
    output = create_scratch_dir(spark)
    return event_windows.publish_window_results(
        _stream_sensor_readings(spark, tables),
        output,
        keys=(),
        trigger=AVAILABLE_NOW_AND_FINALIZE,
    ).read()


def arrival_sliding_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's count and mean temperature per 10-minute arrival-time window, sliding every 5 minutes."""
    return arrival_windows.track_recent_stats(
        _stream_sensor_readings(spark, tables), create_scratch_dir(spark)
    ).read()


def arrival_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's arrival-time sessions."""
    return arrival_windows.track_connections(
        _stream_sensor_readings(spark, tables), create_scratch_dir(spark)
    ).read()


def sensor_count_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's mean temperature per tumbling window of ten readings."""
    summaries = arrival_windows.summarize_count_windows(
        _stream_sensor_readings(spark, tables), create_scratch_dir(spark)
    )
    return summaries.read().drop("min_temperature", "max_temperature")


def sensor_sliding_count_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor's min, max and mean temperature per window of ten readings, sliding every five readings."""
    summaries = arrival_windows.summarize_count_windows(
        _stream_sensor_readings(spark, tables), create_scratch_dir(spark), slide=5
    )
    return summaries.read().drop("first_seq")


def sensor_jump_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings that differ by more than ten degrees from their sensor's previous reading."""
    return alerts.alert_on_jumps(
        _stream_sensor_readings(spark, tables), create_scratch_dir(spark)
    ).read()


def sensor_silence_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gaps longer than one minute in each sensor's readings."""
    return alerts.alert_on_silence(
        _stream_sensor_readings(spark, tables), create_scratch_dir(spark)
    ).read()


def sensor_mergeable_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's hourly count, mean and range with a user-defined aggregate."""
    return trends.aggregate_temperatures(read_table(spark, tables, "sensor_readings"))


def sensor_drift_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a trend line for each sensor."""
    return trends.fit_drift(read_table(spark, tables, "sensor_readings"))


def _stream_sensor_readings(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "sensor_readings")
