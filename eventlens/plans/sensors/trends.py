"""Batch jobs for hourly temperature statistics and long-term sensor drift."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_S, floor_to_multiple, seconds_to_ms
from eventlens.operators.aggregates import Aggregate, aggregate_groups
from eventlens.operators.callbacks import register_pickle_by_value
from eventlens.operators.windows import (
    HOURLY_WINDOWS,
    WINDOW_END,
    SlidingWindows,
    explode_windows,
    with_window_span,
)
from eventlens.plans.sensors.temperature import filter_valid_readings

register_pickle_by_value(__name__)

# Partial aggregate of temperatures: (count, sum, min, max).
TemperatureAccumulator = tuple[int, float, float, float]


def _merge(
    one: TemperatureAccumulator, other: TemperatureAccumulator
) -> TemperatureAccumulator:
    counts, sums, minimums, maximums = zip(one, other)
    return sum(counts), sum(sums), min(minimums), max(maximums)


def _accumulate(
    summary: TemperatureAccumulator, values: np.ndarray
) -> TemperatureAccumulator:
    return _merge(
        summary,
        (len(values), float(values.sum()), float(values.min()), float(values.max())),
    )


def _finalize(summary: TemperatureAccumulator) -> TemperatureAccumulator:
    count, temperature_sum, minimum, maximum = summary
    return count, temperature_sum / count, minimum, maximum


COUNT_MEAN_AND_RANGE = Aggregate(
    start=lambda: (0, 0.0, math.inf, -math.inf),
    add=_accumulate,
    merge=_merge,
    result=_finalize,
    schema="cnt bigint, avg_temperature double, min_temperature double, max_temperature double",
)


def aggregate_temperatures(
    readings: DataFrame,
    aggregate: Aggregate = COUNT_MEAN_AND_RANGE,
    windows: SlidingWindows = HOURLY_WINDOWS,
) -> DataFrame:
    """Apply a mergeable aggregate to the temperatures of each sensor and window."""
    windowed_df = explode_windows(
        with_window_span(filter_valid_readings(readings), seconds_to_ms(), windows),
        windows,
    )
    return aggregate_groups(
        windowed_df, ["sensor_id", WINDOW_END], "temperature", aggregate
    )


def fit_drift(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line of temperature over time per sensor, returning its hourly slope and starting value.

    Squaring raw epoch seconds loses precision, so moments are computed per hour, relative to the start of that hour,
    and then pooled relative to the sensor's first reading.
    """
    second_of_hour = F.pmod("epoch_s", F.lit(HOUR_S))
    hourly_groups = filter_valid_readings(readings, "epoch_s").groupBy(
        "sensor_id", floor_to_multiple(F.col("epoch_s"), HOUR_S).alias("hour")
    )
    moments_df = hourly_groups.agg(
        F.count("*").alias("n"),
        F.min("epoch_s").alias("first_s"),
        F.avg(second_of_hour).alias("x"),
        F.avg("temperature").alias("y"),
        F.regr_sxx("temperature", second_of_hour).alias("sxx"),
        F.regr_sxy("temperature", second_of_hour).alias("sxy"),
    )
    sensor_window = Window.partitionBy("sensor_id")

    def pooled_mean(col_name: str) -> Column:
        return F.sum(F.col("n") * F.col(col_name)).over(sensor_window) / F.sum(
            "n"
        ).over(sensor_window)

    shifted_df = moments_df.withColumn(
        "x", F.col("hour") - F.min("first_s").over(sensor_window) + F.col("x")
    )
    with_means_df = shifted_df.withColumns(
        {"mean_x": pooled_mean("x"), "mean_y": pooled_mean("y")}
    )
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    slope = F.try_divide(
        F.sum(F.col("sxy") + F.col("n") * dx * dy),
        F.sum(F.col("sxx") + F.col("n") * dx * dx),
    )
    models_df = with_means_df.groupBy("sensor_id").agg(
        F.sum("n").alias("cnt"),
        F.min("first_s").alias("first_epoch_s"),
        (slope * HOUR_S).alias("drift_per_hour"),
        (F.max("mean_y") - slope * F.max("mean_x")).alias("start_temperature"),
    )
    return models_df.filter(F.col("drift_per_hour").isNotNull())
