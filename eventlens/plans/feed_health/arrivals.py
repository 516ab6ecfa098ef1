"""Throughput, latency and out-of-order metrics for the click feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import (
    HOUR_MS,
    duration_ms,
    floor_to_multiple,
    seconds_to_ms,
)
from eventlens.operators.high_water import with_high_water_mark
from eventlens.operators.measures import greatest
from eventlens.operators.ordered import with_running_aggregates
from eventlens.operators.rows import filter_not_null
from eventlens.operators.watermark import MIN_TIME_MS
from eventlens.operators.windows import HOURLY_WINDOWS, WINDOW_END, SlidingWindows
from eventlens.sinks.tables import KeyedTable
from eventlens.sources.clicks import CLICK_WATERMARK_DELAY, is_view
from eventlens.streaming.microbatch import AVAILABLE_NOW, Trigger
from eventlens.streaming.native import aggregate_windows, upsert_stream

CANDIDATE_DELAYS_MS = (200, 1000, 2000, 5000, 60_000, 600_000, 3_600_000)
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def track_throughput(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    window: str = "10 minutes",
    keep_for: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert row counts per behavior and arrival-time window into the ``throughput`` table.

    Windows older than ``keep_for`` are evicted from state and ignore later rows. By default, state never expires.
    """
    windows = SlidingWindows.of(window)
    count_expr = F.count("*").alias("cnt")
    counts_df = aggregate_windows(
        clicks,
        ["behavior"],
        F.unix_millis("arrived_at"),
        windows,
        [count_expr],
        keep_for,
    )
    keys = ["behavior", WINDOW_END]
    return upsert_stream(
        counts_df,
        output,
        "throughput",
        keys,
        trigger,
        windows=windows,
        keep_for=keep_for,
    )


def trace_watermark(clicks: DataFrame, delay: str = CLICK_WATERMARK_DELAY) -> DataFrame:
    """Return the watermark at each click's arrival and how far the click lagged behind it."""
    measures = {"latest_ms": greatest(seconds_to_ms())}
    running_df = with_running_aggregates(
        clicks.select("seq", "epoch_s"), [], ["seq"], measures, inclusive=False
    )
    watermark = F.col("latest_ms") - duration_ms(delay)
    lag = watermark - seconds_to_ms()
    return running_df.select(
        "seq",
        watermark.alias("watermark_ms"),
        F.when(lag < 0, 0).otherwise(lag).alias("behind_ms"),
        F.coalesce(lag > 0, F.lit(False)).alias("is_late"),
    )


def compute_loss_by_delay(
    clicks: DataFrame, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """For each candidate watermark delay, count the views dropped as late from hourly windows and the hours affected."""
    valid_df = filter_not_null(clicks, "epoch_s").select(
        "seq", "epoch_s", is_view().alias("is_view")
    )
    # Only times at which a candidate delay closes an hourly window matter, so round down to the latest such time.
    close_times = [
        floor_to_multiple(seconds_to_ms() - (delay - 1), HOUR_MS) + (delay - 1)
        for delay in delays_ms
    ]
    high_water_df, _ = with_high_water_mark(
        valid_df, F.array_max(F.array(*close_times)), "latest_ms", MIN_TIME_MS
    )
    window_end = HOURLY_WINDOWS.first_end(seconds_to_ms())
    delay_by_col = {f"lost_{index}": delay for index, delay in enumerate(delays_ms)}
    hourly_df = (
        high_water_df.filter("is_view")
        .groupBy(window_end)
        .agg(
            F.count("*").alias("views"),
            *[
                F.count_if(F.col("latest_ms") - delay >= window_end - 1).alias(loss_col)
                for loss_col, delay in delay_by_col.items()
            ],
        )
    )
    loss_summaries = [
        F.struct(
            F.lit(delay).cast("long").alias("delay_ms"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
            F.coalesce(F.sum(loss_col), F.lit(0)).alias("lost_views"),
            F.count_if(F.col(loss_col) > 0).alias("hours_affected"),
        )
        for loss_col, delay in delay_by_col.items()
    ]
    return hourly_df.agg(F.array(*loss_summaries).alias("verdicts")).select(
        F.inline("verdicts")
    )


def compute_delay_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute median and tail click-to-arrival latency per arrival hour, with rank error at most ``1 / accuracy``."""
    arrival_ms = F.unix_millis("arrived_at")
    delay_ms = arrival_ms - seconds_to_ms()
    quantiles = F.percentile_approx(delay_ms, list(DELAY_QUANTILES.values()), accuracy)
    grouped_by_hour = filter_not_null(clicks, "epoch_s").groupBy(
        HOURLY_WINDOWS.first_end(arrival_ms).alias(WINDOW_END)
    )
    return grouped_by_hour.agg(
        F.count("*").alias("cnt"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
        F.max(delay_ms).alias("max_ms"),
    )
