"""Item popularity metrics: weighted scores, per-category rankings, hourly growth and daily heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS, seconds_to_ms, utc_date
from eventlens.operators.joins import salted_join
from eventlens.operators.ranking import RANK, top_n
from eventlens.operators.rows import filter_not_null
from eventlens.operators.windows import HOURLY_WINDOWS, WINDOW_END, count_per_window
from eventlens.sources.clicks import filter_valid_views
from eventlens.sources.collection import from_collection

BEHAVIOR_WEIGHTS = (("pv", 1), ("fav", 2), ("cart", 3), ("buy", 4))
MAX_BROADCAST_WEIGHTS = 10_000


def compute_weighted_popularity(
    clicks: DataFrame, weights: Iterable[Any] = BEHAVIOR_WEIGHTS
) -> DataFrame:
    """Return each item's click count and weighted score, counting only the behaviors listed in ``weights``."""
    weights = list(weights)
    weight_lookup = from_collection(
        clicks.sparkSession, weights, "behavior string, weight bigint"
    ).drop("seq")
    counts = filter_not_null(clicks, "item_id").groupBy("item_id", "behavior").count()
    if len(weights) <= MAX_BROADCAST_WEIGHTS:
        weighted = counts.join(F.broadcast(weight_lookup), "behavior")
    else:
        weighted = salted_join(counts, weight_lookup, ["behavior"])
    score = F.sum(F.col("count") * F.col("weight"))
    return weighted.groupBy("item_id").agg(
        F.sum("count").alias("event_count"), score.alias("score")
    )


def rank_within_categories(clicks: DataFrame, top: int = 5) -> DataFrame:
    """Rank the most viewed items per category and day, with each item's share of that group's views."""
    group_keys = ["event_date", "category_id"]
    views = filter_valid_views(clicks, "item_id", "category_id", "epoch_s").withColumn(
        "event_date", utc_date(seconds_to_ms())
    )
    ranked = top_n(
        views.groupBy(*group_keys, "item_id").agg(F.count("*").alias("cnt")),
        group_keys,
        "cnt",
        "item_id",
        top,
    )
    view_share = F.col("cnt") / F.col("count")
    return ranked.join(views.groupBy(*group_keys).count(), group_keys).select(
        *group_keys, RANK, "item_id", "cnt", view_share.alias("view_share")
    )


def rank_by_growth(clicks: DataFrame, top: int = 5) -> DataFrame:
    """Rank items by their hour-over-hour increase in views. Each item has at most one row per hour to sort."""
    hourly_counts = count_per_window(
        filter_valid_views(clicks, "item_id"),
        ["item_id"],
        seconds_to_ms(),
        HOURLY_WINDOWS,
    )
    window_spec = Window.partitionBy("item_id").orderBy(WINDOW_END)
    is_consecutive = F.lag(WINDOW_END).over(window_spec) == F.col(WINDOW_END) - HOUR_MS
    lagged_counts = hourly_counts.withColumn(
        "prev_cnt", F.when(is_consecutive, F.lag("cnt").over(window_spec)).otherwise(0)
    )
    trending = lagged_counts.withColumn(
        "gain", F.col("cnt") - F.col("prev_cnt")
    ).filter(F.col("gain") > 0)
    ranked = top_n(trending, [WINDOW_END], "gain", "item_id", top)
    return ranked.select(WINDOW_END, RANK, "item_id", "cnt", "prev_cnt", "gain")


def find_daily_heavy_hitters(
    clicks: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find items with at least ``min_share`` of a day's views, using one fixed-size frequent-items sketch per day.

    Estimation error is below ``max_error`` times the day's views, and no item below ``min_share - max_error`` is returned.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total. Size it to use half of the error budget.
    num_counters = math.ceil(7 / max_error)
    threshold = min_share - max_error / 2
    k = min(num_counters, math.ceil(1 / (min_share - max_error)))
    top_k = F.call_function(
        "approx_top_k", F.col("item_id"), F.lit(k), F.lit(num_counters)
    )
    views_by_day = filter_valid_views(clicks, "item_id", "epoch_s").groupBy(
        utc_date(seconds_to_ms()).alias("event_date")
    )
    daily_top_k = views_by_day.agg(
        top_k.alias("heaviest"), F.count("*").alias("day_views")
    )
    estimates = daily_top_k.select(
        "event_date",
        F.inline("heaviest").alias("item_id", "views_estimate"),
        "day_views",
    )
    return estimates.filter(F.col("views_estimate") >= threshold * F.col("day_views"))
