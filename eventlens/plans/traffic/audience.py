"""Exact audience metrics computed in batch. Rows are deduplicated by user before each group's users are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_to_ms, utc_date
from eventlens.operators.rows import filter_not_null
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    count_per_window,
    count_distinct_per_window,
)
from eventlens.sources.clicks import is_buy, is_view, filter_valid_views

TRAILING_DAYS = 7


def aggregate_sliding_traffic(
    clicks: DataFrame, window: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Count page views and unique visitors per sliding window."""
    views_df = clicks.filter(is_view())
    windows = SlidingWindows.of(window, slide)
    pv_df = count_per_window(views_df, [], seconds_to_ms(), windows).withColumnRenamed(
        "cnt", "pv"
    )
    uv_df = count_distinct_per_window(views_df, "user_id", seconds_to_ms(), windows)
    return pv_df.join(uv_df, WINDOW_END, "left").select(
        WINDOW_END, "pv", F.zeroifnull("cnt").alias("uv")
    )


def rollup_by_day_and_category(clicks: DataFrame) -> DataFrame:
    """Count views, unique visitors, purchases and buyers per day and category, per day, per category and in total."""
    dimensions = ["event_date", "category_id"]
    events_df = filter_not_null(
        clicks.filter(is_view() | is_buy()), "category_id", "epoch_s"
    )
    per_user_df = events_df.groupBy(
        utc_date(seconds_to_ms()).alias("event_date"), "category_id", "user_id"
    ).agg(F.count_if(is_view()).alias("pv"), F.count_if(is_buy()).alias("buys"))
    grouping_sets = [
        [*group_cols, "user_id"]
        for group_cols in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    per_grain_and_user_df = per_user_df.groupingSets(
        grouping_sets, *dimensions, "user_id"
    ).agg(F.sum("pv").alias("pv"), F.sum("buys").alias("buys"))
    has_day, has_category = (F.col(col_name).isNotNull() for col_name in dimensions)
    grain = (
        F.when(has_day & has_category, "day_category")
        .when(has_day, "day")
        .when(has_category, "category")
    )
    return per_grain_and_user_df.groupBy(
        grain.otherwise("total").alias("grain"), *dimensions
    ).agg(
        F.sum("pv").alias("pv"),
        F.count(F.when(F.col("pv") > 0, F.col("user_id"))).alias("uv"),
        F.sum("buys").alias("buys"),
        F.count(F.when(F.col("buys") > 0, F.col("user_id"))).alias("buyers"),
    )


def count_daily_active_users(clicks: DataFrame) -> DataFrame:
    """Count daily active users, split into new and returning, and distinct active users over the trailing week.

    Each active day is expanded into a date range that ends before the user's next active day and spans at most a week.
    A user's ranges never overlap, so each user is counted at most once per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(TRAILING_DAYS)
    )
    is_first = F.lag("day").over(user_window).isNull()
    ranges_df = _get_active_user_days(clicks).select(
        "day", is_first.alias("is_first"), days_covered.alias("covered")
    )
    range_counts_df = ranges_df.groupBy(*ranges_df.columns).count()
    exploded_df = range_counts_df.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
    )
    active_count = F.when(F.col("later") == 0, F.col("count")).otherwise(0)
    daily_df = exploded_df.groupBy(F.date_add("day", "later").alias("event_date")).agg(
        F.sum(active_count).alias("active_users"),
        F.sum(F.when(F.col("is_first"), active_count).otherwise(0)).alias("new_users"),
        F.sum(F.when(~F.col("is_first"), active_count).otherwise(0)).alias(
            "returning_users"
        ),
        F.sum("count").alias(f"active_users_{TRAILING_DAYS}d"),
    )
    return daily_df.filter(F.col("active_users") > 0)


def retention(clicks: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by the date of their first view."""
    user_days_df = _get_active_user_days(clicks).withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
    )
    active_counts_df = user_days_df.groupBy(
        "cohort_date", F.datediff("day", "cohort_date").alias("day_offset")
    ).count()
    cohort_size = F.max("count").over(Window.partitionBy("cohort_date"))
    return active_counts_df.select(
        "cohort_date",
        "day_offset",
        cohort_size.alias("cohort_size"),
        F.col("count").alias("active_users"),
        (F.col("count") / cohort_size).alias("retention"),
    )


def _get_active_user_days(clicks: DataFrame) -> DataFrame:
    return (
        filter_valid_views(clicks, "user_id", "epoch_s")
        .select("user_id", utc_date(seconds_to_ms()).alias("day"))
        .distinct()
    )
