"""Entry points that run the traffic jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.traffic import audience, live, sessions, sketches
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.microbatch import AVAILABLE_NOW_AND_FINALIZE


def hourly_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count hourly page views from a stream of raw click lines."""
    lines = stream_table(spark, tables_dir, "behavior_lines")
    return live.count_page_views(
        lines, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def hourly_pv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return hourly page view counts with their text reports."""
    clicks = stream_table(spark, tables_dir, "user_behavior")
    return live.report_page_views(
        clicks, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def hourly_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count exact hourly unique visitors from a stream of raw click lines."""
    lines = stream_table(spark, tables_dir, "behavior_lines")
    return live.count_visitors(
        lines, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def hourly_uv_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count exact unique visitors for the hourly windows closed by Spark's native watermark."""
    return live.append_visitor_counts(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    )


def hourly_uv_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate hourly unique visitors with a single-hash bitmap."""
    return live.count_visitors_in_bitmap(
        stream_table(spark, tables_dir, "behavior_lines"), create_scratch_dir(spark)
    ).read()


def running_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each hour's running bitmap visitor count, with one row per increment."""
    return live.trace_visitor_count(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each user's clicks with a ten-minute inactivity gap."""
    return sessions.track_user_sessions(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()


def sliding_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count page views and exact unique visitors in one-hour windows that slide every five minutes."""
    return audience.aggregate_sliding_traffic(
        read_table(spark, tables_dir, "user_behavior")
    )


def traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate traffic and purchases per day and category, with subtotals and a grand total."""
    return audience.rollup_by_day_and_category(
        read_table(spark, tables_dir, "user_behavior")
    )


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count new, returning and trailing-week visitors per day."""
    return audience.count_daily_active_users(
        read_table(spark, tables_dir, "user_behavior")
    )


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of first-time visitors."""
    return audience.retention(read_table(spark, tables_dir, "user_behavior"))


def bitmap_size_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount for several bitmap sizes."""
    return sketches.compare_bitmap_sizes(read_table(spark, tables_dir, "user_behavior"))


def approx_uv_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each category's unique visitors per day and overall from stored daily sketches."""
    sketches_df = sketches.write_visitor_sketches(
        read_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    )
    return sketches.estimate_rollup(sketches_df)


def seen_visitor_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag ad clickers who may have visited the shop, according to a stored Bloom filter."""
    bloom_filter_df = sketches.write_visitor_filter(
        read_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    )
    return sketches.check_clickers_against_filter(
        read_table(spark, tables_dir, "ad_click_log"), bloom_filter_df
    )
