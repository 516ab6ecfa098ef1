"""Query entry points that run the item jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.operators.changelog import replay_changelog
from eventlens.plans.items import backfill, journeys, live, popularity
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.microbatch import AVAILABLE_NOW_AND_FINALIZE


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour window, sliding every five minutes, from streamed click lines."""
    lines = stream_table(spark, tables_dir, "behavior_lines")
    return live.publish_hot_items(
        lines, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def hot_items_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hot item rankings that result from replaying the full changelog."""
    clicks = stream_table(spark, tables_dir, "user_behavior")
    return replay_changelog(
        live.publish_hot_item_changes(clicks, create_scratch_dir(spark)).read()
    )


def hot_items_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hot item rankings for the windows closed by Spark's native watermark."""
    return live.append_hot_items(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()


def item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each item's view count per one-hour window, sliding every five minutes."""
    return backfill.count_item_views(read_table(spark, tables_dir, "user_behavior"))


def hot_items_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hot item rankings for the full history, computed with a single SQL statement."""
    return backfill.rank_items_in_sql(read_table(spark, tables_dir, "user_behavior"))


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each window's hot item ranking as a text block."""
    return backfill.write_ranking_reports(
        read_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    )


def hot_items_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the retractions and additions that correct the streaming rankings for late-arriving clicks."""
    return backfill.repair_hot_items(
        read_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    )


def hot_item_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the start, length and best rank of each item's streaks in the hot item rankings."""
    return backfill.find_ranking_streaks(
        backfill.rank_items(read_table(spark, tables_dir, "user_behavior"))
    )


def item_weighted_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each item's weighted popularity score, where a purchase has four times the weight of a view."""
    return popularity.compute_weighted_popularity(
        read_table(spark, tables_dir, "user_behavior")
    )


def hot_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most viewed items per category and day."""
    return popularity.rank_within_categories(
        read_table(spark, tables_dir, "user_behavior")
    )


def trending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five items with the largest increase in views for each hour."""
    return popularity.rank_by_growth(read_table(spark, tables_dir, "user_behavior"))


def approx_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the items with at least 0.5% of a day's views, estimated with a frequent-items sketch."""
    return popularity.find_daily_heavy_hitters(
        read_table(spark, tables_dir, "user_behavior")
    )


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of viewers, interested users and buyers per item."""
    return journeys.build_purchase_funnel(
        read_table(spark, tables_dir, "user_behavior")
    )


def item_next_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five items viewed immediately after each item, ranked by distinct visitors."""
    return journeys.rank_next_items(read_table(spark, tables_dir, "user_behavior"))


def bought_together_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the item pairs and triples frequently bought by the same user on the same day."""
    return journeys.items_bought_together(
        read_table(spark, tables_dir, "user_behavior")
    )
