"""Query entry points that run the history jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.history import clicks, summaries
from eventlens.sources.tables import read_table, stream_table


def behavior_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the union of the stored clicks and the valid click lines, including duplicates."""
    stored_clicks = stream_table(spark, tables_dir, "user_behavior")
    lines = stream_table(spark, tables_dir, "behavior_lines")
    return clicks.append_click_feeds(
        stored_clicks, lines, create_scratch_dir(spark)
    ).read()


def behavior_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw click lines into the history and return one row per event."""
    history = read_table(spark, tables_dir, "user_behavior")
    lines = stream_table(spark, tables_dir, "behavior_lines")
    return (
        clicks.merge_into_history(history, lines, create_scratch_dir(spark))
        .read()
        .drop("epoch_day", "line_seq")
    )


def behavior_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the click stream, keeping the first occurrence of each click."""
    return clicks.drop_resent_clicks(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()


def item_daily_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return view, cart, favorite and purchase counts per item and day, loaded incrementally by arrival day."""
    return summaries.load_daily_item_counts(
        read_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()


def user_latest_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's click count, first event time and latest click."""
    return summaries.track_users(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()
