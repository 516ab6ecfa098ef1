"""Query entry points that run the marketing jobs on a directory of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.marketing import ads, campaigns
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.export import export_text
from eventlens.streaming.microbatch import AVAILABLE_NOW_AND_FINALIZE


def marketing_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count campaign events per channel and behavior in one-hour windows sliding every five seconds."""
    events = stream_table(spark, tables_dir, "marketing_events")
    return campaigns.count_by_channel(
        events, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def labelled_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the campaign events as labelled text lines and read them back."""
    events = read_table(spark, tables_dir, "marketing_events").drop("seq")
    return export_text(events, create_scratch_dir(spark), label="marketing").read()


def channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the users per channel at each funnel stage: click, download, install and uninstall."""
    return campaigns.build_conversion_funnel(
        read_table(spark, tables_dir, "marketing_events")
    )


def install_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each install to the channel of the user's last click in the preceding hour."""
    return campaigns.attribute_installs(
        read_table(spark, tables_dir, "marketing_events")
    )


def approx_channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the audience overlap of each pair of channels."""
    return campaigns.estimate_audience_overlap(
        read_table(spark, tables_dir, "marketing_events")
    )


def ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ad clicks per province in one-hour windows sliding every five minutes."""
    return ads.count_by_province(
        stream_table(spark, tables_dir, "ad_click_log"), create_scratch_dir(spark)
    ).read()


def ad_click_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the users who click the same ad more than 100 times in a day."""
    return ads.blacklist_clickers(
        stream_table(spark, tables_dir, "ad_click_log"), create_scratch_dir(spark)
    ).read()


def ad_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the purchases of each advertised item made within a day of the buyer clicking its ad."""
    ad_clicks = read_table(spark, tables_dir, "ad_click_log")
    clicks = read_table(spark, tables_dir, "user_behavior")
    return ads.attribute_purchases(ad_clicks, clicks)
