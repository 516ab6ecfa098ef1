"""Entry points that run the feed health jobs on a directory of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.feed_health import arrivals
from eventlens.sources.tables import read_table, stream_table


def arrival_tumbling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count clicks per behavior in 10-minute tumbling windows of arrival time."""
    return arrivals.track_throughput(
        stream_table(spark, tables_dir, "user_behavior"), create_scratch_dir(spark)
    ).read()


def watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the watermark at each click's arrival."""
    return arrivals.trace_watermark(read_table(spark, tables_dir, "user_behavior"))


def watermark_delay_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the views that hourly windows would drop as late under each of seven watermark delays."""
    return arrivals.compute_loss_by_delay(
        read_table(spark, tables_dir, "user_behavior")
    )


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute median and tail delivery latency per hour."""
    return arrivals.compute_delay_quantiles(
        read_table(spark, tables_dir, "user_behavior")
    )
