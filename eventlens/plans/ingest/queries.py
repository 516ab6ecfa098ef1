"""Query entry points that run the ingest jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.ingest import line_feeds, topics
from eventlens.sources.tables import read_table, stream_table


def ingest_user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid click lines as a typed table partitioned by day."""
    return line_feeds.load_clicks(
        stream_table(spark, tables_dir, "behavior_lines"), create_scratch_dir(spark)
    ).read()


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid access log lines as a typed table partitioned by day."""
    return line_feeds.load_requests(
        stream_table(spark, tables_dir, "access_log"), create_scratch_dir(spark)
    ).read()


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the invalid click and access log lines with their rejection reasons."""
    click_lines = read_table(spark, tables_dir, "behavior_lines")
    log_lines = read_table(spark, tables_dir, "access_log")
    return line_feeds.validate_line_feeds(
        click_lines, log_lines, create_scratch_dir(spark)
    )


def ingest_sensor_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sensor topic's valid messages as deduplicated, typed readings."""
    return topics.load_sensor_topic(
        stream_table(spark, tables_dir, "sensor_messages"), create_scratch_dir(spark)
    ).read()


def sensor_topic_live_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every delivery on the sensor topic as a text line, using stored messages to simulate a subscription."""
    return topics.tail_topic(
        stream_table(spark, tables_dir, "sensor_messages"), create_scratch_dir(spark)
    ).read()


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return missing and redelivered message counts per topic and shard."""
    return topics.audit_offsets(read_table(spark, tables_dir, "sensor_messages"))
