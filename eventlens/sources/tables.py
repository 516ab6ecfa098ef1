"""Schemas and batch and streaming readers for the feeds stored as Parquet."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# ``seq`` is a feed's arrival order; ``epoch_s`` and ``epoch_ms`` are event time.
SCHEMAS = {
    "user_behavior": "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, "
    "epoch_s bigint, arrived_at timestamp",
    "behavior_lines": "seq bigint, file_name string, line string",
    "access_log": "seq bigint, line string",
    "marketing_events": "seq bigint, user_id bigint, behavior string, channel string, epoch_ms bigint",
    "sensor_readings": "seq bigint, sensor_id string, epoch_s bigint, temperature double, arrived_at timestamp",
    "sensor_messages": "msg_offset bigint, topic string, shard int, msg_key binary, payload binary, "
    "appended_at timestamp",
    "students": "seq bigint, student_name string, age int, classes bigint, grade double",
    "text_lines": "seq bigint, line string",
    "ad_click_log": "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    "login_log": "seq bigint, user_id bigint, ip string, outcome string, epoch_s bigint",
    "order_log": "order_id bigint, event_type string, tx_id string, epoch_s bigint",
    "receipt_log": "tx_id string, pay_channel string, epoch_s bigint",
}


def read_feed(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read Parquet data using the schema of the named feed."""
    return spark.read.schema(SCHEMAS[feed_name]).parquet(path)


def stream_feed(
    spark: SparkSession, path: str, feed_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first.

    Without ``files_per_batch``, a backlog is processed as one batch, so row order across its files does not matter.
    """
    reader = spark.readStream.schema(SCHEMAS[feed_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path_to_glob(path))


def path_to_glob(path: str) -> str:
    """Return a glob that matches only ``path``. Existing globs are returned unchanged.

    The file stream source treats a plain path as a directory, whereas a glob can match a file or a directory.
    """
    if re.search(r"[*?\[{]", path):
        return path
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{name[:-1]}{{{name[-1]}}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``tables_dir``."""
    return read_feed(spark, f"{tables_dir}/{name}.parquet", name)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``tables_dir`` as a stream."""
    return stream_feed(spark, f"{tables_dir}/{name}.parquet", name)
