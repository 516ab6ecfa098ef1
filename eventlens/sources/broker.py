"""Kafka source that returns messages with the schema of the ``sensor_messages`` table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_KAFKA_COLUMN_MAP = {
    "msg_offset": "offset",
    "topic": "topic",
    "shard": "partition",
    "msg_key": "key",
    "payload": "value",
    "appended_at": "timestamp",
}


def build_kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build the Kafka reader options for one topic. ``starting_offsets`` is ignored once a job has a checkpoint.

    ``options`` holds any additional options for Spark's Kafka source. Consumer properties, such as the group ID or
    SASL and TLS settings, need the ``kafka.`` prefix.
    """
    base_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return {**base_options, **(options or {})}


def rename_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns so that jobs see the same schema for live topics and stored messages."""
    return kafka_df.select(
        *[F.col(source).alias(target) for target, source in _KAFKA_COLUMN_MAP.items()]
    )


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream, configured by :func:`build_kafka_options`.

    Requires the ``spark-sql-kafka-0-10`` package on the cluster.
    """
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(bootstrap_servers, topic, starting_offsets, options)
    )
    return rename_kafka_columns(reader.load())
