"""Consume a message broker topic and audit its offsets for data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath, materialize
from eventlens.operators.ordered import PREVIOUS, with_previous
from eventlens.sinks.tables import AppendTable
from eventlens.sinks.text import TextSink
from eventlens.sources.sensors import READING_FIELDS, parse_sensor_payloads
from eventlens.streaming.export import export_text
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import deduplicate_stream
from eventlens.streaming.quarantine import quarantine_invalid_records

SENSOR_TOPIC = "sensor"

_OFFSET_KEYS = ("shard", "msg_offset")
_SEGMENT_SIZE_LOG2 = 12


def load_sensor_topic(
    messages: DataFrame,
    output: HadoopPath,
    *,
    topic: str = SENSOR_TOPIC,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Decode a topic's messages into the ``readings`` table, deduplicating redeliveries however late they arrive.

    Invalid messages are written to ``quarantine`` with their shard, offset and raw payload.
    """
    readings = AppendTable(output / "readings")

    def process_batch(batch: MicroBatch) -> None:
        valid_records = quarantine_invalid_records(
            batch, evidence=[*_OFFSET_KEYS, "payload"]
        )
        readings.append(valid_records.select(*_OFFSET_KEYS, *READING_FIELDS), batch.id)

    deduplicated = deduplicate_stream(
        messages.filter(F.col("topic") == topic).select(*_OFFSET_KEYS, "payload")
    )
    run_stream(
        parse_sensor_payloads(deduplicated),
        output,
        process_batch,
        trigger,
        stateful=True,
    )
    return readings


def tail_topic(
    messages: DataFrame,
    output: HadoopPath,
    *,
    topic: str = SENSOR_TOPIC,
    trigger: Trigger = AVAILABLE_NOW,
) -> TextSink:
    """Write the payload of every message delivered on a topic as a text line, replacing invalid UTF-8 sequences."""
    payloads = messages.filter(F.col("topic") == topic).select(
        F.make_valid_utf8(F.col("payload").cast("string"))
    )
    return export_text(payloads.toDF("value"), output, trigger=trigger)


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return the consumed offset range, redelivery count and offset gaps per topic and shard.

    Offsets are pre-aggregated into fixed-width segments, so the sort across a shard sees only one row per segment.
    """
    shard_keys = ["topic", "shard"]
    segments = messages.groupBy(
        *shard_keys, F.shiftright("msg_offset", _SEGMENT_SIZE_LOG2)
    ).agg(
        F.count("*").alias("deliveries"),
        F.sort_array(F.collect_set("msg_offset")).alias("offsets"),
    )
    gap_lengths = F.transform(
        "offsets", lambda offset, index: F.get("offsets", index + 1) - offset - 1
    )
    segment_stats = segments.withColumn(
        "holes", F.filter(gap_lengths, lambda length: length > 0)
    ).select(
        *shard_keys,
        "deliveries",
        F.array_min("offsets").alias("first_offset"),
        F.array_max("offsets").alias("last_offset"),
        F.size("offsets").alias("messages"),
        F.size("holes").alias("gaps"),
        F.array_max("holes").alias("longest_gap"),
    )
    gap_before_segment = F.coalesce(
        F.col("first_offset") - F.col(PREVIOUS)["last_offset"] - 1, F.lit(0)
    )
    return (
        with_previous(materialize(segment_stats), shard_keys, ["last_offset"])
        .groupBy(*shard_keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            (F.sum("deliveries") - F.sum("messages")).alias("redelivered"),
            (
                F.max("last_offset") - F.min("first_offset") - F.sum("messages") + 1
            ).alias("missing"),
            (F.sum("gaps") + F.count_if(gap_before_segment > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", gap_before_segment)).alias("longest_gap"),
        )
    )
