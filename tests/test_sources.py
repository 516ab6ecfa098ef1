"""Tests for the text file, in-memory collection and Kafka sources."""

from __future__ import annotations

import gzip
import os
from dataclasses import dataclass
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from eventlens.operators.partitioning import union_feeds
from eventlens.session import setting
from eventlens.sources.broker import rename_kafka_columns, build_kafka_options
from eventlens.sources.collection import from_collection
from eventlens.sources.records import REASON_COL, accepted
from eventlens.sources.sensors import READING_FIELDS, parse_sensor_payloads
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.text import number_lines, read_lines
from tests.support import collect_sorted_rows


def test_lines_are_numbered_by_file_mtime_and_offset_across_splits(spark, tmp_path):
    lines_by_file = {
        "b.txt": [f"b {n}" for n in range(500)],
        "c.txt.gz": ["", "c"],
        "a.txt": [f"a {n}" for n in range(300)],
    }
    for mtime, (name, lines) in enumerate(lines_by_file.items()):
        data = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
        os.utime(tmp_path / name, (mtime, mtime))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        numbered_lines = collect_sorted_rows(
            number_lines(read_lines(spark, str(tmp_path)))
        )
    expected_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    assert numbered_lines == [
        (seq, *row) for seq, row in enumerate(expected_lines, start=1)
    ]


def test_from_collection_preserves_order_of_scalars_tuples_and_records(spark):
    @dataclass
    class Weight:
        weight: int
        behavior: str

    assert collect_sorted_rows(from_collection(spark, "cab", "letter string")) == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
    mixed_records = [("pv", 1), Weight(2, "fav"), {"weight": None, "behavior": "buy"}]
    assert collect_sorted_rows(
        from_collection(spark, mixed_records, "behavior string, weight int")
    ) == [
        (1, "pv", 1),
        (2, "fav", 2),
        (3, "buy", None),
    ]
    with pytest.raises(TypeError):
        from_collection(spark, ["one"], "n int")


def test_kafka_records_are_mapped_to_sensor_messages_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, b"p,1,2.5", "sensor", 3, 2**40, datetime.now(UTC))], kafka_schema
    )
    messages_df = rename_kafka_columns(kafka_df)
    assert messages_df.schema == StructType.fromDDL(SCHEMAS["sensor_messages"])
    readings_df = accepted(parse_sensor_payloads(messages_df)).select(
        "shard", "msg_offset", *READING_FIELDS
    )
    assert collect_sorted_rows(readings_df) == [(3, 2**40, "p", 1, 2.5)]


def test_kafka_options_default_to_latest_offset():
    expected = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor",
        "startingOffsets": "latest",
    }
    assert build_kafka_options("broker:9092", "sensor") == expected


def test_kafka_options_pass_through_consumer_options():
    options = {"kafka.group.id": "reports", "kafka.security.protocol": "SASL_SSL"}
    assert (
        build_kafka_options("broker:9092", "sensor", options=options)
        == build_kafka_options("broker:9092", "sensor") | options
    )


def test_invalid_payloads_are_tagged_with_rejection_reason(spark):
    # Synthetic payloads, each deliberately malformed.
    expected_reasons = {
        None: "no_payload",
        b"\xff,1,2": "not_utf8",
        b"p,1": "too_few_fields",
        b",1,2": "empty_id",
        b"p,-1,2": "bad_time",
        b"p,1,1e3": "bad_temperature",
    }
    parsed_df = parse_sensor_payloads(
        spark.createDataFrame(
            [(payload,) for payload in expected_reasons], "payload binary"
        )
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("payload", REASON_COL)))
        == expected_reasons
    )


def test_union_keeps_duplicates_and_rejects_schema_mismatch(spark):
    df = spark.createDataFrame([(1, "a")], "n long, s string")
    union_df = union_feeds({"x": df, "y": df.select("s", "n"), "z": df})
    assert collect_sorted_rows(union_df) == [(feed, 1, "a") for feed in "xyz"]
    with pytest.raises(TypeError, match="'y'"):
        union_feeds({"x": df, "y": df.selectExpr("int(n) AS n", "s")})
