"""Parsers for ``sensor_id,epoch_s,temperature`` sensor readings from text files or Kafka messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import parse_decimal, parse_epoch_seconds
from eventlens.operators.rows import evaluate_once
from eventlens.sources.records import field, with_split_fields, with_reject_reason

READING_FIELDS = ("sensor_id", "epoch_s", "temperature")


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into three typed columns, in batch or streaming.

    A line can represent any typed reading: empty fields parse as null, and NaN and infinity are valid temperatures.
    """
    parsed_df = _parse_reading_fields(
        lines, F.col("line"), F.nullif(field(1), F.lit("")), field(3).try_cast("double")
    )
    reject_rules = {
        "blank": F.trim("line") == "",
        "too_few_fields": field(3).isNull(),
        "bad_time": F.isnull("epoch_s") & (field(2) != ""),
        "bad_temperature": F.isnull("temperature") & (field(3) != ""),
    }
    return with_reject_reason(parsed_df, reject_rules, raw="line")


def parse_sensor_payloads(messages_df: DataFrame) -> DataFrame:
    """Parse each message's UTF-8 ``payload``, which must contain an ID, a timestamp and a plain decimal temperature."""
    text = F.col("payload").cast("string")
    reject_rules = {
        "no_payload": text.isNull(),
        "not_utf8": ~F.is_valid_utf8(text),
        "too_few_fields": field(3).isNull(),
        "empty_id": F.col("sensor_id") == "",
        "bad_time": F.isnull("epoch_s"),
        "bad_temperature": F.isnull("temperature"),
    }
    return with_reject_reason(
        _parse_reading_fields(messages_df, text, field(1), parse_decimal(field(3))),
        reject_rules,
        raw="payload",
    )


def _parse_reading_fields(
    df: DataFrame, text: Column, sensor_id: Column, temperature: Column
) -> DataFrame:
    return evaluate_once(
        with_split_fields(df, text, ",", len(READING_FIELDS)),
        {
            "sensor_id": sensor_id,
            "epoch_s": parse_epoch_seconds(field(2)),
            "temperature": temperature,
        },
    )
