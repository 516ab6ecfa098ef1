"""Shared helpers for the feed parsers.

A parser keeps every record, adds its typed columns and sets ``reason`` to the reject reason, or to null if the record
is valid. A single pass over the text therefore produces both the valid and the quarantined records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import evaluate_once

REASON_COL = "reason"
FIELDS_COL = "_fields"


def with_split_fields(
    df: DataFrame, text: Column, separator: str, num_fields: int
) -> DataFrame:
    """Split ``text`` into an array column of its first ``num_fields`` fields, followed by any unsplit remainder."""
    return evaluate_once(df, {FIELDS_COL: F.split(text, separator, num_fields + 1)})


def field(position: int) -> Column:
    """Return the field at a 1-based position, or null if the record has too few fields."""
    return F.get(FIELDS_COL, position - 1)


def with_reject_reason(
    df: DataFrame, reject_rules: dict[str, Column], raw: str
) -> DataFrame:
    """Set ``reason`` to the name of the first matching rule.

    The ``raw`` column is retained on invalid records for debugging and set to null on valid ones.
    """
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in reject_rules.items()]
    )
    return (
        df.withColumn(REASON_COL, reason)
        .withColumn(raw, F.when(F.col(REASON_COL).isNotNull(), F.col(raw)))
        .drop(FIELDS_COL)
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col(REASON_COL).isNull()).drop(REASON_COL)


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col(REASON_COL).isNotNull())
