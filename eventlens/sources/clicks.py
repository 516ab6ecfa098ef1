"""The shop's click feed: ``user_id,item_id,category_id,behavior,epoch_s`` without header or quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import parse_epoch_seconds, parse_integer
from eventlens.operators.rows import evaluate_once, filter_not_null
from eventlens.sources.records import field, with_split_fields, with_reject_reason

CLICK_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")
# How far the click feed's watermark lags behind its maximum event time.
CLICK_WATERMARK_DELAY = "200 milliseconds"

VIEW = "pv"
BUY = "buy"
# Maps each count column to the behavior it counts.
BEHAVIOR_COUNT_COLUMNS = {"views": VIEW, "carts": "cart", "favs": "fav", "buys": BUY}


def parse_click_lines(
    lines: DataFrame, keep: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Parse each ``line`` into typed columns, in batch or streaming. Values are not trimmed; extra fields are ignored.

    Validation covers all five fields, but only those in ``keep`` are returned, because jobs cache their parsed batches.
    """
    parsed_df = evaluate_once(
        with_split_fields(lines, F.col("line"), ",", len(CLICK_FIELDS)),
        {
            "user_id": parse_integer(field(1)),
            "item_id": parse_integer(field(2)),
            "category_id": parse_integer(field(3), "int").cast("bigint"),
            "behavior": field(4),
            "epoch_s": parse_epoch_seconds(field(5)),
        },
    )
    reject_rules = {
        "blank": F.trim("line") == "",
        "too_few_fields": field(5).isNull(),
        "bad_id": F.isnull("user_id") | F.isnull("item_id") | F.isnull("category_id"),
        "bad_time": F.isnull("epoch_s"),
    }
    return with_reject_reason(parsed_df, reject_rules, raw="line").drop(
        *set(CLICK_FIELDS).difference(keep)
    )


def is_view() -> Column:
    return F.col("behavior") == VIEW


def is_buy() -> Column:
    return F.col("behavior") == BUY


def count_behaviors(clicks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each of the four known behaviors per key. Keys with none of them are omitted."""
    count_exprs = [
        F.count_if(F.col("behavior") == behavior).alias(name)
        for name, behavior in BEHAVIOR_COUNT_COLUMNS.items()
    ]
    return (
        clicks_df.filter(F.col("behavior").isin(*BEHAVIOR_COUNT_COLUMNS.values()))
        .groupBy(*keys)
        .agg(*count_exprs)
    )


def filter_valid_views(clicks_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return the view events that have no nulls in ``required_cols``."""
    return filter_not_null(clicks_df.filter(is_view()), *required_cols)
