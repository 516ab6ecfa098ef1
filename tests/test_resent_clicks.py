"""Tests for click deduplication: scans per batch and handling of edge-case and out-of-order rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans.history.clicks import drop_resent_clicks
from eventlens.sinks.tables import AppendTable
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    OUT_OF_ORDER_TABLE,
    FeedOrderError,
    MicroBatch,
    Trigger,
)
from tests.support import collect_sorted_rows


def view(seq: int, item: int) -> tuple:
    return (seq, 1, item, 1, "pv", 9, None)


def blank(seq: int) -> tuple:
    return (seq, *[None] * 6)


def run_click_deduplication(
    landing, output, trigger: Trigger = AVAILABLE_NOW
) -> list[tuple]:
    table = drop_resent_clicks(landing.stream("user_behavior"), output, trigger=trigger)
    return collect_sorted_rows(table.read().select("seq", "item_id"))


def test_batch_is_scanned_once_for_validation_and_once_for_write(
    landing, output, monkeypatch
):
    rows_read = landing.spark.sparkContext.accumulator(0)
    original_cache = MicroBatch.cache

    def count_row() -> bool:
        rows_read.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        MicroBatch,
        "cache",
        lambda batch, df: original_cache(batch, df).filter(count_row_udf()),
    )
    landing.add("user_behavior", [view(seq, item=seq) for seq in range(10)])
    assert len(run_click_deduplication(landing, output)) == 10
    assert rows_read.value == 2 * 10


def test_handles_nulls_duplicates_empty_batches_and_out_of_order_rows(landing, output):
    for batch in ([blank(1), blank(2), view(3, 7), view(3, 7)], [], [view(10, 7)]):
        landing.add("user_behavior", batch)
        assert run_click_deduplication(landing, output) == [(1, None), (3, 7)]

    landing.add("user_behavior", [view(5, 8), blank(11), view(12, 9)])
    with pytest.raises(
        FeedOrderError, match="starts at seq 5, but 10 was already read"
    ):
        run_click_deduplication(landing, output)
    assert run_click_deduplication(
        landing, output, Trigger(quarantine_out_of_order=True)
    ) == [(1, None), (3, 7), (12, 9)]
    assert collect_sorted_rows(
        AppendTable(output / OUT_OF_ORDER_TABLE).read().select("seq", "item_id")
    ) == [(5, 8)]
