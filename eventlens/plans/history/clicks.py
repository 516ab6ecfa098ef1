"""Jobs that union, deduplicate and upsert click feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import DAY_S, floor_div
from eventlens.operators.partitioning import union_feeds
from eventlens.operators.rows import union_by_name
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.sources.clicks import CLICK_FIELDS, parse_click_lines
from eventlens.sources.records import accepted
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.quarantine import quarantine_invalid_records

EVENT_KEY = ("epoch_day", "user_id", "item_id", "behavior", "epoch_s")


def append_stream_union(
    feeds: Mapping[str, DataFrame],
    output: HadoopPath,
    *,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append the union of several streams to the ``merged`` table. A shared checkpoint keeps the sources in sync."""
    merged_table = AppendTable(output / "merged")
    run_stream(
        union_feeds(feeds),
        output,
        lambda batch: merged_table.append(batch.rows, batch.id),
        trigger,
    )
    return merged_table


def append_click_feeds(
    clicks: DataFrame,
    lines: DataFrame,
    output: HadoopPath,
    *,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append a typed click stream and the valid records from a stream of sequence-numbered click lines to ``merged``."""
    feeds = {
        "user_behavior": clicks,
        "behavior_lines": accepted(parse_click_lines(lines)),
    }
    aligned_feeds = {
        name: df.select("seq", *CLICK_FIELDS) for name, df in feeds.items()
    }
    return append_stream_union(aligned_feeds, output, trigger=trigger)


def drop_resent_clicks(
    clicks: DataFrame, output: HadoopPath, *, trigger: Trigger = AVAILABLE_NOW
) -> AppendTable:
    """Append the first occurrence of each click to the ``clicks`` table, dropping duplicates however late they arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch, so a stateful aggregation tracks the minimum ``seq``.
    """
    table = AppendTable(output / "clicks")

    def process_batch(batch: MicroBatch) -> None:
        new_clicks = batch.rows.filter(batch.is_new(F.col("first_seq")))
        table.append(
            new_clicks.select(F.col("first_seq").alias("seq"), *CLICK_FIELDS), batch.id
        )

    seq_ranges = clicks.groupBy(*CLICK_FIELDS).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("seq")
    )
    run_stream(
        seq_ranges, output, process_batch, trigger, stateful=True, in_seq_order=True
    )
    return table


def merge_into_history(
    history: DataFrame,
    lines: DataFrame,
    output: HadoopPath,
    *,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert a stream of click lines into the ``events`` table, which is partitioned by day and seeded from ``history``.

    An event's category comes from its latest line (tracked in ``line_seq``), falling back to its latest history
    row. ``origin`` records whether the event came from the history, the feed or both.
    """
    events = KeyedTable(output / "events", EVENT_KEY, partition_by=["epoch_day"])
    if not events.batch_ids():
        snapshot = (
            _with_epoch_day(history)
            .groupBy(*EVENT_KEY)
            .agg(F.max_by("category_id", "seq").alias("category_id"))
        )
        events.upsert(
            snapshot.withColumns(
                {"origin": F.lit("history"), "line_seq": F.lit(None).cast("long")}
            ),
            0,
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming = _with_epoch_day(
            quarantine_invalid_records(batch).select(
                *CLICK_FIELDS, F.col("seq").alias("line_seq")
            )
        )
        existing = events.lookup(incoming, EVENT_KEY, before=batch.id + 1)
        merged = (
            union_by_name(incoming, existing)
            .groupBy(*EVENT_KEY)
            .agg(
                F.max_by("category_id", "line_seq").alias("category_id"),
                F.when(F.bool_or(F.col("origin") != "feed"), "both")
                .otherwise("feed")
                .alias("origin"),
                F.max("line_seq").alias("line_seq"),
            )
        )
        events.upsert(merged, batch.id + 1)

    run_stream(parse_click_lines(lines), output, process_batch, trigger)
    return events


def _with_epoch_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("epoch_day", floor_div(F.col("epoch_s"), DAY_S))
