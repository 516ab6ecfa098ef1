"""Streaming jobs for hourly page views and unique visitors. Clicks arriving after their window closes are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.hashing import BITMAP_SIZE_LOG2, bitmap_offset, bit_mask
from eventlens.functions.time import seconds_to_ms
from eventlens.operators.measures import Measure, least, row_count
from eventlens.operators.ordered import with_running_aggregates
from eventlens.operators.reports import format_report_block
from eventlens.operators.watermark import LatenessPolicy
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    sum_spans_per_window,
    explode_windows,
)
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.sinks.text import TextSink
from eventlens.sources.clicks import (
    CLICK_WATERMARK_DELAY,
    is_view,
    parse_click_lines,
    filter_valid_views,
)
from eventlens.streaming.event_time import WindowUpdate
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import append_closed_windows, count_distinct_per_window
from eventlens.streaming.quarantine import quarantine_invalid_records

WINDOW = "1 hour"

_VISIT_FIELDS = ("user_id", "behavior", "epoch_s")


def count_page_views(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Count views in a stream of raw click lines and append each window's total to ``page_views`` when it closes."""
    windows = SlidingWindows.of(window)
    lateness = LatenessPolicy.of(delay)
    totals_table = AppendTable(output / "page_views")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch, quarantine_invalid_records(batch), seconds_to_ms(), windows, lateness
        )
        spans_df = update.accumulate(
            update.accepted.filter(is_view()), [], {"cnt": row_count()}
        )
        totals_table.append(
            _count_per_window(update.newly_fired(spans_df), windows, "pv"), batch.id
        )

    run_stream(
        parse_click_lines(lines, ["behavior", "epoch_s"]),
        output,
        process_batch,
        trigger,
        waits_for_time=True,
    )
    return totals_table


def report_page_views(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    delay: str = CLICK_WATERMARK_DELAY,
    salts: int = 10,
    window_label: str = "window end",
    total_label: str = "total pv",
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Write each closed window's view count to the table ``page_views`` and as a text report to ``reports``.

    Each window is salted across ``salts`` keys so that no single task merges the partial counts of the whole cluster.
    """
    windows = SlidingWindows.of(window)
    lateness = LatenessPolicy.of(delay)
    totals_table = AppendTable(output / "page_views")
    report_sink = TextSink(output / "reports")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(batch, batch.rows, seconds_to_ms(), windows, lateness)
        salted_df = update.accepted.filter(is_view()).withColumn(
            "salt", F.pmod(F.xxhash64("seq"), F.lit(salts))
        )
        closed_df = update.newly_fired(
            update.accumulate(salted_df, ["salt"], {"cnt": row_count()})
        )
        report_text = format_report_block(
            F.format_string("%s: %d\n", F.lit(total_label), "pv"), window_label
        )
        totals_table.append(
            _count_per_window(closed_df, windows, "pv").withColumn(
                "report", report_text
            ),
            batch.id,
        )
        report_sink.append_reports(totals_table.read(batch.id), batch.id)

    stream_df = clicks.select("seq", "behavior", "epoch_s")
    run_stream(stream_df, output, process_batch, trigger, waits_for_time=True)
    return totals_table


def count_visitors(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Count exact unique visitors in raw click lines and append each window's total to ``visitors`` when it closes."""
    windows = SlidingWindows.of(window)
    lateness = LatenessPolicy.of(delay)
    totals_table = AppendTable(output / "visitors")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch, quarantine_invalid_records(batch), seconds_to_ms(), windows, lateness
        )
        visitors_df = update.accumulate(
            update.accepted.filter(is_view()), ["user_id"], {}
        )
        totals_table.append(
            _count_per_window(
                update.newly_fired(visitors_df).withColumn("cnt", F.lit(1)),
                windows,
                "uv",
            ),
            batch.id,
        )

    run_stream(
        parse_click_lines(lines, _VISIT_FIELDS),
        output,
        process_batch,
        trigger,
        waits_for_time=True,
    )
    return totals_table


def append_visitor_counts(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append each closed window's unique visitor count to ``visitors`` using Spark's native watermark.

    No ``seq`` column is required. Clicks of any type advance the watermark. Whether a late view is counted depends on
    micro-batch boundaries.
    """
    windows = SlidingWindows.of(window)
    viewers_df = clicks.withColumn("user_id", F.when(is_view(), F.col("user_id")))
    counts_df = count_distinct_per_window(
        viewers_df, "user_id", seconds_to_ms(), windows, delay
    )
    return append_closed_windows(
        counts_df.withColumnRenamed("cnt", "uv"),
        output,
        "visitors",
        trigger,
        windows=windows,
    )


def count_visitors_in_bitmap(
    lines: DataFrame,
    output: HadoopPath,
    *,
    size_log2: int = BITMAP_SIZE_LOG2,
    window: str = WINDOW,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert each window's current unique visitor count into ``visitors``, using a bitmap of ``2**size_log2`` bits.

    Users whose hashes collide are counted once. The bitmap is stored as one row per nonzero 64-bit word, so its state
    is distributed across the cluster, small while sparse, and bounded regardless of the number of users.
    """
    windows = SlidingWindows.of(window)
    lateness = LatenessPolicy.of(delay)
    totals_table = KeyedTable(output / "visitors", [WINDOW_END])
    bit_offset = bitmap_offset("user_id", size_log2)

    def process_batch(batch: MicroBatch) -> None:
        batch.pin(size_log2=size_log2)
        update = WindowUpdate(
            batch, quarantine_invalid_records(batch), seconds_to_ms(), windows, lateness
        )
        views_df = update.accepted.filter(is_view()).withColumn("offset", bit_offset)
        measures = {"bits": Measure(bit_mask(F.col("offset")), F.bit_or)}
        bitmap_df = update.accumulate(
            views_df.withColumn("word", F.shiftright("offset", 6)), ["word"], measures
        )
        totals_table.upsert(
            _count_per_window(
                bitmap_df.withColumn("cnt", F.bit_count("bits")), windows, "uv"
            ),
            batch.id,
        )

    run_stream(parse_click_lines(lines, _VISIT_FIELDS), output, process_batch, trigger)
    return totals_table


def trace_visitor_count(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    size_log2: int = BITMAP_SIZE_LOG2,
    window: str = WINDOW,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append a window's running visitor count to ``visitor_counts`` for each view that sets a new bit in its bitmap."""
    windows = SlidingWindows.of(window)
    lateness = LatenessPolicy.of(delay)
    counts_table = AppendTable(output / "visitor_counts")
    bit_offset = bitmap_offset("user_id", size_log2)

    def process_batch(batch: MicroBatch) -> None:
        batch.pin(size_log2=size_log2)
        update = WindowUpdate(batch, batch.rows, seconds_to_ms(), windows, lateness)
        views_df = filter_valid_views(update.accepted, "user_id").withColumn(
            "offset", bit_offset
        )
        bits_df = explode_windows(
            update.accumulate(views_df, ["offset"], {"seq": least(F.col("seq"))}),
            windows,
        )
        is_new = batch.is_new(F.col("seq"))
        previous_counts_df = (
            bits_df.filter(~is_new).groupBy(WINDOW_END).agg(F.count("*").alias("uv"))
        )
        new_bits_df = bits_df.filter(is_new).select("seq", WINDOW_END)
        counts_table.append(
            with_running_aggregates(
                new_bits_df,
                [WINDOW_END],
                ["seq"],
                {"uv": row_count()},
                seed=previous_counts_df,
            ),
            batch.id,
        )

    run_stream(clicks.select("seq", *_VISIT_FIELDS), output, process_batch, trigger)
    return counts_table


def _count_per_window(
    spans_df: DataFrame, windows: SlidingWindows, output_col: str
) -> DataFrame:
    return sum_spans_per_window(spans_df, [], windows).withColumnRenamed(
        "cnt", output_col
    )
