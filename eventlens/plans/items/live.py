"""Streaming hot item rankings: the most viewed items over a one-hour window that slides every five minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import seconds_to_ms
from eventlens.operators.changelog import compute_changelog
from eventlens.operators.measures import row_count, total
from eventlens.operators.ranking import rank_spans
from eventlens.operators.reports import build_ranking_reports
from eventlens.operators.watermark import LatenessPolicy
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    sum_spans_per_window,
    count_per_span,
)
from eventlens.sinks.tables import AppendTable
from eventlens.sinks.text import TextSink
from eventlens.sources.clicks import (
    CLICK_WATERMARK_DELAY,
    is_view,
    parse_click_lines,
    filter_valid_views,
)
from eventlens.sources.views import register_temp_view, run_sql_on_view
from eventlens.streaming.event_time import WindowUpdate
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import append_rankings
from eventlens.streaming.quarantine import quarantine_invalid_records

WINDOW = "1 hour"
SLIDE = "5 minutes"
TOP_N = 5
REPORT_LABELS = ("window end", "item", "views")

CLICK_STREAM_VIEW = "click_stream"
WINDOW_COUNTS_VIEW = "item_window_counts"

RANK_WINDOW_COUNTS_SQL = f"""
SELECT item_id, window_end_ms, cnt, row_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
    FROM {WINDOW_COUNTS_VIEW}
)
WHERE row_num <= :top
"""


def publish_hot_items(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    top: int = TOP_N,
    delay: str = CLICK_WATERMARK_DELAY,
    labels: Sequence[str] = REPORT_LABELS,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Rank the most viewed items in each window from a stream of raw click lines.

    When a window closes, its ranking is appended to ``rankings`` and written as text to ``reports``, using ``labels``
    for the window, item and count. Invalid lines are written to ``quarantine``.
    """
    windows = SlidingWindows.of(window, slide)
    lateness = LatenessPolicy.of(delay)
    rankings = AppendTable(output / "rankings")
    reports = TextSink(output / "reports")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch, quarantine_invalid_records(batch), seconds_to_ms(), windows, lateness
        )
        spans = update.accumulate(
            update.accepted.filter(is_view()), ["item_id"], {"cnt": row_count()}
        )
        rankings.append(
            rank_spans(update.newly_fired(spans), "item_id", windows, top), batch.id
        )
        reports.append_reports(
            build_ranking_reports(rankings.read(batch.id), "item_id", labels), batch.id
        )

    clicks = parse_click_lines(lines, ["item_id", "behavior", "epoch_s"])
    run_stream(clicks, output, process_batch, trigger, waits_for_time=True)
    return rankings


def publish_hot_item_changes(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    top: int = TOP_N,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Publish the hot item rankings, including open windows, as a ``changelog`` of additions and retractions.

    Apply the changelog ordered by ``batch_id`` and ``is_add``, so that each batch's retractions precede its additions.

    Two temporary views are registered in the caller's session: ``click_stream``, the watermarked stream, and
    ``item_window_counts``, which holds all counts used for ranking and is refreshed after each batch.
    """
    windows = SlidingWindows.of(window, slide)
    lateness = LatenessPolicy.of(delay)
    changelog = AppendTable(output / "changelog")
    counts_table = AppendTable(output / "view_tallies")

    def refresh_counts_view() -> None:
        sum_spans_per_window(
            counts_table.read(), ["item_id"], windows
        ).createOrReplaceTempView(WINDOW_COUNTS_VIEW)

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(batch, batch.rows, seconds_to_ms(), windows, lateness)
        deltas = batch.cache(
            count_per_span(filter_valid_views(update.accepted, "item_id"), ["item_id"])
        )
        counts_table.append(deltas, batch.id)
        counts = sum_spans_per_window(
            update.accumulate(deltas, ["item_id"], {"cnt": total(F.col("cnt"))}),
            ["item_id"],
            windows,
        )
        rankings = batch.cache(
            run_sql_on_view(RANK_WINDOW_COUNTS_SQL, WINDOW_COUNTS_VIEW, counts, top=top)
        )
        changelog.append(
            compute_changelog(batch.carried("open_rankings"), rankings), batch.id
        )
        batch.carry("open_rankings", rankings.filter(F.col(WINDOW_END) > update.after))
        refresh_counts_view()

    register_temp_view(clicks, CLICK_STREAM_VIEW, ["item_id", "behavior"], delay)
    if counts_table.batches.ids():
        refresh_counts_view()
    run_stream(
        clicks.select("seq", "item_id", "behavior", "epoch_s"),
        output,
        process_batch,
        trigger,
    )
    return changelog


def append_hot_items(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    top: int = TOP_N,
    delay: str = CLICK_WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append each closed window's ranking to ``rankings`` using Spark's native watermark, for feeds with no arrival order.

    Clicks of any behavior advance the watermark. Whether a late view is counted depends on micro-batch boundaries.
    """
    masked_clicks = clicks.withColumn("item_id", F.when(is_view(), F.col("item_id")))
    return append_rankings(
        masked_clicks,
        "item_id",
        seconds_to_ms(),
        SlidingWindows.of(window, slide),
        delay,
        top,
        output,
        trigger,
    )
