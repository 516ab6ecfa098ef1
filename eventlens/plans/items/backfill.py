"""Batch hot item rankings and backfills over the stored click history, including late-arriving clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath, materialize, releasing_scratch
from eventlens.functions.time import seconds_to_ms
from eventlens.operators.changelog import compute_changelog
from eventlens.operators.ranking import RANK, rank_spans
from eventlens.operators.reports import build_ranking_reports
from eventlens.operators.shortlist import TopNCandidates
from eventlens.operators.watermark import FRONTIER, LatenessPolicy, with_open_span
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    count_per_window,
    is_nonempty_span,
    count_per_span,
    with_window_span,
)
from eventlens.plans.items.live import REPORT_LABELS, SLIDE, TOP_N, WINDOW
from eventlens.sinks.tables import AppendTable, KeyedTable, write_once
from eventlens.sinks.text import TextSink
from eventlens.sources.clicks import CLICK_WATERMARK_DELAY, is_view, filter_valid_views
from eventlens.sources.views import register_temp_view, run_sql_on_view

HOT_WINDOWS = SlidingWindows.of(WINDOW, SLIDE)
RANKING_KEY = (WINDOW_END, RANK)
CLICKS_VIEW = "item_clicks"

# Each pane adds its views to an item's count when it ends and subtracts them one window later. A running sum of these
# deltas is several times cheaper than window(ts, size, slide), which duplicates every view into its twelve windows.
# An item outranked by :top others over the same window range cannot rank in any of those windows, so only the remaining
# candidates are exploded into windows and sorted. Their number is bounded by the time range, not by item cardinality.
RANK_HOT_ITEMS = f"""
WITH panes AS (
    SELECT item_id, unix_millis(window.end) AS end_ms, count(*) AS views
    FROM {CLICKS_VIEW}
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY item_id, window(ts, '{SLIDE}')
    DISTRIBUTE BY item_id
), steps AS (
    SELECT item_id, stack(2, end_ms, views, end_ms + {HOT_WINDOWS.size_ms}, -views) AS (from_ms, step) FROM panes
), levels AS (
    SELECT item_id, from_ms, lead(from_ms) OVER in_order AS until_ms, sum(step) OVER in_order AS cnt
    FROM steps
    WINDOW in_order AS (PARTITION BY item_id ORDER BY from_ms)
), contenders AS (
    SELECT *, row_number() OVER (PARTITION BY from_ms, until_ms ORDER BY cnt DESC, item_id) AS place
    FROM levels
    WHERE cnt > 0 AND from_ms < until_ms
), counts AS (
    SELECT item_id, cnt, explode(sequence(from_ms, until_ms - 1, {HOT_WINDOWS.slide_ms})) AS window_end_ms
    FROM contenders
    WHERE place <= :top
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM counts
)
SELECT * FROM ranked WHERE row_num <= :top
"""


def count_item_views(
    clicks: DataFrame, windows: SlidingWindows = HOT_WINDOWS
) -> DataFrame:
    """Count views per item and window."""
    return count_per_window(
        filter_valid_views(clicks, "item_id"), ["item_id"], seconds_to_ms(), windows
    )


def rank_items(
    clicks: DataFrame, windows: SlidingWindows = HOT_WINDOWS, top: int = TOP_N
) -> DataFrame:
    """Rank the most viewed items in each window, including late views."""
    spans = with_window_span(
        filter_valid_views(clicks, "item_id"), seconds_to_ms(), windows
    )
    return rank_spans(count_per_span(spans, ["item_id"]), "item_id", windows, top)


def rank_items_as_live(
    clicks: DataFrame,
    windows: SlidingWindows = HOT_WINDOWS,
    top: int = TOP_N,
    delay: str = CLICK_WATERMARK_DELAY,
) -> DataFrame:
    """Reproduce the streaming job's rankings, which exclude views that arrived after their window closed."""
    watermarked, _ = with_open_span(
        clicks, seconds_to_ms(), windows, LatenessPolicy.of(delay)
    )
    spans = filter_valid_views(watermarked, "item_id").filter(is_nonempty_span())
    return rank_spans(count_per_span(spans, ["item_id"]), "item_id", windows, top)


def rank_items_in_sql(clicks: DataFrame, top: int = TOP_N) -> DataFrame:
    """Compute ``rank_items`` as one SQL statement over the ``item_clicks`` view, which stays registered for analysts."""
    return run_sql_on_view(
        RANK_HOT_ITEMS,
        CLICKS_VIEW,
        register_temp_view(clicks, CLICKS_VIEW, ["item_id", "behavior"]),
        top=top,
    )


def write_ranking_reports(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    top: int = TOP_N,
    labels: Sequence[str] = REPORT_LABELS,
) -> DataFrame:
    """Write each window's ranking as a text block to the ``blocks`` table and, in window order, to ``reports``.

    ``labels`` are the display labels for the window, item and count.
    """
    reports = write_once(
        build_ranking_reports(rank_items(clicks, top=top), "item_id", labels),
        output / "blocks",
    )
    TextSink(output / "reports").append_reports(reports, batch_id=0)
    return reports


def repair_hot_items(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    live: DataFrame | None = None,
    top: int = TOP_N,
) -> DataFrame:
    """Backfill the streaming hot item rankings with late-arriving clicks and log the changes to ``corrections``.

    The ``rankings`` table is seeded from the ``live`` rankings, which are recomputed from the clicks if not provided.
    Each run applies corrections for the clicks that have arrived since the previous run.
    """
    rankings_table = KeyedTable(output / "rankings", RANKING_KEY)
    with releasing_scratch():
        pruned_clicks = materialize(prune_clicks_for_ranking(clicks, top))
        if not rankings_table.batch_ids():
            rankings_table.upsert(
                rank_items_as_live(pruned_clicks, top=top) if live is None else live,
                batch_id=0,
            )
        return correct_rankings(
            pruned_clicks, rankings_table, AppendTable(output / "corrections"), top
        )


def prune_clicks_for_ranking(clicks: DataFrame, top: int = TOP_N) -> DataFrame:
    """Drop clicks that affect neither the streaming nor the batch rankings, to avoid shuffling long-tail items.

    Keep the views of top-N candidates, plus clicks of any behavior that may close a window.
    """
    columns = ["seq", "item_id", "behavior", "epoch_s"]
    time_ms = seconds_to_ms()
    frontier_ms = F.col(FRONTIER)
    watermarked, _ = with_open_span(
        clicks.select(*columns),
        time_ms,
        HOT_WINDOWS,
        LatenessPolicy.of(CLICK_WATERMARK_DELAY),
    )
    candidates = TopNCandidates(
        filter_valid_views(watermarked, "item_id"),
        "item_id",
        time_ms,
        HOT_WINDOWS,
        top,
        time_ms >= frontier_ms,
    )
    may_close_window = time_ms >= HOT_WINDOWS.first_end(frontier_ms)
    flagged = candidates.mark(watermarked, "may_rank")
    return flagged.filter((is_view() & F.col("may_rank")) | may_close_window).select(
        *columns
    )


def correct_rankings(
    clicks: DataFrame, rankings_table: KeyedTable, log: AppendTable, top: int = TOP_N
) -> DataFrame:
    """Reconcile the published rankings with the full click history and return the corrections.

    Corrections are logged before they are applied, so the next run completes an interrupted one. The result is
    empty if the rankings are already correct.
    """
    batch_id = max(rankings_table.batch_ids()) + 1
    log.append(
        compute_changelog(rankings_table.read(), rank_items(clicks, top=top)), batch_id
    )
    corrections = log.read(batch_id)
    rankings_table.apply(corrections, batch_id)
    return corrections


def find_ranking_streaks(
    rankings: DataFrame, windows: SlidingWindows = HOT_WINDOWS
) -> DataFrame:
    """Find the runs of consecutive windows in which each item was ranked. An item has at most one row per window."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy("item_id").orderBy(WINDOW_END))
        .cast("long")
    )
    return (
        rankings.withColumn("streak", F.col(WINDOW_END) - row_number * windows.slide_ms)
        .groupBy("item_id", "streak")
        .agg(
            F.min(WINDOW_END).alias("first_end_ms"),
            F.max(WINDOW_END).alias("last_end_ms"),
            F.count("*").alias("window_count"),
            F.min(RANK).alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )
