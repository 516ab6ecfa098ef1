"""Streaming hot page jobs: the most requested pages in ten-minute windows sliding every five seconds.

Server logs arrive out of order. A window fires when the watermark passes its end and keeps accepting requests for the
allowed lateness, each of which updates its result. A request that arrives after all of its windows have expired is
routed to a side output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_ms
from eventlens.operators.measures import row_count
from eventlens.operators.ordered import with_running_aggregates
from eventlens.operators.ranking import RANK, rank_spans, top_n
from eventlens.operators.reports import build_ranking_reports
from eventlens.operators.rows import union_by_name
from eventlens.operators.watermark import (
    FRONTIER,
    LatenessPolicy,
    restrict_to_unfired_windows,
    restrict_to_fired_windows,
)
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    sum_spans_for_windows,
    explode_windows,
    count_per_span,
)
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.sinks.text import TextSink
from eventlens.sources.access_log import REQUEST_FIELDS, is_page_view, parse_access_log
from eventlens.streaming.event_time import WindowUpdate
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.quarantine import quarantine_invalid_records

WINDOW = "10 minutes"
SLIDE = "5 seconds"
WATERMARK_DELAY = "1 second"
ALLOWED_LATENESS = "5 seconds"
TOP_N = 5
REPORT_LABELS = ("window end", "url", "views")

LATE_REQUESTS_TABLE = "late_requests"
AS_OF_COL = "as_of_ms"


def publish_hot_pages(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    delay: str = WATERMARK_DELAY,
    lateness: str = ALLOWED_LATENESS,
    top: int = TOP_N,
    labels: Sequence[str] = REPORT_LABELS,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Rank the most requested pages of each window from a stream of raw log lines.

    Each fired window's latest ranking is upserted into ``rankings``, and every ranking emitted is appended to
    ``reports`` as text. Page views too late for all of their windows go to ``late_requests``, and invalid lines to
    ``quarantine``.
    """
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay, lateness)
    rankings = KeyedTable(output / "rankings", [WINDOW_END, RANK])
    reports = TextSink(output / "reports")
    late_requests = AppendTable(output / LATE_REQUESTS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch, quarantine_invalid_records(batch), F.col("event_ms"), windows, policy
        )
        if not batch.ends_input:
            late_requests.append(_get_late_page_views(update), batch.id)
        views = update.accepted.filter(is_page_view())
        spans = update.accumulate(views, ["url"], {"cnt": row_count()})
        # Counts only increase, so upserting a revised ranking overwrites every rank of the previous one.
        ranking = batch.cache(
            update.fired_or_revised(
                rank_spans(update.fired(spans), "url", windows, top), views
            )
        )
        rankings.upsert(ranking, batch.id)
        reports.append_reports(build_ranking_reports(ranking, "url", labels), batch.id)

    run_stream(
        parse_access_log(lines), output, process_batch, trigger, waits_for_time=True
    )
    return rankings


def collect_late_requests(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    delay: str = WATERMARK_DELAY,
    lateness: str = ALLOWED_LATENESS,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append page views that are too late for all of their windows to ``late_requests``, without computing rankings."""
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay, lateness)
    late_requests = AppendTable(output / LATE_REQUESTS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        late_requests.append(
            _get_late_page_views(
                WindowUpdate(
                    batch,
                    quarantine_invalid_records(batch),
                    F.col("event_ms"),
                    windows,
                    policy,
                )
            ),
            batch.id,
        )

    run_stream(parse_access_log(lines), output, process_batch, trigger)
    return late_requests


def publish_count_revisions(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    delay: str = WATERMARK_DELAY,
    lateness: str = ALLOWED_LATENESS,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append a page's updated count to ``revisions`` for every late request accepted by an already fired window."""
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay, lateness)
    revisions = AppendTable(output / "revisions")
    page_window_keys = ["url", WINDOW_END]

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch, quarantine_invalid_records(batch), F.col("event_ms"), windows, policy
        )
        views = update.accepted.filter(is_page_view())
        spans = update.accumulate(views, ["url"], {"cnt": row_count()})
        late_views = batch.cache(restrict_to_fired_windows(views, windows))
        # A fired window only receives late updates, so subtracting this batch's late views gives the starting counts.
        baseline_spans = union_by_name(
            spans, count_per_span(late_views, ["url"]).withColumn("cnt", -F.col("cnt"))
        )
        requests = explode_windows(late_views, windows).select("seq", *page_window_keys)
        baseline_counts = sum_spans_for_windows(
            baseline_spans, requests, ["url"], windows
        )
        revisions.append(
            with_running_aggregates(
                requests,
                page_window_keys,
                ["seq"],
                {"cnt": row_count()},
                seed=baseline_counts,
            ),
            batch.id,
        )

    run_stream(
        parse_access_log(lines).drop("ip", "user_id"), output, process_batch, trigger
    )
    return revisions


def publish_live_board(
    lines: DataFrame,
    output: HadoopPath,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    delay: str = WATERMARK_DELAY,
    lateness: str = ALLOWED_LATENESS,
    refresh: str = "1 second",
    top: int = TOP_N,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append every intermediate hot page ranking to ``board``.

    A window is ranked when it fires, and again each time the watermark passes the end of a ``refresh`` period in which
    late requests updated it. ``as_of_ms`` is the watermark that triggered a ranking, so the ranking with the greatest
    value is final.
    """
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay, lateness)
    refresh_ms = duration_ms(refresh)
    if any(
        length_ms % refresh_ms
        for length_ms in (windows.size_ms, windows.slide_ms, policy.allowed_ms)
    ):
        raise ValueError(
            "the window, the slide and the lateness must be multiples of the refresh period"
        )
    board = AppendTable(output / "board")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(
            batch,
            quarantine_invalid_records(batch),
            F.col("event_ms"),
            windows,
            policy,
            tick_ms=refresh_ms,
        )
        views = update.accepted.filter(is_page_view())
        views_with_as_of = union_by_name(
            restrict_to_unfired_windows(views, windows),
            restrict_to_fired_windows(views, windows).withColumn(
                AS_OF_COL, F.col(FRONTIER) + refresh_ms
            ),
        )
        spans = update.accumulate(
            views_with_as_of, ["url", AS_OF_COL], {"cnt": row_count()}
        )
        increments = batch.cache(
            _compute_candidate_increments(update.fired(spans), windows, top)
        )
        due_refreshes = (
            increments.select(WINDOW_END, AS_OF_COL)
            .filter(F.col(AS_OF_COL).between(update.before + 1, update.after))
            .distinct()
        )
        effective_increments = (
            increments.withColumnRenamed(AS_OF_COL, "since")
            .join(due_refreshes, WINDOW_END)
            .filter(F.col("since") <= F.col(AS_OF_COL))
        )
        counts = effective_increments.groupBy(WINDOW_END, AS_OF_COL, "url").agg(
            F.sum("cnt").alias("cnt")
        )
        ranked = top_n(counts, [WINDOW_END, AS_OF_COL], "cnt", "url", top)
        board.append(ranked.select(WINDOW_END, AS_OF_COL, RANK, "url", "cnt"), batch.id)

    run_stream(
        parse_access_log(lines).drop("ip", "user_id"),
        output,
        process_batch,
        trigger,
        waits_for_time=True,
    )
    return board


def _get_late_page_views(update: WindowUpdate) -> DataFrame:
    return update.too_late.filter(is_page_view()).select("seq", *REQUEST_FIELDS)


def _compute_candidate_increments(
    spans: DataFrame, windows: SlidingWindows, top: int
) -> DataFrame:
    """Return the count increments of each candidate page per window, with the ``as_of_ms`` at which they apply.

    Only pages in the initial top N and pages with late updates can ever appear in a window's ranking.
    """
    on_time_spans = spans.filter(F.col(AS_OF_COL).isNull())
    late_increments = explode_windows(
        spans.filter(F.col(AS_OF_COL).isNotNull()), windows
    )
    initial_top_pages = rank_spans(on_time_spans, "url", windows, top).drop(RANK)
    initial_counts = initial_top_pages.unionByName(
        sum_spans_for_windows(on_time_spans, late_increments, ["url"], windows)
    ).distinct()
    return initial_counts.withColumn(AS_OF_COL, F.col(WINDOW_END)).unionByName(
        late_increments
    )
