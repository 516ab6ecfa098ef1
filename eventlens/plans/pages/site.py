"""Batch site usage analytics. Every function takes page views with the columns seq, ip, event_ms and url."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.functions.time import SECOND_MS, duration_ms, floor_div
from eventlens.functions.urls import site_section
from eventlens.operators.callbacks import Transform
from eventlens.operators.graph import hops_from, page_rank
from eventlens.operators.joins import salted_join, shuffled
from eventlens.operators.measures import least, row_count
from eventlens.operators.sequences import moves
from eventlens.operators.sessions import FIRST_TIME, LAST_TIME, sessionize
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    count_per_window,
    explode_windows,
    with_window_span,
)
from eventlens.plans.pages.live import SLIDE, WINDOW

HOME_PAGE = "/"
SESSION_GAP = "10 minutes"


def count_page_views(
    views: DataFrame, window: str = WINDOW, slide: str = SLIDE
) -> DataFrame:
    """Count requests per page and sliding window."""
    return count_per_window(
        views, ["url"], F.col("event_ms"), SlidingWindows.of(window, slide)
    )


def aggregate_section_traffic(
    views: DataFrame, section_fn: Transform = site_section, window: str = "10 minutes"
) -> DataFrame:
    """Count views and distinct IP addresses per window and section. ``section_fn`` maps a URL to its section."""
    windows = SlidingWindows.of(window)
    windowed = explode_windows(
        with_window_span(views, F.col("event_ms"), windows), windows
    )
    return windowed.groupBy(section_fn(F.col("url")).alias("section"), WINDOW_END).agg(
        F.count("*").alias("views"), F.count_distinct("ip").alias("visitors")
    )


def aggregate_landing_pages(views: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessionize page views and aggregate visits, bounces, views and session duration by landing page."""
    measures = {
        "landing": least(F.struct("event_ms", "seq", "url")),
        "views": row_count(),
    }
    sessions = sessionize(views, ["ip"], F.col("event_ms"), duration_ms(gap), measures)
    return sessions.groupBy(F.col("landing.url").alias("landing_url")).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("views") == 1).alias("bounces"),
        F.sum("views").alias("views"),
        floor_div(F.sum(F.col(LAST_TIME) - F.col(FIRST_TIME)), SECOND_MS).alias(
            "total_seconds"
        ),
    )


def build_navigation_graph(views: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return ``source``-``target`` edges with their transition count (``moves``) and ``share`` of the source's total."""
    edges = materialize(
        _get_page_transitions(views, gap)
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )
    outgoing_totals = edges.groupBy("source").agg(F.sum("moves").alias("leaving"))
    share = F.col("moves") / F.col("leaving")
    return salted_join(edges, shuffled(outgoing_totals), ["source"]).select(
        "source", "target", "moves", share.alias("share")
    )


def compute_page_importance(views: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Compute each page's PageRank over the graph of observed page transitions."""
    return page_rank(_get_page_nodes(views), build_navigation_graph(views, gap)).toDF(
        "url", "score"
    )


def click_depth(
    views: DataFrame, home_url: str = HOME_PAGE, gap: str = SESSION_GAP
) -> DataFrame:
    """Compute each page's shortest path length from the home page over observed transitions, or null if unreachable."""
    return hops_from(
        _get_page_nodes(views), _get_page_transitions(views, gap), home_url
    ).toDF("url", "click_depth")


def _get_page_transitions(views: DataFrame, gap: str) -> DataFrame:
    return moves(views, "ip", "event_ms", "url", duration_ms(gap))


def _get_page_nodes(views: DataFrame) -> DataFrame:
    return views.select(F.col("url").alias("node")).distinct()
