"""Entry points for the page queries. Each reads from a directory of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import materialize, create_scratch_dir
from eventlens.plans.pages import live, site
from eventlens.sources.access_log import page_views
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.microbatch import AVAILABLE_NOW_AND_FINALIZE


def hot_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final top five pages by request count per 10-minute window, sliding every 5 seconds."""
    log_lines = stream_table(spark, tables, "access_log")
    return live.publish_hot_pages(
        log_lines, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def hot_pages_late_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the page views that exceeded the allowed lateness of all their windows."""
    return live.collect_late_requests(
        stream_table(spark, tables, "access_log"), create_scratch_dir(spark)
    ).read()


def page_count_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the updated page count for each late request accepted by an already fired window."""
    return live.publish_count_revisions(
        stream_table(spark, tables, "access_log"), create_scratch_dir(spark)
    ).read()


def hot_pages_live_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """Return every live ranking snapshot: one when a window fires, and one after each second with late updates."""
    log_lines = stream_table(spark, tables, "access_log")
    return live.publish_live_board(
        log_lines, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def page_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per page in 10-minute windows, sliding every 5 seconds."""
    return site.count_page_views(_read_page_views(spark, tables))


def site_section_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Count views and unique visitors per site section in 10-minute tumbling windows."""
    return site.aggregate_section_traffic(_read_page_views(spark, tables))


def landing_page_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return visits, bounces and total session duration per landing page."""
    return site.aggregate_landing_pages(_read_page_views(spark, tables))


def page_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and share of transitions between each pair of pages."""
    return site.build_navigation_graph(_materialize_page_views(spark, tables)).toDF(
        "from_url", "to_url", "moves", "move_share"
    )


def page_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's PageRank in the navigation graph."""
    return site.compute_page_importance(_materialize_page_views(spark, tables))


def page_click_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page."""
    return site.click_depth(_materialize_page_views(spark, tables))


def _read_page_views(spark: SparkSession, tables: str) -> DataFrame:
    return page_views(read_table(spark, tables, "access_log"))


def _materialize_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize the page views for jobs that scan them multiple times."""
    return materialize(_read_page_views(spark, tables))
