"""Registry of jobs, which persist their outputs, and queries, which run over a directory of tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventlens import plans
from eventlens.plans.feed_health import arrivals
from eventlens.plans.history import clicks, summaries
from eventlens.plans.ingest import line_feeds, topics
from eventlens.plans.items import backfill
from eventlens.plans.items import live as items
from eventlens.plans.marketing import ads, campaigns
from eventlens.plans.pages import live as pages
from eventlens.plans.risk import accounts, orders, payments
from eventlens.plans.sensors import alerts, arrival_windows, event_windows
from eventlens.plans.students import classes, wall_clock
from eventlens.plans.text import words
from eventlens.plans.traffic import live as traffic
from eventlens.plans.traffic import sessions, sketches
from eventlens.streaming.export import export_text

Query = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Input:
    """A job input: the feed that defines its schema, its supported formats, and whether it is read as a stream."""

    feed: str
    formats: tuple[str, ...] = ("parquet",)
    streamed: bool = field(default=True, kw_only=True)

    @property
    def stored(self) -> Input:
        return Input(self.feed, self.formats, streamed=False)


class Job:
    """A function taking inputs, an ``output`` directory and keyword options, with one :class:`Input` per input."""

    def __init__(self, function: Callable[..., Any], **inputs: Input):
        self.function = function
        self.inputs = inputs
        self.streamed = any(source.streamed for source in inputs.values())


CLICK_LINES = Input("behavior_lines", ("text", "parquet"))
LOG_LINES = Input("access_log", ("text", "parquet"))
TEXT_LINES = Input("text_lines", ("text", "parquet"))
SENSOR_MESSAGES = Input("sensor_messages", ("kafka", "parquet"))
CLICKS = Input("user_behavior")
CAMPAIGN_EVENTS = Input("marketing_events")
SENSOR_READINGS = Input("sensor_readings")
STUDENTS = Input("students")
AD_CLICKS = Input("ad_click_log")
ORDER_EVENTS = Input("order_log")

JOBS: Mapping[str, Job] = {
    "hot-items": Job(items.publish_hot_items, lines=CLICK_LINES),
    "hot-items-unordered": Job(items.append_hot_items, clicks=CLICKS),
    "hot-item-changes": Job(items.publish_hot_item_changes, clicks=CLICKS),
    "hot-item-reports": Job(backfill.write_ranking_reports, clicks=CLICKS.stored),
    "hot-item-repair": Job(backfill.repair_hot_items, clicks=CLICKS.stored),
    "hot-pages": Job(pages.publish_hot_pages, lines=LOG_LINES),
    "hot-page-board": Job(pages.publish_live_board, lines=LOG_LINES),
    "late-requests": Job(pages.collect_late_requests, lines=LOG_LINES),
    "page-count-revisions": Job(pages.publish_count_revisions, lines=LOG_LINES),
    "page-views": Job(traffic.count_page_views, lines=CLICK_LINES),
    "page-view-reports": Job(traffic.report_page_views, clicks=CLICKS),
    "visitors": Job(traffic.count_visitors, lines=CLICK_LINES),
    "visitors-unordered": Job(traffic.append_visitor_counts, clicks=CLICKS),
    "bitmap-visitors": Job(traffic.count_visitors_in_bitmap, lines=CLICK_LINES),
    "running-visitors": Job(traffic.trace_visitor_count, clicks=CLICKS),
    "user-sessions": Job(sessions.track_user_sessions, clicks=CLICKS),
    "visitor-sketches": Job(sketches.write_visitor_sketches, clicks=CLICKS.stored),
    "visitor-filter": Job(sketches.write_visitor_filter, clicks=CLICKS.stored),
    "channel-counts": Job(campaigns.count_by_channel, events=CAMPAIGN_EVENTS),
    "export-campaign-events": Job(export_text, rows=CAMPAIGN_EVENTS),
    "province-counts": Job(ads.count_by_province, ad_clicks=AD_CLICKS),
    "ad-blacklist": Job(ads.blacklist_clickers, ad_clicks=AD_CLICKS),
    "sensor-stats": Job(
        event_windows.publish_window_stats,
        readings=Input("sensor_readings", ("parquet", "text")),
    ),
    "sensor-aggregates": Job(
        event_windows.publish_window_aggregates, readings=SENSOR_READINGS
    ),
    "sensor-medians": Job(
        event_windows.publish_window_results, readings=SENSOR_READINGS
    ),
    "sensor-recent-stats": Job(
        arrival_windows.track_recent_stats, readings=SENSOR_READINGS
    ),
    "sensor-connections": Job(
        arrival_windows.track_connections, readings=SENSOR_READINGS
    ),
    "sensor-count-windows": Job(
        arrival_windows.summarize_count_windows, readings=SENSOR_READINGS
    ),
    "sensor-jumps": Job(alerts.alert_on_jumps, readings=SENSOR_READINGS),
    "sensor-silence": Job(alerts.alert_on_silence, readings=SENSOR_READINGS),
    "load-clicks": Job(line_feeds.load_clicks, lines=CLICK_LINES),
    "load-requests": Job(line_feeds.load_requests, lines=LOG_LINES),
    "validate-lines": Job(
        line_feeds.validate_line_feeds,
        click_lines=CLICK_LINES.stored,
        log_lines=LOG_LINES.stored,
    ),
    "load-sensor-topic": Job(topics.load_sensor_topic, messages=SENSOR_MESSAGES),
    "tail-topic": Job(topics.tail_topic, messages=SENSOR_MESSAGES),
    "union-click-feeds": Job(
        clicks.append_click_feeds, clicks=CLICKS, lines=Input("behavior_lines")
    ),
    "merge-history": Job(
        clicks.merge_into_history, history=CLICKS.stored, lines=CLICK_LINES
    ),
    "drop-resent-clicks": Job(clicks.drop_resent_clicks, clicks=CLICKS),
    "daily-item-counts": Job(summaries.load_daily_item_counts, clicks=CLICKS.stored),
    "user-state": Job(summaries.track_users, clicks=CLICKS),
    "feed-throughput": Job(arrivals.track_throughput, clicks=CLICKS),
    "word-count": Job(words.count_words, lines=TEXT_LINES.stored),
    "running-word-count": Job(words.trace_word_counts, lines=TEXT_LINES),
    "student-slices": Job(classes.write_slices, students=STUDENTS.stored),
    "rolling-age": Job(classes.trace_age_extreme, students=STUDENTS),
    "rolling-grade": Job(classes.trace_class_fold, students=STUDENTS),
    "class-activity": Job(wall_clock.track_class_activity, students=STUDENTS),
    "failed-logins": Job(accounts.alert_on_failed_logins, logins=Input("login_log")),
    "order-timeouts": Job(orders.track_order_payments, order_events=ORDER_EVENTS),
    "reconcile-payments": Job(
        payments.reconcile_payments,
        order_events=ORDER_EVENTS,
        receipts=Input("receipt_log"),
    ),
}


def queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` module in each ``plans`` subpackage, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{plans.__name__}.{module_info.name}.queries"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    registry[name] = function
    return registry
