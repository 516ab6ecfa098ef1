"""Tests for the hot item ranking backfill: intermediate row counts and handling of edge-case clicks."""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import Any

import pytest
from pyspark.sql import DataFrame

from eventlens.operators import joins
from eventlens.operators.ranking import rank_spans
from eventlens.plans.items import backfill
from eventlens.sinks.tables import KeyedTable
from tests.support import (
    QUERIES,
    assert_matches_sql,
    collect_sorted_rows,
    get_reference_sql,
)

NUM_ITEMS = 2000
# (item, behavior, event time) covering nulls, duplicates, ties, late views, window boundaries and a one-window gap.
EDGE_CASE_CLICKS = [
    *[
        (item, "pv", epoch_s)
        for item in range(1, 9)
        for epoch_s in (-1, 0, 3600, 76_799, 76_800)
    ],
    *[(8, "pv", 299)] * 3,
    *[
        (None, "pv", 10),
        (9, None, 10),
        (9, "pv", None),
        (9, "PV", 10),
        (9, "buy", 90_000),
        (9, "pv", 88_000),
    ],
]


def iter_plan_nodes(node: Any) -> Iterator[Any]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(index))


def collect_plan_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute the query and return the metric's value for each physical plan node named ``node_name``."""
    df.collect()
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def to_click_rows(rows: list[tuple]) -> list[tuple]:
    return [
        (seq, 1, item, 1, behavior, epoch_s, None)
        for seq, (item, behavior, epoch_s) in enumerate(rows)
    ]


def test_sql_ranking_does_not_explode_long_tail_into_windows(landing):
    landing.add(
        "user_behavior", to_click_rows([(item, "pv", 10) for item in range(NUM_ITEMS)])
    )
    ranking = backfill.rank_items_in_sql(landing.table("user_behavior"))
    assert (
        max(collect_plan_metrics(ranking, "Generate", "numOutputRows")) <= 2 * NUM_ITEMS
    )
    assert (
        assert_matches_sql(ranking, get_reference_sql("hot_items_sql"), landing.folder)
        == 12 * 5
    )


def test_sql_ranking_handles_edge_case_clicks(landing):
    landing.add("user_behavior", to_click_rows(EDGE_CASE_CLICKS))
    ranking = QUERIES["hot_items_sql"](landing.spark, str(landing.folder))
    assert (
        assert_matches_sql(ranking, get_reference_sql("hot_items_sql"), landing.folder)
        > 0
    )


@pytest.mark.parametrize("top", [0, 1, 7, 5000])
def test_sql_ranking_respects_top_n_limit(landing, top):
    landing.add("user_behavior", to_click_rows([(item, "pv", 10) for item in range(9)]))
    rank_counts = (
        backfill.rank_items_in_sql(landing.table("user_behavior"), top)
        .groupBy("row_num", "item_id")
        .count()
    )
    assert collect_sorted_rows(rank_counts) == [
        (item + 1, item, 12) for item in range(min(top, 9))
    ]


def make_top_item_views(per_item: int = 12) -> list[tuple]:
    """Generate three hours of clicks in which items 101 to 105 each get ``per_item`` views per half hour."""
    return [
        (item, "pv", epoch_s)
        for epoch_s in range(900, 10_800, 1800)
        for item in range(101, 106)
    ] * per_item


def sort_by_event_time(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: row[2])


def assert_backfill_matches_sql(landing, output) -> int:
    """Run the backfill and return the number of corrections.

    Asserts that the corrections, and the stored rankings before and after applying them, match the reference SQL.
    """
    corrections = backfill.repair_hot_items(landing.table("user_behavior"), output)
    rankings_table = KeyedTable.open(output / "rankings")
    live = rankings_table.read(before=1).selectExpr(
        "item_id", "window_end_ms", "cnt", "rank_no AS row_num"
    )
    corrected = rankings_table.read().selectExpr(
        "item_id", "cnt", "window_end_ms", "rank_no AS row_num"
    )
    assert_matches_sql(live, get_reference_sql("hot_items_changelog"), landing.folder)
    assert_matches_sql(corrected, get_reference_sql("hot_items_sql"), landing.folder)
    return assert_matches_sql(
        corrections, get_reference_sql("hot_items_late_corrections"), landing.folder
    )


def test_backfill_prunes_long_tail_from_both_rankings(landing, output, monkeypatch):
    ranked_item_counts = []

    def spy_rank_spans(spans, *args):
        ranked_item_counts.append(spans.select("item_id").distinct().count())
        return rank_spans(spans, *args)

    monkeypatch.setattr(backfill, "rank_spans", spy_rank_spans)
    long_tail = [(1000 + item, "pv", 4000 + item) for item in range(NUM_ITEMS)]
    landing.add(
        "user_behavior",
        to_click_rows(
            [*sort_by_event_time(make_top_item_views() + long_tail), (105, "pv", 5000)]
        ),
    )
    assert assert_backfill_matches_sql(landing, output) > 0
    assert len(ranked_item_counts) == 2 and max(ranked_item_counts) < NUM_ITEMS / 50
    assert backfill.repair_hot_items(landing.table("user_behavior"), output).isEmpty()


def test_backfill_does_not_prune_borderline_clicks(landing, output):
    views_across_three_half_hours = [
        (1, "pv", epoch_s) for epoch_s in (3599, 4000, 5400)
    ] * 4
    window_closing_clicks = [(2, "pv", 6601), (None, "buy", 6901), (3, "pv", 7200)]
    clicks = sort_by_event_time(
        make_top_item_views() + views_across_three_half_hours + window_closing_clicks
    )
    for closing_click in window_closing_clicks:
        clicks.insert(
            clicks.index(closing_click) + 1, (105, "pv", closing_click[2] - 10)
        )
    late_top_views = [
        (item + 100, behavior, epoch_s)
        for item, behavior, epoch_s in make_top_item_views(per_item=50)
    ]
    landing.add(
        "user_behavior", to_click_rows([*clicks, (4, "cart", 20_000), *late_top_views])
    )
    assert assert_backfill_matches_sql(landing, output) > 0


@pytest.mark.parametrize(
    "max_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_backfill_handles_edge_case_and_late_clicks_in_uneven_traffic(
    landing, output, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    rng = random.Random(7)
    event_times = [
        *range(-9000, 3000),
        *range(3000, 9000, 200),
        *range(14_000, 24_000, 2),
    ]
    views = [
        (int(rng.paretovariate(0.4)), "pv", epoch_s - rng.choice([0] * 8 + [200, 5000]))
        for epoch_s in event_times
    ]
    clicks = to_click_rows(views + EDGE_CASE_CLICKS)
    landing.add("user_behavior", clicks + clicks[::7])
    assert assert_backfill_matches_sql(landing, output) > 0
