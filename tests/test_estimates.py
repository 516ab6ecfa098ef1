"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from eventlens.operators.bloom import build_bloom_filter, probe_bloom_filter
from eventlens.plans.items.popularity import find_daily_heavy_hitters
from eventlens.plans.marketing.campaigns import estimate_audience_overlap
from eventlens.plans.spec_sql import EVENT_DATE
from eventlens.plans.traffic.sketches import estimate_visitors, write_visitor_sketches
from eventlens.sinks.tables import KeyedTable
from tests.support import QUERIES, collect_sorted_rows, run_sql

PAGE_VIEWS_SQL = f"(SELECT *, {EVENT_DATE} AS day FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL)"


@pytest.fixture(params=["large_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def collect_estimates(query_name, spark, tables_dir):
    return collect_sorted_rows(QUERIES[query_name](spark, str(tables_dir)))


def collect_exact_rows(sql, tables_dir):
    return collect_sorted_rows(run_sql(sql, tables_dir))


def test_visitor_estimates_within_error_bound(spark, tables):
    exact_rows = collect_exact_rows(
        f"""SELECT if(day IS NULL, 'total', 'day'), category_id, day, count(DISTINCT user_id) FROM {PAGE_VIEWS_SQL}
        WHERE user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY category_id, ROLLUP (day)""",
        tables,
    )
    estimates = collect_estimates("approx_uv_rollup", spark, tables)
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimates, exact_rows, strict=True
    ):
        assert group == expected_group
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_stored_sketches_estimate_visitors_for_selected_days(landing, output):
    visits = [(1, 0), (2, 0), (2, 1), (3, 1), (4, 2)]
    landing.add(
        "user_behavior",
        [(0, user, 1, 7, "pv", day * 86_400, None) for user, day in visits],
    )
    write_visitor_sketches(landing.table("user_behavior"), output)
    sketches_df = output.spark.read.parquet(f"{output}/sketches")
    assert collect_sorted_rows(
        estimate_visitors(sketches_df, [date(1970, 1, 1), date(1970, 1, 2)])
    ) == [(7, 3)]


def test_heavy_hitters_within_error_bound(spark, tables):
    exact_counts = collect_exact_rows(
        f"SELECT day, item_id, count(*) FROM {PAGE_VIEWS_SQL} WHERE item_id IS NOT NULL GROUP BY ALL",
        tables,
    )
    views_by_day = Counter()
    for day, _, views in exact_counts:
        views_by_day[day] += views
    heavy_hitters = {
        (day, item): metrics
        for day, item, *metrics in collect_estimates("approx_hot_items", spark, tables)
    }
    for day, item, views in exact_counts:
        if (day, item) in heavy_hitters:
            estimate, total_views = heavy_hitters.pop((day, item))
            assert (
                total_views == views_by_day[day]
                and views >= 0.004 * total_views
                and abs(estimate - views) <= 0.001 * total_views
            )
        else:
            assert views < 0.005 * views_by_day[day]
    assert not heavy_hitters


def test_heavy_hitters_with_more_items_than_counters(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 257 = 1 THEN -2 ELSE id END AS item_id"
    clicks_df = spark.range(400_000).selectExpr(
        "'pv' AS behavior", "0L AS epoch_s", item_expr
    )
    [(_, item_id, estimate, _)] = collect_sorted_rows(
        find_daily_heavy_hitters(clicks_df)
    )
    assert item_id == -1 and abs(estimate - 2000) <= 400


def test_delay_quantiles_within_rank_error_bound(spark, tables):
    exact_rows = collect_exact_rows(
        """SELECT (epoch_ms(arrived_at) // 3600000 + 1) * 3600000,
        list_sort(list(epoch_us(arrived_at) // 1000 - epoch_s * 1000))
        FROM user_behavior WHERE epoch_s IS NOT NULL GROUP BY 1""",
        tables,
    )
    estimates = collect_estimates("arrival_delay_quantiles", spark, tables)
    for (window_end, count, *quantiles, max_delay), (
        expected_window_end,
        delays,
    ) in zip(estimates, exact_rows, strict=True):
        assert (window_end, count, max_delay) == (
            expected_window_end,
            len(delays),
            delays[-1],
        )
        for rank, delay in zip((0.5, 0.95, 0.99), quantiles):
            assert delay in delays
            assert bisect_left(delays, delay) <= (rank + 0.002) * count + 1
            assert bisect_right(delays, delay) >= (rank - 0.002) * count - 1


def test_audience_overlap_within_error_bound(spark, tables):
    audiences = collect_exact_rows(
        """SELECT channel, list(user_id) FROM marketing_events
        WHERE behavior <> 'UNINSTALL' AND channel IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""",
        tables,
    )
    estimates = collect_estimates("approx_channel_overlap", spark, tables)
    for (*channels, approx_union, approx_overlap), (
        (channel_a, users_a),
        (channel_b, users_b),
    ) in zip(estimates, combinations(audiences, 2), strict=True):
        exact_union = len({*users_a, *users_b})
        exact_overlap = len(set(users_a) & set(users_b))
        assert (
            channels == [channel_a, channel_b] and 0 <= approx_overlap <= approx_union
        )
        assert max(
            abs(approx_union - exact_union), abs(approx_overlap - exact_overlap)
        ) <= max(2, 0.03 * exact_union)


def test_stored_sketches_merge_new_days_and_visitors_idempotently(landing, output):
    def load_visits(*visits):
        landing.add(
            "user_behavior",
            [(0, user, 1, 7, "pv", day * 86_400, None) for user, day in visits],
        )
        sketches_df = write_visitor_sketches(landing.table("user_behavior"), output)
        return (
            sketches_df.count(),
            collect_sorted_rows(estimate_visitors(sketches_df)),
            KeyedTable.open(output / "sketches").batch_ids(),
        )

    assert load_visits((1, 0), (2, 0)) == (1, [(7, 2)], [0])
    assert load_visits((3, 0), (2, 1), (4, 1)) == load_visits() == (2, [(7, 4)], [0, 1])


def test_audience_overlap_when_audiences_exceed_sketch_size(spark):
    channel_expr = "if(id < 600000, 'a', 'b') AS channel"
    user_expr = "if(id < 600000, id, id - 100000) AS user_id"
    [(_, _, approx_union, approx_overlap)] = collect_sorted_rows(
        estimate_audience_overlap(
            spark.range(10**6).selectExpr(channel_expr, user_expr, "'CLICK' behavior")
        )
    )
    assert (
        abs(approx_union - 900_000) <= 27_000
        and abs(approx_overlap - 100_000) <= 27_000
    )


def test_visitor_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    known_users = {
        user
        for (user,) in collect_exact_rows(
            "SELECT user_id FROM user_behavior WHERE behavior = 'pv'", tables
        )
    }
    click_counts = collect_exact_rows(
        "SELECT user_id, count(*) FROM ad_click_log WHERE user_id IS NOT NULL GROUP BY 1",
        tables,
    )
    probe_results = collect_estimates("seen_visitor_filter", spark, tables)
    assert [row[:2] for row in probe_results] == click_counts
    assert all(seen for user, _, seen in probe_results if user in known_users)
    unknown_user_flags = [
        seen for user, _, seen in probe_results if user not in known_users
    ]
    assert sum(unknown_user_flags) <= max(3, 0.01 * len(unknown_user_flags))


def test_bloom_filter_is_compact_and_accurate(spark):
    blocks_df = build_bloom_filter(spark.range(100_000), "id")
    assert blocks_df.count() * 512 < 24 * 100_000
    assert (
        100_000
        <= probe_bloom_filter(spark.range(300_000), "id", blocks_df, "seen")
        .filter("seen")
        .count()
        < 100_200
    )
