"""Tests for the intermediate results and side outputs of the streaming jobs. All input data is synthetic."""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS
from eventlens.operators.aggregates import Aggregate
from eventlens.operators.changelog import IS_ADD
from eventlens.operators.windows import FIRST_END, WINDOW_END
from eventlens.plans.history.clicks import merge_into_history
from eventlens.plans.history.summaries import MAX_LOADS_PER_DAY, load_daily_item_counts
from eventlens.plans.ingest.topics import tail_topic
from eventlens.plans.items import backfill
from eventlens.plans.items.live import (
    CLICK_STREAM_VIEW,
    WINDOW_COUNTS_VIEW,
    append_hot_items,
    publish_hot_item_changes,
    publish_hot_items,
)
from eventlens.plans.marketing.ads import count_by_province
from eventlens.plans.pages.live import LATE_REQUESTS_TABLE, publish_hot_pages
from eventlens.plans.risk.accounts import alert_on_failed_logins
from eventlens.plans.risk.orders import track_order_payments
from eventlens.plans.risk.payments import reconcile_payments
from eventlens.plans.sensors.alerts import alert_on_silence
from eventlens.plans.sensors.event_windows import (
    publish_window_aggregates,
    publish_window_results,
    publish_window_stats,
    compute_window_stats_in_sql,
)
from eventlens.plans.students.wall_clock import track_class_activity
from eventlens.plans.text.words import trace_word_counts
from eventlens.plans.traffic.live import append_visitor_counts, count_visitors
from eventlens.sinks.tables import BATCH_ID, AppendTable, KeyedTable
from eventlens.sinks.text import TextSink
from eventlens.sources.tables import read_table, stream_feed
from eventlens.sources.text import stream_lines
from eventlens.streaming.event_time import OPEN_WINDOWS_TABLE
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    OUT_OF_ORDER_TABLE,
    AVAILABLE_NOW_AND_FINALIZE,
    FeedOrderError,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import append_closed_windows
from eventlens.streaming.quarantine import QUARANTINE_TABLE
from tests.support import QUERIES, collect_sorted_rows


def make_request_line(
    seq: int, time_of_day: str, url: str = "/talks/"
) -> tuple[int, str]:
    return seq, f"10.0.0.1 - - 01/01/1970:{time_of_day} +0000 GET {url}"


def second(time_of_day: str) -> int:
    return int(datetime.fromisoformat(f"1970-01-01T{time_of_day}Z").timestamp())


def test_closed_window_is_ranked_once_and_evicted_from_state(landing, output):
    def run_batch(*lines, trigger=AVAILABLE_NOW):
        landing.add(
            "behavior_lines", [(seq, "clicks.csv", line) for seq, line in lines]
        )
        options = {
            "window": "20 seconds",
            "slide": "10 seconds",
            "top": 1,
            "trigger": trigger,
        }
        return collect_sorted_rows(
            publish_hot_items(
                landing.stream("behavior_lines"), output, **options
            ).read()
        )

    assert run_batch((1, "1,7,1,pv,9"), (2, "1,8,1,pv,10"), (3, "oops")) == []
    assert run_batch((4, "1,7,1,pv,8"), (5, "1,9,1,buy,11"), (6, "1,7,1,pv,7")) == [
        (10_000, 1, 7, 2)
    ]
    open_windows = AppendTable(output / "_state" / OPEN_WINDOWS_TABLE).read(1)
    assert collect_sorted_rows(open_windows.select(F.min(FIRST_END))) == [(20_000,)]
    assert run_batch(trigger=AVAILABLE_NOW_AND_FINALIZE) == [
        (10_000, 1, 7, 2),
        (20_000, 1, 7, 3),
        (30_000, 1, 8, 1),
    ]

    assert collect_sorted_rows(AppendTable(output / QUARANTINE_TABLE).read()) == [
        ("clicks.csv", 3, "oops", "too_few_fields")
    ]
    assert (
        TextSink(output / "reports")
        .read()
        .where(F.col("line").startswith("No 1: item"))
        .count()
        == 3
    )
    with pytest.raises(FeedOrderError, match="ended"):
        run_batch((7, "1,7,1,pv,50"))


def test_out_of_order_batch_is_rejected(landing, output):
    landing.add("text_lines", [(5, "b")])
    landing.add("text_lines", [(4, "a")])
    lines = stream_feed(
        landing.spark,
        f"{landing.folder}/text_lines.parquet",
        "text_lines",
        files_per_batch=1,
    )
    with pytest.raises(FeedOrderError, match="seq 4"):
        trace_word_counts(lines, output)


def test_out_of_order_rows_fail_job_unless_quarantine_is_enabled(landing, output):
    def run_job(trigger):
        return collect_sorted_rows(
            count_visitors(
                landing.stream("behavior_lines"), output, trigger=trigger
            ).read()
        )

    landing.add("behavior_lines", [(5, "first.csv", "1,7,1,pv,9")])
    run_job(AVAILABLE_NOW)
    landing.add(
        "behavior_lines",
        [(4, "stray.csv", "2,7,1,pv,9"), (6, "stray.csv", "3,7,1,pv,9")],
    )
    with pytest.raises(FeedOrderError, match="seq 4"):
        run_job(AVAILABLE_NOW)
    assert run_job(Trigger(ends_input=True, quarantine_out_of_order=True)) == [
        (HOUR_MS, 2)
    ]
    quarantined = AppendTable(output / OUT_OF_ORDER_TABLE).read()
    assert collect_sorted_rows(quarantined.select("file_name", "seq", "user_id")) == [
        ("stray.csv", 4, 2)
    ]


def test_batches_do_not_modify_caller_session_conf(landing, output):
    landing.add("text_lines", [(1, "a")])
    initial_conf = landing.spark.conf.getAll
    observed_confs = []

    def record_conf(batch):
        observed_confs.append(landing.spark.conf.getAll)

    run_stream(
        landing.stream("text_lines"),
        output,
        record_conf,
        AVAILABLE_NOW_AND_FINALIZE,
        waits_for_time=True,
    )
    assert observed_confs == [initial_conf, initial_conf]


def test_state_store_job_rejects_restart_with_changed_settings(landing, output):
    landing.add("ad_click_log", [(1, 1, "north", None, 10)] * 5)
    count_by_province(landing.stream("ad_click_log"), output, slide="1 hour")
    landing.add("ad_click_log", [(1, 1, "north", None, 10)])
    with pytest.raises(ValueError, match="windows"):
        count_by_province(
            landing.stream("ad_click_log"), output, window="2 hours", slide="1 hour"
        )
    counts = count_by_province(landing.stream("ad_click_log"), output, slide="1 hour")
    assert collect_sorted_rows(counts.read()) == [("north", HOUR_MS, 6)]


def test_unordered_rankings_advance_watermark_on_any_click_and_drop_late_views(
    landing, output
):
    def run_batch(*clicks, trigger=AVAILABLE_NOW):
        landing.add(
            "user_behavior",
            [
                (0, 1, item, 1, behavior, epoch_s, None)
                for item, behavior, epoch_s in clicks
            ],
        )
        options = {
            "window": "20 seconds",
            "slide": "10 seconds",
            "top": 1,
            "trigger": trigger,
        }
        return collect_sorted_rows(
            append_hot_items(landing.stream("user_behavior"), output, **options).read()
        )

    expected = [
        (10_000, 1, 7, 1),
        (20_000, 1, 8, 2),
        (30_000, 1, 8, 2),
        (60_000, 1, 9, 1),
        (70_000, 1, 9, 1),
    ]
    assert run_batch((7, "pv", 9), (8, "pv", 15)) == expected[:1]
    assert run_batch((7, "pv", 8), (8, "pv", 11), (1, "cart", 50)) == expected[:3]
    assert (
        run_batch((8, "pv", 12), (9, "pv", 51), trigger=AVAILABLE_NOW_AND_FINALIZE)
        == expected
    )


def test_unordered_visitor_count_advances_watermark_on_any_click_and_drops_late_views(
    landing, output
):
    def run_batch(*clicks):
        landing.add(
            "user_behavior",
            [
                (0, user, 7, 1, behavior, epoch_s, None)
                for user, behavior, epoch_s in clicks
            ],
        )
        return collect_sorted_rows(
            append_visitor_counts(landing.stream("user_behavior"), output)
        )

    assert run_batch((1, "pv", 10)) == []
    assert run_batch((1, "pv", 5), (2, "pv", 5), (3, "cart", 50_000)) == [(HOUR_MS, 2)]
    assert run_batch((4, "pv", 20), (3, "cart", 90_000)) == [(HOUR_MS, 2)]


def test_csv_and_typed_sensor_readings_produce_same_stats(landing, output, tmp_path):
    readings = [
        ("p", 1, 20.0),
        ("p", 2, math.nan),
        ("p", 3, None),
        (None, 50, 1.0),
        ("p", 4, 40.0),
    ]
    landing.add(
        "sensor_readings",
        [(seq, *reading, None) for seq, reading in enumerate(readings)],
    )
    (tmp_path / "readings.csv").write_text(
        "p,1,20.0\np,2,NaN\np,3,\n,50,1.0\np,4,40.0\n"
    )
    feeds = {
        "typed": landing.stream("sensor_readings"),
        "csv": stream_lines(landing.spark, f"{tmp_path}/readings.csv"),
    }
    for name, feed in feeds.items():
        assert collect_sorted_rows(
            publish_window_stats(
                feed, output / name, trigger=AVAILABLE_NOW_AND_FINALIZE
            ).read()
        ) == [("p", 10_000, 3, 20.0)]


def test_custom_aggregate_runs_on_sliding_windows_across_restarts(landing, output):
    count_distinct = Aggregate(
        set,
        lambda acc, values: acc | set(values),
        set.union,
        lambda acc: [len(acc)],
        "n long",
    )

    def run_batch(*readings, trigger=AVAILABLE_NOW):
        landing.add(
            "sensor_readings",
            [
                (seq, "p", epoch_s, temperature, None)
                for seq, epoch_s, temperature in readings
            ],
        )
        options = {
            "aggregate": count_distinct,
            "window": "20 seconds",
            "slide": "10 seconds",
            "trigger": trigger,
        }
        results = publish_window_aggregates(
            landing.stream("sensor_readings"), output, **options
        )
        return collect_sorted_rows(results.read().drop("sensor_id"))

    assert run_batch((1, 1, 1.0), (2, 2, 2.0), (3, 11, 2.0)) == []
    assert run_batch((4, 3, 3.0), (5, 12, 4.0)) == [(10_000, 3)]
    assert run_batch((6, 4, 5.0), trigger=AVAILABLE_NOW_AND_FINALIZE) == [
        (10_000, 3),
        (20_000, 5),
        (30_000, 2),
    ]


def test_job_rejects_restart_with_changed_window(landing, output):
    landing.add("behavior_lines", [(1, "clicks.csv", "1,7,1,pv,9")])
    count_visitors(landing.stream("behavior_lines"), output)
    landing.add("behavior_lines", [(2, "clicks.csv", "2,7,1,pv,9")])
    with pytest.raises(ValueError, match="windows"):
        count_visitors(landing.stream("behavior_lines"), output, window="2 hours")
    visitors = count_visitors(
        landing.stream("behavior_lines"), output, trigger=AVAILABLE_NOW_AND_FINALIZE
    )
    assert collect_sorted_rows(visitors.read()) == [(HOUR_MS, 2)]


def test_late_requests_update_ranking_until_window_expires(landing, output):
    def run_batch(*lines):
        landing.add("access_log", [make_request_line(*line) for line in lines])
        rankings = publish_hot_pages(landing.stream("access_log"), output).read()
        return collect_sorted_rows(
            rankings.where(F.col(WINDOW_END) == 1000 * second("10:25:50")).drop(
                WINDOW_END
            )
        )

    assert run_batch((1, "10:25:49"), (2, "10:25:50"), (3, "10:25:51")) == [
        (1, "/talks/", 1)
    ]
    updated_ranking = [(1, "/talks/", 3), (2, "/news", 1)]
    assert (
        run_batch(
            (4, "10:25:46"), (5, "10:25:55"), (6, "10:25:43"), (7, "10:25:47", "/news")
        )
        == updated_ranking
    )
    assert (
        run_batch(
            (8, "10:25:56"),
            (9, "10:25:48"),
            (10, "10:14:55"),
            (11, "10:14:55", "/a.css"),
        )
        == updated_ranking
    )
    assert collect_sorted_rows(
        AppendTable(output / LATE_REQUESTS_TABLE).read().select("seq")
    ) == [(10,)]
    reports = TextSink(output / "reports").read()
    assert (
        reports.where(F.col("line") == "window end 1970-01-01 10:25:50.0").count() == 2
    )


def test_late_reading_updates_median_or_goes_to_side_output(landing, output):
    def run_batch(*readings):
        landing.add(
            "sensor_readings",
            [
                (seq, "p", epoch_s, temperature, None)
                for seq, epoch_s, temperature in readings
            ],
        )
        results = publish_window_results(
            landing.stream("sensor_readings"), output
        ).read()
        return collect_sorted_rows(results.where(F.col(WINDOW_END) == 10_000))

    assert run_batch((1, 6, 1.0), (2, 12, 0.0)) == [("p", 10_000, 1, 1.0)]
    assert run_batch((3, 7, 4.0), (4, 77, 0.0), (5, 8, 9.0)) == [("p", 10_000, 2, 2.5)]
    assert collect_sorted_rows(AppendTable(output / "late_readings").read()) == [
        (5, "p", 8, 9.0)
    ]


def test_silence_alert_fires_on_timeout_then_is_closed_then_retracted(landing, output):
    def run_batch(*readings):
        landing.add(
            "sensor_readings",
            [(0, sensor, epoch_s, None, None) for sensor, epoch_s in readings],
        )
        return collect_sorted_rows(
            alert_on_silence(landing.stream("sensor_readings"), output).read()
        )

    assert run_batch(("a", 100), ("b", 160)) == []
    assert run_batch(("b", 161)) == [("a", 100, None)]
    assert run_batch(("a", 200)) == [("a", 100, 200)]
    assert run_batch(("a", 150)) == []


def test_sensor_state_stays_bounded_and_late_readings_correct_old_alerts(
    landing, output
):
    def run_batch(*event_times):
        landing.add(
            "sensor_readings",
            [(0, "a", epoch_s, None, None) for epoch_s in event_times],
        )
        return [
            alert[1:]
            for alert in collect_sorted_rows(
                alert_on_silence(landing.stream("sensor_readings"), output).read()
            )
        ]

    gaps = [(epoch_s, epoch_s + 200) for epoch_s in range(1000, 201_000, 200)]
    assert run_batch(*range(1000, 201_001, 200)) == gaps
    assert run_batch(0, 1100, 1250, 1300, 1350, 1400) == [
        (0, 1000),
        (1000, 1100),
        (1100, 1200),
        *gaps[2:],
    ]
    state = landing.spark.read.format("statestore").load(f"{output}/_checkpoint")
    assert collect_sorted_rows(state.select("value.groupState.*")) == [
        (0, 201_000, False)
    ]
    with pytest.raises(ValueError, match="limit"):
        alert_on_silence(landing.stream("sensor_readings"), output, limit="2 minutes")


def test_late_successful_login_retracts_alert(landing, output):
    def run_batch(*attempts):
        landing.add(
            "login_log",
            [(seq, 7, None, outcome, epoch_s) for seq, outcome, epoch_s in attempts],
        )
        return collect_sorted_rows(
            alert_on_failed_logins(
                landing.stream("login_log"), output, within="10 seconds"
            ).read()
        )

    assert run_batch((1, "fail", 105), (2, "fail", 115)) == [(7, 1, 2, 105, 115)]
    assert run_batch((3, "success", 109), (4, "fail", 112)) == [(7, 4, 2, 112, 115)]


def test_pending_order_times_out_then_is_marked_paid_by_late_event(landing, output):
    def run_batch(*events):
        landing.add(
            "order_log",
            [
                (order_id, event_type, "", epoch_s)
                for order_id, event_type, epoch_s in events
            ],
        )
        orders = track_order_payments(landing.stream("order_log"), output)
        problem_orders = KeyedTable.open(output / "problem_orders")
        return [
            dict(collect_sorted_rows(table.read().select("order_id", "outcome")))
            for table in (orders, problem_orders)
        ]

    assert run_batch((1, "create", 0), (2, "pay", 900)) == [
        {1: "pending", 2: "no_create"},
        {2: "no_create"},
    ]
    assert run_batch((3, "create", 901), (2, "create", 5)) == [
        {1: "timeout", 2: "paid", 3: "pending"},
        {1: "timeout"},
    ]
    assert run_batch((1, "pay", 900)) == [{1: "paid", 2: "paid", 3: "pending"}, {}]


def test_matching_receipt_removes_payment_from_unmatched_table(landing, output):
    def reconcile_and_count_rows():
        tables = reconcile_payments(
            landing.stream("order_log"), landing.stream("receipt_log"), output
        )
        return [table.read().count() for table in tables]

    landing.add("order_log", [(1, "pay", "t", 100)])
    landing.add("receipt_log", [("t", "card", 106)])
    assert reconcile_and_count_rows() == [0, 1, 1]
    landing.add("receipt_log", [("t", "card", 95)])
    assert reconcile_and_count_rows() == [1, 0, 1]


def test_merge_into_history_is_idempotent(landing, output):
    landing.add(
        "user_behavior", [(1, 1, 1, 10, "pv", 5, None), (2, 2, 2, 20, None, None, None)]
    )
    for _ in range(2):
        landing.add("behavior_lines", [(1, "f", "1,1,11,pv,5"), (2, "f", "3,3,30,,5")])
        events = merge_into_history(
            landing.table("user_behavior"), landing.stream("behavior_lines"), output
        )
        assert collect_sorted_rows(events.read().select("category_id", "origin")) == [
            (11, "both"),
            (20, "history"),
            (30, "feed"),
        ]


def test_arrival_day_is_loaded_once_and_writes_only_affected_partitions(
    landing, output
):
    def load(arrival_day, *event_days, until=None):
        arrival_time = datetime(1970, 1, 1 + arrival_day, tzinfo=UTC)
        landing.add(
            "user_behavior",
            [(0, 1, 7, 1, "pv", day * 86_400, arrival_time) for day in event_days],
        )
        counts = load_daily_item_counts(
            landing.table("user_behavior"), output, until=until
        )
        return collect_sorted_rows(counts.read().select("event_date", "views"))

    assert load(2, 1, until="1970-01-03") == []
    load(2, 2)
    assert load(4, 2) == load(4) == [(date(1970, 1, 2), 1), (date(1970, 1, 3), 2)]
    written_names = (output / f"item_days/batch_id={4 * MAX_LOADS_PER_DAY}").names()
    assert [name for name in written_names if "=" in name] == ["event_date=1970-01-03"]
    with pytest.raises(ValueError, match="skipped"):
        load(3, 3)


def test_new_rows_for_loaded_arrival_day_are_counted_once(landing, output):
    def load(*arrival_days):
        arrival_times = [datetime(1970, 1, 1 + day, tzinfo=UTC) for day in arrival_days]
        landing.add(
            "user_behavior",
            [(0, 1, 7, 1, "pv", 0, arrival_time) for arrival_time in arrival_times],
        )
        counts = load_daily_item_counts(landing.table("user_behavior"), output)
        return collect_sorted_rows(counts.read().select("views")), len(
            counts.batch_ids()
        )

    assert load(2) == ([(1,)], 1)
    assert load(2, 2) == load() == ([(3,)], 2)
    assert load(2, 3) == ([(5,)], 4)
    assert load(3) == ([(6,)], 5)


def test_arrival_days_load_incrementally_and_idempotently(landing, output):
    arrival_days = [2, 2, 2, 3, 3]
    arrival_times = [datetime(1970, 1, 1 + day, tzinfo=UTC) for day in arrival_days]
    landing.add(
        "user_behavior",
        [
            (seq, 1, 7, 1, "pv", 0, arrival_time)
            for seq, arrival_time in enumerate(arrival_times)
        ],
    )

    def load(condition):
        counts = load_daily_item_counts(
            landing.table("user_behavior").where(condition), output
        )
        return counts.read().first().views

    assert [
        load(condition) for condition in ("seq < 3", "seq >= 3", "seq < 3", "true")
    ] == [3, 5, 5, 5]
    with pytest.raises(ValueError, match="fewer rows"):
        load("seq = 4")


def test_corrections_repair_stored_ranking_and_rerun_is_empty(
    spark, odd_tables, output
):
    clicks = read_table(spark, str(odd_tables), "user_behavior")
    rankings_table = KeyedTable(output / "rankings", backfill.RANKING_KEY)
    corrections_table = AppendTable(output / "corrections")
    rankings_table.upsert(backfill.rank_items_as_live(clicks), 0)
    corrections = backfill.correct_rankings(clicks, rankings_table, corrections_table)
    rankings_table.apply(corrections, 2)
    assert collect_sorted_rows(rankings_table.read()) == collect_sorted_rows(
        backfill.rank_items(clicks)
    )
    assert (
        not corrections.isEmpty()
        and backfill.correct_rankings(
            clicks, rankings_table, corrections_table
        ).isEmpty()
    )


def test_changelog_retracts_only_existing_rows(landing, output):
    for batch_index, items in enumerate([[1], [2, 2], [1, 1]]):
        landing.add(
            "user_behavior",
            [
                (10 * batch_index + i, 1, item, 1, "pv", batch_index, None)
                for i, item in enumerate(items)
            ],
        )
    clicks = stream_feed(
        landing.spark,
        f"{landing.folder}/user_behavior.parquet",
        "user_behavior",
        files_per_batch=1,
    )
    changelog = publish_hot_item_changes(
        clicks, output, window="1 hour", slide="1 hour", top=1
    ).read_batches()
    assert collect_sorted_rows(
        changelog.select(BATCH_ID, IS_ADD, "item_id", "cnt")
    ) == [
        (0, True, 1, 1),
        (1, False, 1, 1),
        (1, True, 2, 2),
        (2, False, 2, 2),
        (2, True, 1, 3),
    ]
    assert landing.spark.table(CLICK_STREAM_VIEW).isStreaming


def test_click_and_window_count_views_are_queryable_from_caller_session(
    landing, output
):
    for clicks in ([(1, 7, 9), (2, 8, 12)], [(3, 7, 8), (4, 8, 35)]):
        landing.add(
            "user_behavior",
            [(seq, 1, item, 1, "pv", epoch_s, None) for seq, item, epoch_s in clicks],
        )
        publish_hot_item_changes(
            landing.stream("user_behavior"),
            output,
            window="20 seconds",
            slide="10 seconds",
        )
    counts = landing.spark.sql(
        f"SELECT item_id, window_end_ms div 1000, cnt FROM {WINDOW_COUNTS_VIEW}"
    )
    assert collect_sorted_rows(counts) == [
        (7, 10, 1),
        (7, 20, 2),
        (8, 20, 1),
        (8, 30, 1),
        (8, 40, 1),
        (8, 50, 1),
    ]
    statement = f"SELECT item_id, count(*) AS cnt FROM {CLICK_STREAM_VIEW} GROUP BY item_id, window(ts, '10 seconds')"
    assert collect_sorted_rows(
        append_closed_windows(
            landing.spark.sql(statement), output / "own", "counts", AVAILABLE_NOW
        )
    ) == [(7, 2), (8, 1)]


def test_streaming_sql_appends_windows_closed_by_watermark(landing, output):
    def run_batch(*event_times):
        landing.add(
            "sensor_readings",
            [(0, "p", epoch_s, 20.0, None) for epoch_s in event_times],
        )
        return collect_sorted_rows(
            append_closed_windows(
                compute_window_stats_in_sql(landing.stream("sensor_readings")),
                output,
                "stats",
                AVAILABLE_NOW,
            )
        )

    assert run_batch(1, 11) == []
    assert run_batch(2, 12) == [("p", 10_000, 2, 20.0)]


def test_wall_clock_windows_use_processing_time(spark, odd_tables):
    start_ms = time.time() * 1000
    activity = QUERIES["wall_clock_windows"](spark, str(odd_tables)).toPandas()
    assert (activity.window_start_ms <= time.time() * 1000).all() and (
        activity.window_end_ms > start_ms
    ).all()
    num_records = read_table(spark, str(odd_tables), "students").count()
    expected = {
        "tumbling": num_records,
        "sliding": 2 * num_records,
        "session": num_records,
    }
    assert activity.groupby("window_kind").cnt.sum().to_dict() == expected


def test_wall_clock_windows_continue_across_batches(landing, output):
    for seq in (1, 7, 30):
        landing.add("students", [(seq, None, 20, 1, 50.0)])
    students = stream_feed(
        landing.spark,
        f"{landing.folder}/students.parquet",
        "students",
        files_per_batch=1,
    )
    durations = {"window": "10 seconds", "slide": "5 seconds", "gap": "6 seconds"}
    activity = track_class_activity(
        students, output, clock=F.timestamp_seconds("seq"), **durations
    ).read()
    assert collect_sorted_rows(
        activity.selectExpr("window_kind", "window_end_ms div 1000", "cnt")
    ) == [
        *[("session", 13, 2), ("session", 36, 1)],
        *[
            ("sliding", 5, 1),
            ("sliding", 10, 2),
            ("sliding", 15, 1),
            ("sliding", 35, 1),
            ("sliding", 40, 1),
        ],
        *[("tumbling", 10, 2), ("tumbling", 40, 1)],
    ]


def test_polling_job_consumes_new_messages_until_stopped(landing, output):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (output / f"_checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.1)

    landing.add(
        "sensor_messages",
        [(0, "sensor", 0, None, b"p,1,2", None), (0, "other", 0, None, b"x", None)],
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            tail_topic,
            landing.stream("sensor_messages"),
            output,
            trigger=Trigger("200 milliseconds"),
        )
        try:
            wait_for_commit(0)
            landing.add(
                "sensor_messages",
                [
                    (1, "sensor", 0, None, b"\xff", None),
                    (2, "sensor", 0, None, None, None),
                ],
            )
            wait_for_commit(1)
        finally:
            for query in landing.spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job.result().read()) == [
        ("null",),
        ("p,1,2",),
        ("\ufffd",),
    ]
