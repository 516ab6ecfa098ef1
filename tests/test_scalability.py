"""Tests for physical plan properties that only matter at scale, such as skew handling, pruning and pushdown."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import DAY_S, seconds_to_ms
from eventlens.operators.folds import fold_by_key
from eventlens.operators.joins import salted_join
from eventlens.operators.ordered import with_row_number
from eventlens.operators.watermark import LatenessPolicy, with_open_span
from eventlens.operators.windows import HOURLY_WINDOWS
from eventlens.plans.history.summaries import count_behaviors_by_arrival_day
from eventlens.plans.items import popularity
from eventlens.plans.items.backfill import rank_items
from eventlens.plans.risk.payments import match_records
from eventlens.plans.students.averages import PAIRWISE_AVERAGE
from eventlens.plans.text.words import trace_word_counts
from eventlens.plans.traffic.live import count_page_views
from eventlens.plans.traffic.sessions import track_user_sessions
from eventlens.session import setting
from eventlens.sinks import intervals, tables
from eventlens.sinks.tables import KeyedTable
from eventlens.sources.tables import read_table
from eventlens.streaming.microbatch import MicroBatch
from tests.support import QUERIES, collect_sorted_rows

NUM_ROWS = 90_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_largest_task_share(df: DataFrame, column: str) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def corrupt_files(table_dir: HadoopPath, but: str) -> None:
    """Corrupt every Parquet file outside the partition ``but``, so that reading any other partition fails."""
    paths_to_corrupt = [
        path
        for path in Path(table_dir.path).rglob("*.parquet")
        if f"/{but}/" not in str(path)
    ]
    assert paths_to_corrupt
    for path in paths_to_corrupt:
        path.write_bytes(b"unreadable")


@pytest.fixture
def hot_key_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key and timestamp.

    AQE and automatic broadcast joins are disabled so that partition coalescing and broadcasts cannot hide the skew.
    """
    with (
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield spark.range(NUM_ROWS).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "if(id % 3 = 0, 7, id) AS time", "id AS seq"
        )


@pytest.mark.parametrize(
    "keys, order", [(["key"], ["seq"]), (["key"], ["time", "seq"]), ([], ["seq"])]
)
def test_row_numbering_distributes_hot_key_across_tasks(hot_key_rows, keys, order):
    assert (
        get_largest_task_share(with_row_number(hot_key_rows, keys, order, "n"), "n")
        < 0.15
    )


def test_salted_join_distributes_hot_key_across_tasks(hot_key_rows):
    totals_df = hot_key_rows.groupBy("key").agg(F.sum("seq").alias("sum"))
    assert (
        get_largest_task_share(salted_join(hot_key_rows, totals_df, ["key"]), "sum")
        < 0.15
    )


def test_payment_matching_distributes_hot_tx_id_and_timestamp_across_tasks(
    hot_key_rows,
):
    payments_df = hot_key_rows.selectExpr(
        "string(key) AS tx_id", "seq AS order_id", "time AS epoch_s", "true is_payment"
    )
    receipts_df = hot_key_rows.where("seq < 4").selectExpr(
        "'0' AS tx_id",
        "string(seq) AS pay_channel",
        "9L AS epoch_s",
        "false AS is_payment",
    )
    result_df = match_records(
        payments_df.unionByName(receipts_df, allowMissingColumns=True), within_s=5
    )
    assert collect_sorted_rows(result_df.groupBy("outcome").count()) == [
        ("matched", 4 * NUM_ROWS // 3),
        ("no_receipt", 2 * NUM_ROWS // 3),
    ]
    assert get_largest_task_share(result_df, "pay_channel") < 0.15


def test_hot_key_with_nan_grade_is_folded_in_parallel(hot_key_rows):
    grade_expr = "CASE seq WHEN 300 THEN double('inf') WHEN 9000 THEN double('nan') ELSE 8D END AS grade"
    students_df = hot_key_rows.where("key = 0").selectExpr(
        "key", "seq", "'a' AS student_name", "20 AS age", grade_expr
    )
    fold = replace(PAIRWISE_AVERAGE, warm_up_rows=100, block_rows=500)
    folded_df = fold_by_key(
        students_df, ["key"], ["student_name", "age", "grade"], fold, keep=lambda df: df
    )
    grade_stats_df = folded_df.groupBy(F.col("grade").cast("string")).agg(
        F.min("seq"), F.count("*")
    )
    assert collect_sorted_rows(grade_stats_df) == [
        ("8.0", 0, 100),
        ("Infinity", 300, 2900),
        ("NaN", 9000, 27_000),
    ]
    assert get_largest_task_share(folded_df, "grade") < 0.15


def test_single_word_batch_reads_only_matching_state_bucket(landing, output):
    landing.add("text_lines", [(1, " ".join(f"w{i}" for i in range(100)))])
    trace_word_counts(landing.stream("text_lines"), output)
    state_dir = output / "_state" / "running_totals"
    [(bucket,)] = collect_sorted_rows(
        landing.spark.read.parquet(state_dir.path)
        .where("word = 'w7'")
        .select("_bucket")
    )
    corrupt_files(state_dir, but=f"_bucket={bucket}")
    landing.add("text_lines", [(2, "w7")])
    assert collect_sorted_rows(
        trace_word_counts(landing.stream("text_lines"), output).read(1)
    ) == [(2, 1, "w7", 2)]


@pytest.mark.parametrize("listed", [1000, 0], ids=["listed days", "range of days"])
def test_session_update_reads_only_sessions_overlapping_event_day(
    landing, output, monkeypatch, listed
):
    monkeypatch.setattr(intervals, "MAX_LISTED_PARTITIONS", listed)
    event_times = [
        5000,
        DAY_S + 5000,
        2 * DAY_S - 100,
        2 * DAY_S + 400,
        2 * DAY_S + 9000,
        3 * DAY_S + 5000,
    ]
    landing.add(
        "user_behavior", [(0, 1, 7, 1, "pv", epoch_s, None) for epoch_s in event_times]
    )
    track_user_sessions(landing.stream("user_behavior"), output)
    corrupt_files(output / "sessions", but="_last_day=2")
    landing.add("user_behavior", [(0, 1, 7, 1, "pv", 2 * DAY_S + 1000, None)])
    track_user_sessions(landing.stream("user_behavior"), output)
    changes_df = landing.spark.read.parquet(f"{output}/sessions/batch_id=1")
    assert collect_sorted_rows(changes_df.select("is_add", "event_count")) == [
        (False, 2),
        (True, 3),
    ]


def test_lookup_prunes_by_range_above_partition_list_limit(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LISTED_PARTITIONS", 0)
    table = KeyedTable(output, ["id"], partition_by=["id"])
    table.upsert(spark.range(5), 0)
    corrupt_files(output, but="id=3")
    assert collect_sorted_rows(table.lookup(spark.range(3, 4), ["id"], before=1)) == [
        (3,)
    ]


def test_weighted_popularity_is_unchanged_above_broadcast_limit(
    spark, odd_tables, monkeypatch
):
    clicks_df = read_table(spark, str(odd_tables), "user_behavior")
    broadcast_result = collect_sorted_rows(
        popularity.compute_weighted_popularity(clicks_df)
    )
    monkeypatch.setattr(popularity, "MAX_BROADCAST_WEIGHTS", 0)
    assert (
        collect_sorted_rows(popularity.compute_weighted_popularity(clicks_df))
        == broadcast_result
    )


def test_batch_cache_is_compressed_and_excludes_unused_columns(
    landing, output, monkeypatch
):
    cache_calls = []

    def record_cache_call(batch, df):
        cache_calls.append(
            (
                set(df.columns),
                df.sparkSession.conf.get(
                    "spark.sql.inMemoryColumnarStorage.compressed"
                ),
            )
        )
        return df

    monkeypatch.setattr(MicroBatch, "cache", record_cache_call)
    landing.add("behavior_lines", [(1, "clicks.csv", "1,7,1,pv,9")])
    count_page_views(landing.stream("behavior_lines"), output)
    columns, compressed = cache_calls[0]
    assert (
        "epoch_s" in columns
        and not columns & {"user_id", "item_id", "category_id"}
        and compressed == "true"
    )


def test_ranking_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, sample_tables, capsys
):
    plan = get_query_plan(
        rank_items(read_table(spark, str(sample_tables), "user_behavior")), capsys
    )
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert "row_number(), 5, Partial" in plan and "Expand" not in plan


def test_daily_load_pushes_down_arrival_time_filter(spark, sample_tables, capsys):
    plan = get_query_plan(
        count_behaviors_by_arrival_day(
            read_table(spark, str(sample_tables), "user_behavior"), 19_790, 19_791
        ),
        capsys,
    )
    assert "GreaterThanOrEqual(arrived_at," in plan and "LessThan(arrived_at," in plan


def test_watermark_is_added_without_shuffle(spark, sample_tables, capsys):
    clicks_df = read_table(spark, str(sample_tables), "user_behavior")
    watermarked_df, _ = with_open_span(
        clicks_df, seconds_to_ms(), HOURLY_WINDOWS, LatenessPolicy(200)
    )
    assert "hashpartitioning" not in get_query_plan(watermarked_df, capsys)


def test_log_line_is_split_only_once(spark, sample_tables, capsys):
    assert (
        get_query_plan(
            QUERIES["page_view_counts"](spark, str(sample_tables)), capsys
        ).count("split(line")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "ad_purchase_attribution",
        "approx_channel_overlap",
        "bitmap_size_error",
        "daily_active_users",
        "hot_items_sql",
        "purchase_funnel",
        "rolling_min_age",
        "sliding_uv",
        "tokenize",
        "watermark_delay_loss",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_tables, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, str(odd_tables)), capsys)
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "EvalPython", "InPandas", "InArrow")
        if node in plan
    ]
