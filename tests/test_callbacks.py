"""Tests that user-defined Python functions produce the same results as the native expressions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators import aggregates
from eventlens.operators.aggregates import Aggregate, aggregate_groups
from eventlens.operators.callbacks import (
    filter_column,
    flat_map_column,
    python_transform,
    map_column,
)
from eventlens.operators.window_functions import (
    apply_to_windows,
    pandas_window_function,
)
from eventlens.operators.windows import SlidingWindows
from eventlens.plans.pages.site import aggregate_section_traffic
from eventlens.plans.sensors import spec_sql as sensor_sql
from eventlens.plans.sensors.event_windows import publish_window_results
from eventlens.plans.text import spec_sql as text_sql
from eventlens.sinks.tables import AppendTable
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    AVAILABLE_NOW_AND_FINALIZE,
    run_stream,
)
from eventlens.streaming.native import append_closed_windows
from eventlens.streaming.timers import KeyedProcess, process_by_key
from tests.support import assert_matches_sql, collect_sorted_rows

LINE_TRANSFORMS = {
    "map": (
        lambda lines_df: map_column(
            lines_df,
            "line",
            python_transform(lambda line: line.partition(" ")[0], "string"),
            "token",
        ),
        text_sql.FIRST_TOKEN,
    ),
    "filter": (
        lambda lines_df: filter_column(
            lines_df,
            "line",
            F.pandas_udf(lambda line: ~line.str.endswith("scala"), "boolean"),
        ),
        text_sql.FILTER_SUFFIX,
    ),
    "flat map": (
        lambda lines_df: flat_map_column(
            lines_df,
            "line",
            python_transform(
                lambda line: line.rstrip(" ").split(" ") if set(line) != {" "} else [],
                "array<string>",
            ),
            "token",
            "token_no",
        ),
        text_sql.TOKENIZE,
    ),
}


@pytest.mark.parametrize("kind", LINE_TRANSFORMS)
def test_python_line_transforms_match_sql_in_batch_and_streaming(
    spark, odd_tables, output, kind
):
    transform, sql = LINE_TRANSFORMS[kind]
    assert_matches_sql(
        transform(read_table(spark, str(odd_tables), "text_lines")), sql, odd_tables
    )
    stream_df = transform(stream_table(spark, str(odd_tables), "text_lines"))
    assert_matches_sql(
        append_closed_windows(stream_df, output, "lines", AVAILABLE_NOW),
        sql,
        odd_tables,
    )


def test_section_traffic_groups_by_computed_key(spark):
    views_df = spark.createDataFrame(
        [("a", 1, "/x"), ("a", 2, "/y"), ("b", 3, "/long")], ["ip", "event_ms", "url"]
    )
    assert collect_sorted_rows(
        aggregate_section_traffic(views_df, F.length, "1 second")
    ) == [(2, 1000, 2, 1), (5, 1000, 1, 1)]


def test_mergeable_aggregate_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "MAX_OPEN_GROUPS", 2)
    count_distinct = Aggregate(
        set,
        lambda acc, values: acc | set(values),
        set.union,
        lambda acc: [len(acc)],
        "n long",
    )
    df = spark.range(1000).selectExpr(
        "nullif(id % 7, 0) AS key", "nullif(id % 50, 3) + 9007199254740993 AS value"
    )
    expected = collect_sorted_rows(df.groupBy("key").agg(F.count_distinct("value")))
    for num_partitions in (1, 6):
        assert (
            collect_sorted_rows(
                aggregate_groups(
                    df.repartition(num_partitions), ["key"], "value", count_distinct
                )
            )
            == expected
        )


@pytest.mark.parametrize("keys, key_text", [(["key"], "('k',)"), ([], "()")])
def test_window_function_receives_key_window_and_rows(spark, keys, key_text):
    df = spark.createDataFrame(
        [("k", 1, 5), ("k", 2, 5), ("k", 7, 1)], "key string, time long, value long"
    )
    windows = SlidingWindows(10, 5)
    describe_window = pandas_window_function(
        lambda key, window, pdf: [
            f"{key} {window[0]}..{window[1]}",
            pdf["value"] @ pdf["copies"],
        ],
        "seen string, sum long",
        windows,
    )
    result_df = apply_to_windows(
        df, keys, ["value"], F.col("time"), windows, describe_window
    )
    expected = [
        (5, f"{key_text} -5..5", 10),
        (10, f"{key_text} 0..10", 11),
        (15, f"{key_text} 5..15", 1),
    ]
    assert collect_sorted_rows(result_df.drop("key")) == expected


def test_python_median_matches_sql_in_streaming_job(spark, odd_tables, output):
    def compute_median(key, window, pdf):
        values = pdf["temperature"].repeat(pdf["copies"])
        return len(values), values.median()

    median_function = pandas_window_function(
        compute_median,
        "cnt long, median_temperature double",
        SlidingWindows.of("10 seconds", "5 seconds"),
    )
    readings_df = stream_table(spark, str(odd_tables), "sensor_readings")
    result_table = publish_window_results(
        readings_df,
        output,
        function=median_function,
        trigger=AVAILABLE_NOW_AND_FINALIZE,
    )
    assert_matches_sql(
        result_table.read(), sensor_sql.SENSOR_SLIDING_MEDIAN, odd_tables
    )


def test_keyed_process_restores_state_and_timers_after_restart(landing, output):
    class CountUntilTimeout(KeyedProcess):
        state_schema = "n long"
        output_schema = "user_id long, n long"

        def on_rows(self, key, chunks, state):
            pdf = pd.concat(chunks)
            state.update(((state.getOption or (0,))[0] + len(pdf),))
            state.setTimeoutTimestamp(
                max(int(pdf["epoch_s"].max()) * 1000, state.getCurrentWatermarkMs())
                + 100_000
            )
            return iter([])

        def on_timer(self, key, state):
            yield pd.DataFrame({"user_id": key, "n": state.get})
            state.remove()

    counts_table = AppendTable(output / "counts")

    def ingest_logins(*attempts):
        landing.add(
            "login_log", [(0, user, None, None, epoch_s) for user, epoch_s in attempts]
        )
        event_time = F.timestamp_seconds("epoch_s")
        stream_df = process_by_key(
            landing.stream("login_log"), ["user_id"], event_time, CountUntilTimeout()
        )
        run_stream(
            stream_df,
            output,
            lambda batch: counts_table.append(batch.rows, batch.id),
            AVAILABLE_NOW,
            stateful=True,
        )
        return collect_sorted_rows(counts_table.read())

    assert ingest_logins((1, 1000), (1, 1001), (2, 1050)) == []
    assert ingest_logins((2, 5), (3, 2000)) == [(1, 2), (2, 2)]
