"""Tests that compare windows, rankings and the per-row watermark with row-by-row reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import duration_ms
from eventlens.operators import high_water
from eventlens.operators.ranking import rank_spans
from eventlens.operators.watermark import (
    LatenessPolicy,
    restrict_to_fired_windows,
    with_open_span,
)
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    count_per_window,
    count_distinct_per_window,
    explode_windows,
    is_nonempty_span,
    count_per_span,
    with_window_span,
)
from tests.support import in_order, collect_sorted_rows

WINDOW_SPECS = [
    SlidingWindows(10, 10),
    SlidingWindows(60, 5),
    SlidingWindows(7, 3),
    SlidingWindows(600, 2),
]


def get_window_ends(event_time: int, windows: SlidingWindows) -> list[int]:
    candidate_starts = range(event_time - windows.size_ms + 1, event_time + 1)
    return [
        start + windows.size_ms
        for start in candidate_starts
        if start % windows.slide_ms == 0
    ]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    return [
        (rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.randrange(-700, 700))
        for _ in range(400)
    ]


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_counts_distinct_counts_and_rankings_match_reference(spark, events, windows):
    df = spark.createDataFrame(events, "key long, time long")
    time_col = F.col("time")
    counts = Counter(
        (key, end)
        for key, event_time in events
        for end in get_window_ends(event_time, windows)
    )
    assert collect_sorted_rows(
        count_per_window(df, ["key"], time_col, windows)
    ) == in_order((*group, n) for group, n in counts.items())

    distinct_counts = Counter(end for key, end in counts if key is not None)
    assert collect_sorted_rows(
        count_distinct_per_window(df, "key", time_col, windows)
    ) == sorted(distinct_counts.items())

    expected_ranking = []
    for end in sorted(distinct_counts):
        top_two = sorted(
            (-counts[key, end], key) for key in range(1, 6) if counts[key, end]
        )[:2]
        expected_ranking += [
            (end, rank, key, -negated_count)
            for rank, (negated_count, key) in enumerate(top_two, start=1)
        ]
    span_counts_df = count_per_span(
        with_window_span(df.dropna(), time_col, windows), ["key"]
    )
    assert (
        collect_sorted_rows(rank_spans(span_counts_df, "key", windows, 2))
        == expected_ranking
    )


SEQ_DISTRIBUTIONS = {
    "dense": lambda index: index,
    "whole range": lambda index: -(2**63) + index * (2**64 // 500),
    "beyond doubles": lambda index: 2**62 + index,
    "one outlier": lambda index: index if index else -(2**60),
}


@pytest.mark.parametrize(
    "layout, max_values",
    [*((layout, high_water.MAX_VALUES) for layout in SEQ_DISTRIBUTIONS), ("dense", 10)],
)
def test_per_row_watermark_is_computed_from_preceding_rows(
    spark, monkeypatch, layout, max_values
):
    monkeypatch.setattr(high_water, "MAX_VALUES", max_values)
    windows = SlidingWindows(12, 4)
    lateness = LatenessPolicy(delay_ms=3, allowed_ms=6)
    rng = random.Random(5)
    arrivals = [
        (
            SEQ_DISTRIBUTIONS[layout](index),
            3 * index - 200 - rng.choice([0, 0, 5, 11, 30]),
        )
        for index in range(500)
    ]

    expected_accepted = []
    expected_late_updates = []
    watermark = None
    for seq, event_time in arrivals:
        for end in get_window_ends(event_time, windows):
            if watermark is None or watermark < end - 1 + lateness.allowed_ms:
                expected_accepted.append((seq, end))
                if watermark is not None and watermark >= end - 1:
                    expected_late_updates.append((seq, end))
        watermark = (
            event_time - lateness.delay_ms
            if watermark is None
            else max(watermark, event_time - lateness.delay_ms)
        )

    df = spark.createDataFrame(
        rng.sample(arrivals, len(arrivals)), "seq long, time long"
    )
    watermarked_df, _ = with_open_span(df, F.col("time"), windows, lateness)
    assert (
        collect_sorted_rows(
            explode_windows(watermarked_df.filter(is_nonempty_span()), windows).select(
                "seq", WINDOW_END
            )
        )
        == expected_accepted
    )
    assert (
        collect_sorted_rows(
            explode_windows(
                restrict_to_fired_windows(watermarked_df, windows), windows
            ).select("seq", WINDOW_END)
        )
        == expected_late_updates
    )
    assert expected_late_updates and len(expected_accepted) < 3 * len(arrivals)


def test_durations_and_window_specs_are_validated():
    assert duration_ms("90 seconds") == 90_000
    with pytest.raises(ValueError, match="duration"):
        duration_ms("a while")
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows.of("1 minute", "1 hour")
