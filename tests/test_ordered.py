"""Tests that order-dependent operators match a sequential single pass, even when they split hot keys."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from eventlens.operators.count_windows import CountWindows, aggregate_count_windows
from eventlens.operators.folds import Fold, fold_by_key
from eventlens.operators.joins import salted_join
from eventlens.operators.measures import total
from eventlens.operators.ordered import with_running_aggregates, with_previous
from eventlens.operators.skew import estimate_distributions
from eventlens.plans.students.averages import PAIRWISE_AVERAGE
from eventlens.plans.students.classes import replay_age_extreme
from eventlens.session import get_shuffle_partitions
from eventlens.sources.tables import SCHEMAS
from tests.support import in_order, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed():
    """Return (key, time, seq, value) rows with two hot keys (one of them null) and one hot time value."""
    rng = random.Random(11)
    keys = [rng.choice(["hot", None, f"key {rng.randrange(300)}"]) for _ in range(3000)]
    return [
        (key, rng.choice([50, rng.randrange(100)]), seq, rng.randrange(10))
        for seq, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def table(spark, skewed):
    return spark.createDataFrame(
        skewed, "key string, time long, seq long, value long"
    ).repartition(5)


def test_estimate_distributions_detects_hot_values(table):
    time_distribution, seq_distribution = estimate_distributions(
        table, [F.col("time"), F.col("seq")]
    )
    assert time_distribution.hot == [50]
    assert not seq_distribution.hot
    assert (
        max(
            high - low
            for low, high in zip(seq_distribution.cuts, seq_distribution.cuts[1:])
        )
        < 3000 / 16
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_total_continues_from_seed(spark, skewed, table, inclusive):
    totals = {"hot": 1000, "key 7": 500, "absent": 1}
    expected = []
    seed = spark.createDataFrame(totals.items(), "key string, sum long")
    for key, _, seq, value in sorted(skewed, key=lambda row: row[1:3]):
        previous_total = totals.get(key)
        totals[key] = (previous_total or 0) + value
        expected.append((seq, totals[key] if inclusive else previous_total))
    result = with_running_aggregates(
        table,
        ["key"],
        ["time", "seq"],
        {"sum": total(F.col("value"))},
        inclusive=inclusive,
        seed=seed,
    )
    assert collect_sorted_rows(result.select("seq", "sum")) == in_order(expected)


def test_previous_row_without_partition_keys(table):
    lagged = with_previous(table, [], ["seq"]).select("seq", "previous.seq")
    assert collect_sorted_rows(lagged) == [
        (seq, seq - 1 if seq else None) for seq in range(3000)
    ]


@pytest.mark.parametrize("size, slide", [(4, 4), (5, 2)])
def test_aggregate_count_windows_on_batch_input(skewed, table, size, slide):
    values_by_key = defaultdict(list)
    for key, _, _, value in skewed:
        values_by_key[key].append(value)
    expected = [
        (key, window_no, sum(values[start : start + size]))
        for key, values in values_by_key.items()
        for window_no, start in enumerate(
            range(0, len(values) - size + 1, slide), start=1
        )
    ]
    sums = aggregate_count_windows(
        table, ["key"], CountWindows(size, slide), {"sum": total(F.col("value"))}
    )
    assert collect_sorted_rows(sums) == in_order(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("key 7", 2), ("absent", 3)], "key string, name long"
    )
    assert collect_sorted_rows(
        salted_join(table, lookup, ["key"], how)
    ) == collect_sorted_rows(table.join(lookup, "key", how))


def test_running_maximum_emits_max_and_max_by_variants(spark):
    records = [(1, "a", 18, 3, 90.0), (2, "b", 34, 3, 80.0), (3, "c", 34, 3, 100.0)]
    emitted = replay_age_extreme(
        spark.createDataFrame(records, SCHEMAS["students"]), "max"
    ).filter("seq = 3")
    assert collect_sorted_rows(emitted) == [
        (3, "max", "a", 34, 3, 90.0),
        (3, "max_by", "b", 34, 3, 80.0),
    ]


def test_pairwise_average_differs_from_arithmetic_mean(spark):
    records = [(1, "a", 18, 3, 90.0), (2, "b", 34, 3, 80.0), (3, "c", 34, 3, 100.0)]
    students = spark.createDataFrame(records, SCHEMAS["students"])
    averages = fold_by_key(
        students, ["classes"], ["student_name", "age", "grade"], PAIRWISE_AVERAGE
    )
    assert collect_sorted_rows(averages) == [
        (1, "a", 18, 3, 90.0),
        (2, None, 0, 3, 85.0),
        (3, None, 0, 3, 92.5),
    ]


@pytest.mark.parametrize(
    "step, spoiled",
    [
        (lambda acc, x: (acc + x) / 2, False),
        (lambda acc, x: (acc + x) / 2, True),
        (lambda acc, x: x - acc, False),
    ],
    ids=["forgets its start", "remembers an infinity", "never forgets"],
)
def test_blockwise_fold_matches_sequential_fold(spark, step, spoiled):
    rng = random.Random(2)
    records = [
        (rng.choice([1, 1, 2, None, seq]), seq, rng.uniform(0, 100))
        for seq in range(3000)
    ]
    if spoiled:
        records[100] = (1, 100, math.inf)
    acc_by_key, expected = {}, []
    for key, seq, value in records:
        acc_by_key[key] = step(acc_by_key[key], value) if key in acc_by_key else value
        expected.append((key, seq, acc_by_key[key]))
    fold = Fold(
        lambda acc, row: {"value": step(acc["value"], row["value"])},
        warm_up_rows=120,
        block_rows=200,
    )
    df = spark.createDataFrame(records, "key long, seq long, value double")
    assert collect_sorted_rows(fold_by_key(df, ["key"], ["value"], fold)) == in_order(
        expected
    )


def test_vectorized_fold_matches_rowwise_fold_across_arrow_batches(spark):
    students = spark.range(25_000).selectExpr(
        "id AS seq",
        "'a' AS student_name",
        "20 AS age",
        "if(id % 50 = 0, id, 0) AS classes",
        "rand(1) AS grade",
    )
    fields = ["student_name", "age", "grade"]
    rowwise_fold = replace(PAIRWISE_AVERAGE, scan=None, warm_up_rows=0)
    vectorized, rowwise = (
        fold_by_key(students, ["classes"], fields, fold)
        for fold in (PAIRWISE_AVERAGE, rowwise_fold)
    )
    assert collect_sorted_rows(vectorized) == collect_sorted_rows(rowwise)


def test_set_up_and_tear_down_run_once_per_task(spark, table):
    set_up_calls = spark.sparkContext.accumulator(0)
    tear_down_calls = spark.sparkContext.accumulator(0)
    fold = replace(
        Fold(lambda acc, row: row),
        set_up=lambda: set_up_calls.add(1),
        tear_down=lambda: tear_down_calls.add(1),
    )
    assert len(fold_by_key(table, ["key"], ["value"], fold).collect()) == 3000
    assert (
        1
        <= set_up_calls.value
        == tear_down_calls.value
        <= get_shuffle_partitions(spark)
    )
