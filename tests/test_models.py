"""Tests for the models, evaluated on a holdout set of clicks after the training cutoff."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.plans.models import queries
from eventlens.plans.models.forecast import forecast_views
from eventlens.plans.models.propensity import predict_purchases
from eventlens.plans.models.queries import CUTOFF_S
from eventlens.plans.models.recommendations import recommend_items
from eventlens.plans.spec_sql import HOUR_END
from eventlens.sources.clicks import BEHAVIOR_COUNT_COLUMNS
from eventlens.sources.tables import read_table
from tests.support import collect_sorted_rows, run_sql


def get_items_by_user(tables, comparison_op: str) -> dict[int, set[int]]:
    sql = f"""SELECT user_id, list(item_id) FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s {comparison_op} {CUTOFF_S} GROUP BY 1"""
    return {
        user: set(items) for user, items in collect_sorted_rows(run_sql(sql, tables))
    }


def test_recommendations_beat_popularity_baseline(spark, sample_tables):
    train_items = get_items_by_user(sample_tables, "<")
    holdout_items = get_items_by_user(sample_tables, ">=")
    viewer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recommendations = defaultdict(list)
    for user, _, item, score in collect_sorted_rows(
        queries.item_recommendations(spark, str(sample_tables))
    ):
        recommendations[user].append((-score, item))

    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for user, ranked in recommendations.items():
        items, relevant_items = {item for _, item in ranked}, holdout_items.get(
            user, set()
        )
        assert (
            ranked == sorted(ranked)
            and len(items) == 10
            and items <= viewer_counts.keys() - train_items[user]
        )
        hits += bool(relevant_items & items)
        baseline_hits += bool(
            relevant_items.intersection(
                [item for item in popular_items if item not in train_items[user]][:10]
            )
        )
    assert hits > 1.3 * baseline_hits


def test_recommendations_are_top_scoring_unseen_items(spark):
    rng = np.random.default_rng(0)
    interactions = {
        (int(user), int(rng.zipf(1.3) % 1500)) for user in rng.integers(0, 30, 600)
    }
    interactions |= {(98, item) for item in range(1500)} | {
        (99, item) for item in range(1496)
    }
    category_by_item = {item: item % 4 or None for item in range(1500)}
    item_counts = Counter(item for _, item in interactions)
    category_counts = Counter(category_by_item[item] for _, item in interactions)
    clicks = [
        (user, item, category_by_item[item], "pv", 0) for user, item in interactions
    ]
    schema = (
        "user_id long, item_id long, category_id long, behavior string, epoch_s long"
    )
    recommendations = recommend_items(
        spark.createDataFrame(clicks, schema), cutoff_s=1, prior_views=20
    ).toPandas()
    for user in {user for user, _ in interactions}:
        user_category_counts = Counter(
            category_by_item[item] for viewer, item in interactions if viewer == user
        )
        scores = [
            count
            * (
                user_category_counts[category_by_item[item]]
                / category_counts[category_by_item[item]]
                + 20 / len(interactions)
            )
            / (user_category_counts.total() + 20)
            for item, count in item_counts.items()
            if (user, item) not in interactions
        ]
        np.testing.assert_allclose(
            sorted(recommendations[recommendations.user_id == user].score),
            sorted(scores)[-10:],
        )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_purchase_probabilities_beat_activity_baseline_and_are_calibrated(
    spark, large_tables
):
    sql = f"""SELECT user_id, count(*) FILTER (epoch_s < {CUTOFF_S}) AS past_events,
    count(*) FILTER (behavior = 'buy' AND epoch_s - {CUTOFF_S} BETWEEN 0 AND 86399) > 0 AS bought
    FROM user_behavior WHERE user_id IS NOT NULL GROUP BY 1 HAVING past_events > 0"""
    ground_truth = run_sql(sql, large_tables).to_pandas()
    predictions = queries.purchase_propensity(spark, str(large_tables)).toPandas()
    users = predictions.merge(ground_truth, on=["user_id", "past_events"])
    assert (
        len(users) == len(predictions) == len(ground_truth)
        and users.buy_probability.between(0, 1).all()
    )
    assert compute_auc(users.buy_probability, users.bought) > compute_auc(
        users.past_events, users.bought
    )
    assert 0.5 < users.buy_probability.mean() / users.bought.mean() < 2


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    sql = f"SELECT category_id, {HOUR_END}, count(*) FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL"
    views = Counter(
        {
            (category, end_ms): count
            for category, end_ms, count in collect_sorted_rows(
                run_sql(sql, large_tables)
            )
        }
    )
    forecasts = collect_sorted_rows(
        queries.hourly_pv_forecast(spark, str(large_tables))
    )
    assert len(forecasts) == 24 * len(
        {category for category, _ in views if category is not None}
    )
    model_sse = sum(
        (forecast - views[category, end_ms]) ** 2
        for category, end_ms, forecast in forecasts
    )
    baseline_sse = sum(
        (views[category, end_ms - 86_400_000] - views[category, end_ms]) ** 2
        for category, end_ms, _ in forecasts
    )
    assert model_sse < 0.8 * baseline_sse


def test_forecast_captures_trend_weekends_and_hourly_seasonality_per_category(spark):
    def expected_views(category: int, hour: int) -> float:
        weekend_factor = 1.3 if hour // 24 in (-3, -2) else 1.0
        return (
            1000
            * category
            * 1.02 ** (hour // 24)
            * weekend_factor
            * (2 + np.sin(2 * np.pi * hour / 24 + category))
        )

    hourly_counts = [
        (category, hour, int(expected_views(category, hour)))
        for category in (1, 2)
        for hour in range(-8 * 24, 0)
    ]
    clicks = spark.createDataFrame(
        hourly_counts, ["category_id", "hour", "n"]
    ).selectExpr(
        "category_id",
        f"{CUTOFF_S} + 3600 * hour AS epoch_s",
        "explode(array_repeat('pv', int(n))) AS behavior",
    )
    forecasts = [
        forecast
        for _, _, forecast in collect_sorted_rows(forecast_views(clicks, CUTOFF_S))
    ]
    np.testing.assert_allclose(
        forecasts,
        [expected_views(category, hour) for category in (1, 2) for hour in range(24)],
        0.03,
    )


def test_forecast_includes_views_from_forty_days_before_cutoff(spark):
    clicks = spark.range(2400).selectExpr(
        "'pv' AS behavior", "1L AS category_id", f"{CUTOFF_S} + 36 * id AS epoch_s"
    )
    forecasts = collect_sorted_rows(
        forecast_views(
            clicks.withColumn("epoch_s", F.col("epoch_s") - 40 * 86_400), CUTOFF_S
        )
    )
    assert len(forecasts) == 24 and all(
        0 < forecast < 1 for _, _, forecast in forecasts
    )


def test_forecast_is_zero_for_long_inactive_category(spark):
    clicks = spark.createDataFrame(
        [("pv", 1, 0)], "behavior string, category_id long, epoch_s long"
    )
    assert [
        forecast
        for _, _, forecast in collect_sorted_rows(forecast_views(clicks, CUTOFF_S))
    ] == [0.0] * 24


@pytest.mark.parametrize("model", [recommend_items, predict_purchases, forecast_views])
def test_no_data_leakage_from_clicks_after_cutoff(spark, odd_tables, model):
    clicks = read_table(spark, str(odd_tables), "user_behavior")
    cutoff_s = CUTOFF_S - 86_400
    unfiltered_result = collect_sorted_rows(model(clicks, cutoff_s))
    assert (
        unfiltered_result
        and np.isfinite(np.array(unfiltered_result, dtype=float)).all()
    )
    np.testing.assert_allclose(
        unfiltered_result,
        collect_sorted_rows(model(clicks.where(F.col("epoch_s") < cutoff_s), cutoff_s)),
        1e-5,
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_users_are_assigned_to_nearest_segment_centroid(request, spark, tables):
    tables = request.getfixturevalue(tables)
    users = queries.user_segments(spark, str(tables))
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in BEHAVIOR_COUNT_COLUMNS.values()
    )
    sql = f"""SELECT user_id, {count_exprs} FROM user_behavior
    WHERE user_id IS NOT NULL AND behavior IN {tuple(BEHAVIOR_COUNT_COLUMNS.values())} GROUP BY 1"""
    assert collect_sorted_rows(users.drop("segment_no")) == collect_sorted_rows(
        run_sql(sql, tables)
    )
    users = users.toPandas()
    features = np.log1p(users[list(BEHAVIOR_COUNT_COLUMNS)])
    centroids = features.groupby(users.segment_no).mean()
    nearest_segment = np.linalg.norm(
        features.to_numpy()[:, np.newaxis] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (nearest_segment == users.segment_no).mean() >= 0.95
    )
