"""Query entry points that fit the models on a directory of stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.models import forecast, propensity, recommendations, segments
from eventlens.sources.tables import read_table

# Models are trained on clicks before this cutoff; later clicks are held out for evaluation.
CUTOFF_S = int(datetime(2024, 3, 12, tzinfo=UTC).timestamp())


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten unseen items for each user."""
    return recommendations.recommend_items(
        read_table(spark, tables_dir, "user_behavior"), CUTOFF_S
    )


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each known user's probability of making a purchase in the next day."""
    return propensity.predict_purchases(
        read_table(spark, tables_dir, "user_behavior"), CUTOFF_S
    )


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each user to one of five segments."""
    return segments.segment_users(read_table(spark, tables_dir, "user_behavior"))


def hourly_pv_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each category's hourly page views for the next 24 hours."""
    return forecast.forecast_views(
        read_table(spark, tables_dir, "user_behavior"), CUTOFF_S
    )
