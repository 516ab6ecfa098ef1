"""Purchase propensity: a logistic regression model of the probability that a user buys within a day.

The model is trained on the last days before the cutoff. Each example holds a user's point-in-time features at the
start of one of those days, labelled with whether they made a purchase during it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.functions.time import DAY_S, HOUR_S, floor_div
from eventlens.operators.rows import filter_not_null
from eventlens.sources.clicks import BEHAVIOR_COUNT_COLUMNS


def predict_purchases(
    clicks: DataFrame, cutoff_s: int, training_days: int = 2
) -> DataFrame:
    """Return each known user's ``past_events`` and ``buy_probability`` for the day starting at ``cutoff_s``."""
    snapshots = materialize(
        _build_feature_snapshots(
            _aggregate_daily_activity(clicks, cutoff_s), training_days
        )
    )
    snapshots = snapshots.withColumn("features", array_to_vector("features"))
    training_df = snapshots.filter(F.col("as_of") < 0)
    scoring_df = snapshots.filter(F.col("as_of") == 0)
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        scoring_df = (
            LogisticRegression(regParam=1 / num_examples, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "user_id", "past_events", probability.alias("buy_probability")
    )


def _aggregate_daily_activity(clicks: DataFrame, cutoff_s: int) -> DataFrame:
    """Aggregate activity before the cutoff per user and ``day``, where the last day before the cutoff is -1."""
    history = filter_not_null(clicks, "user_id").filter(F.col("epoch_s") < cutoff_s)
    return history.groupBy(
        "user_id", floor_div(F.col("epoch_s") - cutoff_s, DAY_S).alias("day")
    ).agg(
        F.count("*").alias("events"),
        F.max(F.col("epoch_s") - cutoff_s).alias("last_s"),
        *[
            F.count_if(F.col("behavior") == behavior).alias(name)
            for name, behavior in BEHAVIOR_COUNT_COLUMNS.items()
        ],
    )


def _build_feature_snapshots(
    daily_activity: DataFrame, training_days: int
) -> DataFrame:
    """Build each known user's features at the start of day ``as_of``, labelled with whether they bought that day."""
    day, as_of = F.col("day"), F.col("as_of")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    count_cols = [F.col(name) for name in ("events", "carts", "favs", "buys")]
    features = [
        *[sum_if(count_col, day < as_of) for count_col in count_cols],
        *[sum_if(count_col, day == as_of - 1) for count_col in count_cols],
        F.count_if(day < as_of),
        F.count_if((day < as_of) & (F.col("buys") > 0)),
        F.min(F.when(day < as_of, as_of * DAY_S - F.col("last_s"))) / HOUR_S,
    ]
    exploded = daily_activity.withColumn(
        "as_of", F.explode(F.sequence(F.lit(-training_days), F.lit(0)))
    )
    snapshots = exploded.groupBy("user_id", "as_of").agg(
        sum_if(F.col("events"), day < as_of).alias("past_events"),
        F.array(*map(F.log1p, features)).alias("features"),
        (sum_if(F.col("buys"), day == as_of) > 0).cast("double").alias("label"),
    )
    return snapshots.filter(F.col("past_events") > 0)
