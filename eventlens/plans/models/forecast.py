"""Next-day page view forecast per category and hour.

A category's forecast is the site-wide forecast multiplied by the category's share of that hour. Site-wide hourly views
are estimated from days of the same type (weekday or weekend) and adjusted for trend. Category shares are estimated
from all days. Both use the full history, with exponential decay giving recent days more weight.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.functions.time import DAY_S, HOUR_MS, HOUR_S, SECOND_MS, floor_div
from eventlens.operators.windows import WINDOW_END
from eventlens.sources.clicks import filter_valid_views

FORECAST_HORIZON_HOURS = 24
# 2000-01-01 UTC. Earlier timestamps come from clocks that were reset.
MIN_VALID_EPOCH_S = 946_684_800
DAILY_DECAY = 0.85
TYPICAL_DAILY_GROWTH = 0.02
# Number of views in an hour of the day at which a category's own seasonality has the same weight as the site's.
SEASONALITY_PRIOR_VIEWS = 200

# Until cumulative views exceed this share of the total, the feed has not started and empty hours are missing data.
_OUTLIER_SHARE = 1e-3
# Cap growth well below the decay rate so that older days always have less weight.
_MAX_DAILY_GROWTH = 0.1
_OTHER_DAY_TYPE_WEIGHT = 1e-3
_EPOCH_WEEKDAY = 3


def forecast_views(
    clicks: DataFrame, cutoff_s: int, earliest_s: int = MIN_VALID_EPOCH_S
) -> DataFrame:
    """Return ``pv_forecast`` for each category viewed before ``cutoff_s`` and each of the following 24 hours.

    Views before ``earliest_s`` are not counted, but their categories still appear in the output. Site-wide hourly
    totals from ``earliest_s`` onwards are collected to the driver.
    """
    views = filter_valid_views(clicks, "category_id").filter(
        F.col("epoch_s") < cutoff_s
    )
    # A slot is an hour offset from the cutoff; the last hour before the cutoff is -1.
    slot = F.when(
        F.col("epoch_s") >= earliest_s, floor_div(F.col("epoch_s") - cutoff_s, HOUR_S)
    )
    history = materialize(views.groupBy("category_id", slot.alias("slot")).count())

    slot_totals = dict(
        history.filter(F.col("slot").isNotNull()).groupBy("slot").sum("count").collect()
    )
    site_views = np.zeros(
        -(min(slot_totals, default=-1) // FORECAST_HORIZON_HOURS)
        * FORECAST_HORIZON_HOURS
    )
    site_views[list(slot_totals)] = list(slot_totals.values())
    site_forecast, site_profile = _fit_site_model(site_views, cutoff_s)

    age_days = -1 - floor_div(F.col("slot"), FORECAST_HORIZON_HOURS)
    weighted_views = F.coalesce(
        F.col("count") * F.pow(F.lit(DAILY_DECAY), age_days), F.lit(0.0)
    )
    hour_of_day = F.pmod("slot", F.lit(FORECAST_HORIZON_HOURS))
    hourly_sums = [
        F.sum(F.when(hour_of_day == hour, weighted_views).otherwise(0.0))
        for hour in range(FORECAST_HORIZON_HOURS)
    ]
    categories = history.groupBy("category_id").agg(
        F.sum(weighted_views).alias("total"), F.array(*hourly_sums).alias("hourly")
    )
    category_hours = categories.select(
        "category_id", "total", F.posexplode("hourly").alias("hour", "own")
    )

    share = F.col("total") / max(float(site_profile.sum()), 1e-9)
    baseline_views = share * F.get(F.lit(site_profile.tolist()), F.col("hour"))
    seasonal_factor = (F.col("own") + SEASONALITY_PRIOR_VIEWS) / (
        baseline_views + SEASONALITY_PRIOR_VIEWS
    )
    return category_hours.select(
        "category_id",
        ((F.col("hour").cast("long") + 1) * HOUR_MS + cutoff_s * SECOND_MS).alias(
            WINDOW_END
        ),
        (
            F.get(F.lit(site_forecast.tolist()), F.col("hour"))
            * share
            * seasonal_factor
        ).alias("pv_forecast"),
    )


def _fit_site_model(
    site_views: np.ndarray, cutoff_s: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the site-wide forecast and the recency-weighted historical views for each hour of the forecast day."""
    slot_starts_s = cutoff_s + HOUR_S * np.arange(
        -len(site_views), FORECAST_HORIZON_HOURS
    )
    is_weekend = ((slot_starts_s // DAY_S + _EPOCH_WEEKDAY) % 7 >= 5).reshape(
        -1, FORECAST_HORIZON_HOURS
    )
    views_by_day = site_views.reshape(-1, FORECAST_HORIZON_HOURS)
    days_ago = np.arange(len(views_by_day), 0, -1)[:, np.newaxis]
    recency = DAILY_DECAY ** (days_ago - 1)
    is_observed = (
        (site_views > 0) | (site_views.cumsum() > _OUTLIER_SHARE * site_views.sum())
    ).reshape(views_by_day.shape)
    weights = (
        recency
        * is_observed
        * np.where(is_weekend[:-1] == is_weekend[-1], 1.0, _OTHER_DAY_TYPE_WEIGHT)
    )
    is_complete_day = is_observed.all(axis=1) & views_by_day.any(axis=1)
    growth = _estimate_daily_growth(
        views_by_day.sum(axis=1),
        is_weekend[:-1].mean(axis=1),
        is_complete_day * recency[:, 0],
    )
    trend_adjusted = weights * np.exp(growth * days_ago * (weights > 0)) * views_by_day
    return trend_adjusted.sum(axis=0) / np.maximum(weights.sum(axis=0), 1e-12), (
        recency * views_by_day
    ).sum(axis=0)


def _estimate_daily_growth(
    daily_totals: np.ndarray, weekend_share: np.ndarray, weights: np.ndarray
) -> float:
    """Estimate the slope of the log daily totals by weighted least squares, controlling for weekends.

    The slope is shrunk towards 0 according to its variance.
    """
    has_weight = weights > 0
    sqrt_weights = np.sqrt(weights)
    design = np.column_stack(
        [
            np.arange(-len(daily_totals), 0) * sqrt_weights,
            sqrt_weights,
            weekend_share * sqrt_weights,
        ]
    )[has_weight]
    residual_dof = len(design) - design.shape[1]
    if residual_dof < 1:
        return 0.0
    response = np.log(daily_totals[has_weight]) * sqrt_weights[has_weight]
    design_pinv = np.linalg.pinv(design)
    coefficients = design_pinv @ response
    slope_variance = (
        np.sum((response - design @ coefficients) ** 2)
        / residual_dof
        * np.sum(design_pinv[0] ** 2)
    )
    slope = (
        coefficients[0]
        * TYPICAL_DAILY_GROWTH**2
        / (TYPICAL_DAILY_GROWTH**2 + slope_variance)
    )
    return float(np.clip(slope, -_MAX_DAILY_GROWTH, _MAX_DAILY_GROWTH))
