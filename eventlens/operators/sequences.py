"""Per-key event sequence analysis: funnels, as-of joins and transitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.operators.joins import salted_join
from eventlens.operators.measures import greatest
from eventlens.operators.ordered import PREVIOUS, with_running_aggregates, with_previous
from eventlens.operators.rows import union_by_name, filter_not_null

MATCH = "match"


def compute_funnel(
    df: DataFrame,
    group_col: str,
    actor_col: str,
    time_col: str,
    stages: Mapping[str, Column],
) -> DataFrame:
    """Count the actors in each group who reach each stage of a funnel with two or more stages.

    An actor reaches the first stage at their earliest matching row, and each later stage at their earliest matching
    row at or after the previous stage. The final stage only needs their latest matching row.
    """
    keys = [group_col, actor_col]
    event_time = F.col(time_col)
    df = filter_not_null(df, *keys, time_col)
    (prev_stage, is_first_stage), *middle_stages, (final_stage, is_final_stage) = (
        stages.items()
    )
    funnel_df = (
        df.filter(is_first_stage | is_final_stage)
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_first_stage, event_time)).alias(prev_stage),
            F.max(F.when(is_final_stage, event_time)).alias(final_stage),
        )
        .filter(F.col(prev_stage).isNotNull())
    )
    for stage, condition in middle_stages:
        joined_df = salted_join(
            materialize(df.filter(condition).select(*keys, time_col).distinct()),
            funnel_df,
            keys,
            "right",
        )
        funnel_df = joined_df.groupBy(*funnel_df.columns).agg(
            F.min(F.when(event_time >= F.col(prev_stage), event_time)).alias(stage)
        )
        prev_stage = stage
    funnel_df = funnel_df.withColumn(
        final_stage, F.when(F.col(final_stage) >= F.col(prev_stage), F.col(final_stage))
    )
    return funnel_df.groupBy(group_col).agg(
        *[F.count(stage).alias(stage) for stage in stages]
    )


def as_of_join(
    events_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Match each distinct key and time in ``events_df`` to the latest candidate in ``[time - tolerance, time]``.

    ``match`` is a struct of the candidate's time and ``columns``, which also break ties, or null if nothing matches.
    Both sides are unioned into a single timeline, which avoids generating event-candidate pairs.
    """
    timeline_df = union_by_name(
        events_df.select(*keys, time_col, F.lit(True).alias("_is_event")),
        candidates_df.select(
            *keys, time_col, F.struct(time_col, *columns).alias("_candidate")
        ),
    )
    agg_exprs = [F.max(name).alias(name) for name in ("_is_event", "_candidate")]
    deduped_df = (
        filter_not_null(timeline_df, *keys, time_col)
        .groupBy(*keys, time_col)
        .agg(*agg_exprs)
    )
    running_df = with_running_aggregates(
        deduped_df, keys, [time_col], {MATCH: greatest(F.col("_candidate"))}
    )
    within_tolerance = F.col(time_col) - F.col(MATCH)[time_col] <= tolerance
    return running_df.filter(F.col("_is_event")).select(
        *keys, time_col, F.when(within_tolerance, F.col(MATCH)).alias(MATCH)
    )


def moves(
    df: DataFrame, actor_col: str, time_col: str, location_col: str, max_gap: int
) -> DataFrame:
    """Return the actor, ``source`` and ``target`` of each location change between consecutive rows within ``max_gap``."""
    lagged_df = with_previous(
        df.select(actor_col, time_col, "seq", location_col),
        [actor_col],
        [time_col, "seq"],
        [location_col],
    )
    prev_row = F.col(PREVIOUS)
    is_transition = (F.col(time_col) - prev_row[time_col] <= max_gap) & (
        F.col(location_col) != prev_row[location_col]
    )
    return lagged_df.filter(is_transition).select(
        actor_col,
        prev_row[location_col].alias("source"),
        F.col(location_col).alias("target"),
    )
