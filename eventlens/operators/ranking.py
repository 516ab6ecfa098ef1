"""Top-N rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.rows import repartition_for_explode
from eventlens.operators.windows import (
    SPAN_COLUMNS,
    WINDOW_END,
    SlidingWindows,
    explode_windows,
    to_disjoint_span_counts,
)

RANK = "rank_no"


def top_n(
    df: DataFrame, group_cols: Sequence[str], score_col: str, key: str, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, ranked in ``rank_no``, breaking ties by ascending key.

    For ``n`` up to 1,000 Spark plans a group limit on both sides of the shuffle, so each task sends at most ``n`` rows
    per group regardless of group size.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, got {n}")
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(score_col), key)
    )
    return df.withColumn(RANK, rank).filter(F.col(RANK) <= n)


def rank_spans(
    spans_df: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return the ``n`` keys with the highest total ``cnt`` in each window, given per-span counts.

    A key outranked by ``n`` others with an identical span cannot be in the top N of any window in that span. This
    prunes the long tail of rare keys before the spans are exploded into windows.
    """
    candidates_df = top_n(
        to_disjoint_span_counts(spans_df, [key], windows), SPAN_COLUMNS, "cnt", key, n
    ).drop(RANK)
    ranked_df = top_n(
        explode_windows(repartition_for_explode(candidates_df, *SPAN_COLUMNS), windows),
        [WINDOW_END],
        "cnt",
        key,
        n,
    )
    return ranked_df.select(WINDOW_END, RANK, key, "cnt")
