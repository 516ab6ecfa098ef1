"""Pruning of rows that cannot affect a sliding window's top N, using one count per key and half window.

Time is divided into *periods* of half a window. Every window contains one full period and overlaps at most its two
adjacent periods. If N keys each have at least ``threshold`` rows in the full period, a top-N key has at least that
many in the window, and therefore at least a third of that in one of the three periods. Rows that share no window with
such a period for their key can be dropped: top-N keys keep their exact counts, and other counts can only decrease.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.functions.time import floor_div
from eventlens.operators.joins import LookupTable
from eventlens.operators.ranking import RANK, top_n
from eventlens.operators.windows import SlidingWindows

_PERIOD = "_period"
_PERIODS_TOUCHED = 3


class TopNCandidates:
    """Per period, the values of a non-null ``key`` that may be among the ``n`` most frequent in an overlapping window.

    Thresholds use only rows matching ``is_certain``, which are guaranteed to count in all their windows, so the
    candidate set stays valid whichever other rows a window ignores. Its size depends on the time range and on how many
    keys have counts close to the top N.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        time_ms: Column,
        windows: SlidingWindows,
        n: int,
        is_certain: Column,
    ):
        if windows.size_ms % 2:
            raise ValueError(
                "a shortlist needs windows of an even number of milliseconds"
            )
        self._period = floor_div(time_ms, windows.size_ms // 2)
        counts_df = rows.groupBy(key, self._period.alias(_PERIOD)).agg(
            F.count("*").alias("_possible"), F.count_if(is_certain).alias("_certain")
        )
        # A threshold low enough for a single row to qualify prunes nothing, so skip such thresholds and counts of one.
        repeated_df = materialize(counts_df.filter(F.col("_possible") > 1))
        top_keys_df = top_n(
            repeated_df.filter(F.col("_certain") > _PERIODS_TOUCHED),
            [_PERIOD],
            "_certain",
            key,
            n,
        )
        min_thresholds_df = (
            _explode_adjacent_periods(top_keys_df.filter(F.col(RANK) == n), reach=1)
            .groupBy(_PERIOD)
            .agg(
                F.min("_certain").alias("_bar"),
                (F.count("*") == _PERIODS_TOUCHED).alias("_has_all_bars"),
            )
        )
        self._bars = LookupTable(min_thresholds_df, [_PERIOD])
        qualifying_df = self._bars.join(repeated_df).filter(
            F.col("_possible") * _PERIODS_TOUCHED >= F.col("_bar")
        )
        candidates_df = (
            _explode_adjacent_periods(qualifying_df, reach=_PERIODS_TOUCHED - 1)
            .select(key, _PERIOD)
            .distinct()
        )
        self._listed = LookupTable(
            candidates_df.withColumn("_is_listed", F.lit(True)), [key, _PERIOD]
        )

    def mark(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Flag rows a ranking may need: the key is a candidate, or one of the row's windows may have no threshold."""
        joined_df = self._listed.join(
            self._bars.join(rows.withColumn(_PERIOD, self._period), "left"), "left"
        )
        is_prunable = (
            F.col("_has_all_bars").eqNullSafe(True) & F.col("_is_listed").isNull()
        )
        return joined_df.select(*rows.columns, (~is_prunable).alias(output_col))


def _explode_adjacent_periods(rows: DataFrame, reach: int) -> DataFrame:
    """Replicate each row to its own period and to the ``reach`` periods on either side."""
    return rows.withColumn(
        _PERIOD, F.explode(F.sequence(F.col(_PERIOD) - reach, F.col(_PERIOD) + reach))
    )
