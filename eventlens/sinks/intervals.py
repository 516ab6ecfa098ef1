"""A keyed table of time intervals that supports overlap lookups with partition pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import floor_div
from eventlens.sinks.tables import MAX_LISTED_PARTITIONS, KeyedTable

_FIRST_DAY, _LAST_DAY = "_first_day", "_last_day"


class IntervalTable(KeyedTable):
    """A table with one row per owner key and interval from ``start`` to ``end``.

    ``day_length`` is the length of a day in the unit of those columns. The table is partitioned by both the first and
    the last day, so a multi-day interval can be looked up by any day it covers.
    """

    def __init__(
        self,
        path: HadoopPath,
        owner_keys: Sequence[str],
        start: str,
        end: str,
        day_length: int,
    ):
        super().__init__(path, [*owner_keys, start, end], [_FIRST_DAY, _LAST_DAY])
        self.owners = list(owner_keys)
        self.start = start
        self.end = end
        self._day_length = day_length

    def touching(
        self, rows: DataFrame, lower_bound: Column, upper_bound: Column, before: int
    ) -> DataFrame | None:
        """Return stored intervals that overlap ``[lower_bound, upper_bound]`` of a row with the same owner key.

        Ranges are merged per owner key and start day, so intervals in the gaps between them are also returned.
        Returns None if ``rows`` covers no days or no batch precedes ``before``.
        """
        if not self._changes.batches.ids(before):
            return None
        days_df = rows.select(
            F.explode(F.sequence(self._day(lower_bound), self._day(upper_bound))).alias(
                "day"
            )
        ).distinct()
        days = [row.day for row in days_df.take(MAX_LISTED_PARTITIONS + 1)]
        if not days:
            return None
        if len(days) <= MAX_LISTED_PARTITIONS:
            partition_filter = F.exists(
                F.lit(days),
                lambda day: day.between(F.col(_FIRST_DAY), F.col(_LAST_DAY)),
            )
        else:
            min_day, max_day = days_df.agg(F.min("day"), F.max("day")).first()
            partition_filter = (F.col(_FIRST_DAY) <= max_day) & (
                F.col(_LAST_DAY) >= min_day
            )
        owner_key = F.struct(*self.owners)
        ranges = rows.groupBy(owner_key.alias("_owner"), self._day(lower_bound))
        ranges = ranges.agg(
            F.min(lower_bound).alias("_low"), F.max(upper_bound).alias("_high")
        )
        join_condition = [
            owner_key == F.col("_owner"),
            F.col(self.start) <= F.col("_high"),
            F.col(self.end) >= F.col("_low"),
        ]
        return self.read(
            before,
            lambda df: df.filter(partition_filter).join(
                ranges, join_condition, "left_semi"
            ),
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                _FIRST_DAY: self._day(F.col(self.start)),
                _LAST_DAY: self._day(F.col(self.end)),
            }
        )

    def _day(self, time_col: Column) -> Column:
        return floor_div(time_col, self._day_length)
