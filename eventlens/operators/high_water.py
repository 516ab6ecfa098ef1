"""Compute the high-water mark (the maximum over all preceding rows), avoiding a shuffle where possible.

The running maximum is a step function of ``seq`` with at most one step per distinct value. For timestamps rounded to
windows, its size therefore depends on the time range rather than the row count. Up to ``MAX_VALUES`` distinct values
it is broadcast as a lookup table; beyond that, a distributed running maximum is used.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.measures import greatest
from eventlens.operators.ordered import with_running_aggregates
from eventlens.operators.rows import evaluate_once

MAX_VALUES = 200_000
MAX_STEPS_PER_CELL = 128

SeqRangeValidator = Callable[[int | None, int | None], None]


def with_high_water_mark(
    rows: DataFrame,
    value: Column,
    name: str,
    start: int,
    validate_seq_range: SeqRangeValidator | None = None,
) -> tuple[DataFrame, int]:
    """Add a column with the maximum integer ``value`` over rows with a smaller ``seq``, or ``start`` if greater.

    Returns the DataFrame and the final high-water mark. ``validate_seq_range`` is called with the minimum and maximum
    ``seq``, which are computed in the same pass.
    """
    seq_range = F.min("seq").alias("seq"), F.max("seq").alias("last_seq")
    seq_ranges_df = rows.groupBy(F.greatest(value, F.lit(start)).alias("value")).agg(
        *seq_range
    )
    top_values = seq_ranges_df.orderBy(F.desc("value")).limit(MAX_VALUES + 1).toArrow()
    if validate_seq_range and top_values.num_rows <= MAX_VALUES:
        validate_seq_range(
            pc.min(top_values["seq"]).as_py(), pc.max(top_values["last_seq"]).as_py()
        )
    elif validate_seq_range:
        validate_seq_range(*rows.agg(*seq_range).first())
    top_values = top_values.filter(pc.greater(top_values["value"], start))
    if not top_values.num_rows:
        return rows.withColumn(name, F.lit(start).cast("long")), start
    final_mark = top_values["value"][0].as_py()
    if top_values.num_rows <= MAX_VALUES:
        index = _RunningMaxIndex(
            top_values["value"].to_numpy(), top_values["seq"].to_numpy(), start
        )
        if index.fullest_cell <= MAX_STEPS_PER_CELL:
            return index.look_up(rows, name), final_mark
    running_max_df = with_running_aggregates(
        rows, [], ["seq"], {name: greatest(value)}, inclusive=False
    )
    return running_max_df.withColumn(name, F.greatest(name, F.lit(start))), final_mark


class _RunningMaxIndex:
    """Index of the steps at which the running maximum increases, bucketed into equal-width ``seq`` ranges (cells).

    After a hash join on the cell, each row only has to search a few steps.
    """

    def __init__(
        self, descending_values: np.ndarray, first_seqs: np.ndarray, start: int
    ):
        is_new_max = first_seqs == np.minimum.accumulate(first_seqs)
        step_seqs = first_seqs[is_new_max][::-1]
        max_values = np.concatenate([[start], descending_values[is_new_max][::-1]])
        self._first = int(step_seqs[0])
        self._last = int(step_seqs[-1])
        self._cell_bits = min(
            63, (1 + (self._last - self._first) // len(step_seqs)).bit_length()
        )
        cell_ids = np.arange(
            self._first >> self._cell_bits, (self._last >> self._cell_bits) + 1
        )
        offsets = np.append(
            np.searchsorted(step_seqs >> self._cell_bits, cell_ids), len(step_seqs)
        )
        self.fullest_cell = np.diff(offsets).max()
        self._cells = pa.table(
            {
                "_cell": cell_ids,
                "_height_before": max_values[offsets[:-1]],
                "_steps": pa.ListArray.from_arrays(offsets, step_seqs),
                "_heights": pa.ListArray.from_arrays(offsets, max_values[1:]),
            }
        )

    def look_up(self, rows: DataFrame, name: str) -> DataFrame:
        seq = F.col("seq")
        cell_id = F.shiftright(
            F.least(F.greatest(seq, F.lit(self._first)), F.lit(self._last)),
            self._cell_bits,
        )
        cells_df = F.broadcast(rows.sparkSession.createDataFrame(self._cells))
        joined_df = rows.withColumn("_cell", cell_id).join(cells_df, "_cell", "left")
        num_prior_steps = (
            F.array_position(F.sort_array(F.array_append("_steps", seq)), seq).cast(
                "int"
            )
            - 1
        )
        running_max = F.coalesce(
            F.get("_heights", num_prior_steps - 1), "_height_before"
        )
        return evaluate_once(joined_df, {name: running_max}).select(*rows.columns, name)
