"""User-defined ordered folds per key that emit every intermediate result.

Use this only for non-associative folds. An associative fold can be expressed as a measure for
:func:`eventlens.operators.ordered.with_running_aggregates`, which avoids Python execution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.operators.callbacks import register_pickle_by_value
from eventlens.operators.joins import LookupTable
from eventlens.operators.ordered import with_row_number
from eventlens.operators.rows import union_by_name

register_pickle_by_value(__name__)

Record = dict[str, Any]
Scan = Callable[[pa.StructArray, np.ndarray], pa.StructArray]
PersistFn = Callable[[DataFrame], DataFrame]

_PARALLEL_PASSES = 4


@dataclass(frozen=True)
class Fold:
    """An ordered fold. ``step`` combines the accumulator with the next record; a key's first record is unchanged.

    ``set_up`` and ``tear_down`` run once per task. A key with more than ``block_rows`` rows is folded in parallel
    blocks, each of which first replays the preceding ``warm_up_rows``. Set that to the number of steps after which the
    result no longer depends on the initial state, or to 0 if it always does. It only affects performance.

    ``scan`` is an optional vectorized form of ``step``. It takes an array of records and a mask marking where the fold
    resets, and returns the array of results. The first record is always marked.
    """

    step: Callable[[Record, Record], Record]
    set_up: Callable[[], None] = lambda: None
    tear_down: Callable[[], None] = lambda: None
    warm_up_rows: int = 2000
    block_rows: int = 20_000
    scan: Scan | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.warm_up_rows <= self.block_rows:
            raise ValueError("the warm-up must fit into one block")

    def results(
        self, records: pa.StructArray, start_mask: np.ndarray
    ) -> pa.StructArray:
        if self.scan:
            return self.scan(records, start_mask).cast(records.type)
        states: list[Record] = []
        for is_start, record in zip(start_mask, records.to_pylist()):
            states.append(record if is_start else self.step(dict(states[-1]), record))
        return pa.array(states, records.type)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    fold: Fold,
    keep: PersistFn = materialize,
) -> DataFrame:
    """Replace each row's ``fields`` with the running fold of its key's records, in ``seq`` order.

    ``keep`` persists the folded blocks of hot keys while they are validated.
    """
    records_df = df.withColumn("_record", F.struct(*fields))
    if (
        fold.warm_up_rows
        and not df.groupBy(*keys)
        .count()
        .filter(F.col("count") > fold.block_rows)
        .isEmpty()
    ):
        folded_df = _fold_in_blocks(records_df, keys, fold, keep)
    else:
        folded_df = _fold_groups(records_df, keys, fold)
    return folded_df.select(
        *[
            F.col("_record")[name].alias(name) if name in fields else name
            for name in df.columns
        ]
    )


def _fold_groups(
    records_df: DataFrame, group_keys: Sequence[str], fold: Fold
) -> DataFrame:
    """Stream sorted partitions through the fold, holding one Arrow batch in memory regardless of group size."""
    flagged_df = records_df.withColumn(
        "_starts",
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("seq")) == 1,
    )
    record_index = flagged_df.columns.index("_record")

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold.set_up()
        try:
            carry: list[pa.StructArray] = []
            for batch in batches:
                record_type = pa.struct(
                    [field.with_nullable(True) for field in batch["_record"].type]
                )
                start_mask = np.append(
                    np.ones(len(carry), bool),
                    batch["_starts"].to_numpy(zero_copy_only=False),
                )
                states = fold.results(
                    pa.concat_arrays([*carry, batch["_record"].cast(record_type)]),
                    start_mask,
                )
                yield batch.set_column(record_index, "_record", states[len(carry) :])
                carry = [states[-1:]]
        finally:
            fold.tear_down()

    return (
        flagged_df.sortWithinPartitions(*group_keys, "seq")
        .mapInArrow(fold_partition, flagged_df.schema.toNullable())
        .drop("_starts")
    )


def _fold_in_blocks(
    records_df: DataFrame, keys: Sequence[str], fold: Fold, keep: PersistFn
) -> DataFrame:
    """Fold blocks in parallel, then validate the results at block boundaries.

    A block's warm-up ends on the last row of the previous block. If both agree on that row, all later results match a
    sequential fold. Every block after a key's first mismatched boundary is recomputed, seeded with the validated
    result at that boundary. This handles values that propagate indefinitely, such as NaN. Rows that are still
    unvalidated after a few such passes fall back to a sequential fold.
    """
    block_offset = (F.col("_row_no") - 1) % fold.block_rows
    primary_block = F.col("_row_no") - 1 - block_offset
    is_primary = F.col("_block") == primary_block
    is_validated = F.col("_row_no") <= F.col("_seam")
    is_warm_up = block_offset >= fold.block_rows - fold.warm_up_rows
    block_ids = F.when(
        is_warm_up, F.array(primary_block, primary_block + fold.block_rows)
    ).otherwise(F.array(primary_block))
    numbered_df = with_row_number(records_df, keys, ["seq"], "_row_no").withColumn(
        "_key", F.struct(*keys)
    )
    pending_df = exploded_df = numbered_df.withColumn("_block", F.explode(block_ids))
    validated_dfs = []
    for _ in range(_PARALLEL_PASSES):
        folded_df = keep(_fold_groups(pending_df, ["_key", "_block"], fold))
        boundaries = folded_df.filter(block_offset == fold.block_rows - 1).groupBy(
            "_key", "_row_no"
        )
        boundaries = boundaries.agg(
            F.count_distinct("_record").alias("_versions"),
            F.max_by("_record", is_primary).alias("_carry"),
        )
        mismatches_df = boundaries.filter(F.col("_versions") > 1)
        if mismatches_df.isEmpty():
            return union_by_name(*validated_dfs, folded_df.filter(is_primary)).select(
                *records_df.columns
            )
        first_mismatch = F.min("_row_no").alias("_seam"), F.min_by(
            "_carry", "_row_no"
        ).alias("_carry")
        mismatch_lookup = LookupTable(
            mismatches_df.groupBy("_key").agg(*first_mismatch),
            ["_key"],
            F.length(F.to_json(F.struct("*"))),
        )
        validated_dfs.append(
            mismatch_lookup.join(folded_df.filter(is_primary), "left").filter(
                F.col("_seam").isNull() | is_validated
            )
        )
        retry_df = materialize(mismatch_lookup.join(exploded_df).filter(~is_validated))
        seeds_df = retry_df.select(
            "_key", "_block", F.col("_carry").alias("_record")
        ).dropDuplicates(["_key", "_block"])
        pending_df = union_by_name(retry_df.select(*exploded_df.columns), seeds_df)
    fallback_df = _fold_groups(
        union_by_name(retry_df.filter(is_primary), seeds_df.dropDuplicates(["_key"])),
        ["_key"],
        fold,
    )
    return union_by_name(*validated_dfs, fallback_df.filter(is_primary)).select(
        *records_df.columns
    )
