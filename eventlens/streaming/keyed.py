"""Stateful per-key operators that run incrementally across micro-batches.

Each operator stores a small amount of state per key in a table and reads only the buckets for the keys in the batch.
The micro-batch goes through the same distributed operator as in batch mode, so a hot key is never confined to a single
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY_S, floor_div, floor_to_multiple
from eventlens.operators.count_windows import ROW_NO, WINDOW_ROWS, CountWindows
from eventlens.operators.folds import Fold, fold_by_key
from eventlens.operators.measures import (
    Measures,
    combine,
    select_measure_inputs,
    row_count,
)
from eventlens.operators.ordered import with_running_aggregates
from eventlens.operators.rows import union_by_name
from eventlens.streaming.microbatch import MicroBatch


def update_running_aggregates(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    inclusive: bool = True,
) -> DataFrame:
    """Return this batch's rows with running aggregates over the whole stream so far.

    This is the incremental version of :func:`eventlens.operators.ordered.with_running_aggregates`.
    """
    totals_table = batch.state.keyed("running_totals", keys)
    seed_df = totals_table.lookup(df, keys, before=batch.id)
    totals_table.upsert(
        combine(
            union_by_name(select_measure_inputs(df, keys, measures), seed_df),
            keys,
            measures,
        ),
        batch.id,
    )
    return with_running_aggregates(
        df, keys, order_by, measures, inclusive=inclusive, seed=seed_df
    )


def update_count_windows(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    windows: CountWindows,
    measures: Measures,
) -> DataFrame:
    """Return the count windows completed by this batch. Incomplete windows are kept in state for the next batch."""
    batch.pin(windows=windows)
    numbered_df = update_running_aggregates(
        batch, df, keys, ["seq"], {ROW_NO: row_count()}
    )
    windows_df = batch.cache(
        windows.fill(numbered_df, keys, measures, batch.carried("unfinished_windows"))
    )
    batch.carry("unfinished_windows", windows_df.filter(~windows.is_full()))
    return windows_df.filter(windows.is_full()).drop(WINDOW_ROWS)


def update_fold(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    fold: Fold,
) -> DataFrame:
    """Return the running fold result for each row in this batch, seeded with each key's last stored result."""
    state_table = batch.state.keyed("last_steps", keys)
    seeded_df = union_by_name(
        df.withColumn("_is_new", F.lit(True)),
        state_table.lookup(df, keys, before=batch.id),
    )
    folded_df = batch.cache(
        fold_by_key(seeded_df, keys, fields, fold, batch.cache)
        .filter("_is_new")
        .drop("_is_new")
    )
    latest_df = folded_df.groupBy(*keys).agg(
        F.max_by(F.struct(*folded_df.columns), "seq").alias("step")
    )
    state_table.upsert(latest_df.select("step.*"), batch.id)
    return folded_df


def append_and_lookup_history(
    batch: MicroBatch, df: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame | None:
    """Add distinct rows to the job's history, and return rows from earlier batches with the same keys and nearby times.

    The result includes every stored row whose ``epoch_s`` is within ``max_gap_s`` of a new row. It consists of whole
    time buckets wider than ``max_gap_s``, so no row is missing between two returned rows at most that far apart. An
    output that depends only on such neighbours can therefore be updated incrementally by diffing it with and without
    the new rows.
    """
    batch.pin(reach_s=max_gap_s)
    history_table = batch.state.keyed(
        "history", ["day", "cell", *df.columns], partition_by=["day"]
    )
    bucket_width_s = max_gap_s + 1
    time_bucket = floor_to_multiple(F.col("epoch_s"), bucket_width_s)
    day = floor_div(F.col("cell"), DAY_S)
    history_table.upsert(
        df.withColumn("cell", time_bucket).withColumn("day", day), batch.id
    )
    nearby_buckets_df = df.select(
        *keys,
        F.explode(
            F.array(
                time_bucket - bucket_width_s, time_bucket, time_bucket + bucket_width_s
            )
        ).alias("cell"),
    )
    history_df = history_table.lookup(
        nearby_buckets_df.withColumn("day", day),
        ["day", "cell", *keys],
        before=batch.id,
    )
    return None if history_df is None else history_df.select(*df.columns)
