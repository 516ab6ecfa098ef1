"""Windowed aggregation and deduplication backed by Spark's built-in state store.

Without a watermark, these aggregates are exact no matter how late rows arrive. With one, Spark evicts old windows and
drops their late rows. The watermark advances once per micro-batch, so use this module for low-cost live results, and
:mod:`eventlens.streaming.event_time` when results must not depend on batch boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_ms
from eventlens.operators.ranking import rank_spans
from eventlens.operators.rows import union_by_name
from eventlens.operators.watermark import MAX_TIME_MS, MIN_TIME_MS, FRONTIER
from eventlens.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    clip,
    with_window_span,
)
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.streaming.microbatch import MicroBatch, Trigger, pin_settings, run_stream

# Spark's watermark starts at the epoch and would drop rows from reset clocks, so shift event times forward by this much.
CLOCK_SHIFT_MS = 10**14


def to_shifted_timestamp(time_ms: Column) -> Column:
    """Convert epoch milliseconds to the shifted timestamp used for Spark's watermark."""
    return F.timestamp_millis(time_ms + CLOCK_SHIFT_MS)


def aggregate_windows(
    stream: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    windows: SlidingWindows,
    aggregates: Sequence[Column],
    watermark_delay: str | None = None,
) -> DataFrame:
    """Aggregate by key and window. If ``watermark_delay`` is None, windows are never evicted."""
    return _with_window_end(
        _group_by_window(stream, keys, time_ms, windows, watermark_delay).agg(
            *aggregates
        )
    )


def count_distinct_per_window(
    stream: DataFrame,
    column: str,
    time_ms: Column,
    windows: SlidingWindows,
    watermark_delay: str,
) -> DataFrame:
    """Count distinct non-null values per window as ``cnt``. Streaming queries do not support distinct aggregates.

    Rows with a null value still advance the watermark, so exclude rows by nulling the column rather than filtering.
    """
    value_counts_df = _group_by_window(
        stream, [column], time_ms, windows, watermark_delay
    ).agg(F.count(column).alias("rows"))
    distinct_counts_df = value_counts_df.groupBy("window").agg(
        F.count_if(F.col("rows") > 0).alias("cnt")
    )
    return _with_window_end(distinct_counts_df).filter(F.col("cnt") > 0)


def append_rankings(
    stream: DataFrame,
    key: str,
    time_ms: Column,
    windows: SlidingWindows,
    watermark_delay: str,
    n: int,
    output: HadoopPath,
    trigger: Trigger,
) -> AppendTable:
    """Append the ``n`` most frequent keys of each window to ``rankings`` once the watermark has passed it.

    Spark's state store counts each row once, in a *pane* (a tumbling window that evenly divides every sliding window),
    and drops rows whose pane has closed. Panes are summed into windows only at ranking time. Rows with a null key only
    advance the watermark.
    """
    pin_settings(output, windows=windows, delay=watermark_delay)
    rankings = AppendTable(output / "rankings")
    pane_ms = math.gcd(windows.size_ms, windows.slide_ms)
    pane_last_ms = F.col(WINDOW_END) - 1

    def process_batch(batch: MicroBatch) -> None:
        prev_watermark = batch.progress.get(FRONTIER, MIN_TIME_MS)
        [observed_watermark] = batch.rows.agg(
            F.greatest(
                F.max("latest_ms") - duration_ms(watermark_delay), F.lit(prev_watermark)
            )
        ).first()
        watermark = batch.progress[FRONTIER] = (
            MAX_TIME_MS if batch.ends_input else observed_watermark
        )
        pane_versions_df = union_by_name(
            batch.rows.filter(F.col("cnt") > 0), batch.carried("panes")
        )
        panes_df = batch.cache(
            pane_versions_df.groupBy(key, WINDOW_END).agg(F.max("cnt").alias("cnt"))
        )
        batch.carry(
            "panes", panes_df.filter(windows.last_end(pane_last_ms) > watermark)
        )
        closed_df = clip(
            with_window_span(panes_df, pane_last_ms, windows).drop(WINDOW_END),
            windows,
            prev_watermark,
            watermark,
        )
        rankings.append(rank_spans(closed_df, key, windows, n), batch.id)

    aggregates = [F.count(key).alias("cnt"), F.max(time_ms).alias("latest_ms")]
    updates_df = aggregate_windows(
        stream,
        [key],
        time_ms,
        SlidingWindows(pane_ms, pane_ms),
        aggregates,
        watermark_delay,
    )
    run_stream(
        updates_df, output, process_batch, trigger, stateful=True, waits_for_time=True
    )
    return rankings


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. For use in a stateful job.

    ``dropDuplicates`` sends all copies of a row to one task, whereas an aggregate combines them before the shuffle.
    ``current_timestamp`` is constant within a batch, so a row is new if its minimum and maximum timestamps are equal.
    """
    grouped = stream.withColumn("_seen", F.current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def append_closed_windows(
    results_df: DataFrame,
    output: HadoopPath,
    name: str,
    trigger: Trigger,
    **settings: Any,
) -> DataFrame:
    """Append each window's results to the Parquet table ``name`` once the watermark has passed it, and read it back.

    Spark's watermark has no notion of end of input, so the latest windows stay open until later rows arrive. Resuming
    with different ``settings`` raises an error.
    """
    if trigger.ends_input:
        raise ValueError(
            "a job on Spark's own watermark cannot close its windows at the end of the input"
        )
    pin_settings(output, **settings)
    table_path = (output / name).path
    trigger.run(
        results_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path),
        output,
    )
    return output.spark.read.schema(results_df.schema).parquet(table_path)


def upsert_stream(
    updates_df: DataFrame,
    output: HadoopPath,
    name: str,
    keys: Sequence[str],
    trigger: Trigger,
    **settings: Any,
) -> KeyedTable:
    """Run a streaming aggregation and upsert each batch's updated rows into the table ``name``.

    Resuming with different ``settings`` raises an error.
    """
    pin_settings(output, **settings)
    table = KeyedTable(output / name, keys)
    run_stream(
        updates_df,
        output,
        lambda batch: table.upsert(batch.rows, batch.id),
        trigger,
        stateful=True,
    )
    return table


def _group_by_window(
    stream: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    windows: SlidingWindows,
    watermark_delay: str | None,
) -> GroupedData:
    timestamped_df = stream.withColumn("_time", to_shifted_timestamp(time_ms))
    if watermark_delay is not None:
        timestamped_df = timestamped_df.withWatermark("_time", watermark_delay)
    size = windows.size_ms
    slide = windows.slide_ms
    offset = CLOCK_SHIFT_MS % windows.slide_ms
    return timestamped_df.groupBy(
        *keys,
        F.window(
            "_time", *[f"{millis} milliseconds" for millis in (size, slide, offset)]
        ),
    )


def _with_window_end(df: DataFrame) -> DataFrame:
    end_ms = F.unix_millis("window.end") - CLOCK_SHIFT_MS
    return df.withColumn("window", end_ms).withColumnRenamed("window", WINDOW_END)
