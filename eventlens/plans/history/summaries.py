"""Summary tables that are updated incrementally as clicks arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import BatchDirectories, HadoopPath, create_scratch_dir
from eventlens.functions.time import DAY_MS, DAY_S, floor_div, seconds_to_ms, utc_date
from eventlens.operators.rows import union_by_name, filter_not_null
from eventlens.sinks.tables import KeyedTable, write_once
from eventlens.sources.clicks import BEHAVIOR_COUNT_COLUMNS, count_behaviors
from eventlens.streaming.microbatch import AVAILABLE_NOW, Trigger
from eventlens.streaming.native import upsert_stream

# A load's batch ID is arrival_day * MAX_LOADS_PER_DAY plus the number of previous loads for that day.
MAX_LOADS_PER_DAY = 100_000

_ITEM_DAY_KEYS = ["event_date", "item_id"]


def track_users(
    clicks: DataFrame, output: HadoopPath, *, trigger: Trigger = AVAILABLE_NOW
) -> KeyedTable:
    """Upsert one row per user into ``users``. ``last_*`` columns use event time, so late clicks never replace newer ones."""
    latest_click = F.max(F.struct("epoch_s", "seq", "item_id", "behavior"))
    users = (
        filter_not_null(clicks, "user_id", "epoch_s")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("epoch_s").alias("first_epoch_s"),
            *[
                latest_click[name].alias(f"last_{name}")
                for name in ("epoch_s", "item_id", "behavior")
            ],
        )
    )
    return upsert_stream(users, output, "users", ["user_id"], trigger)


def load_daily_item_counts(
    clicks: DataFrame, output: HadoopPath, *, until: str | None = None
) -> KeyedTable:
    """Incrementally load click counts into the ``item_days`` table, which is partitioned by event date.

    Each arrival day is one increment, and a rerun resumes from the first incomplete one. The latest loaded day is
    recomputed and only changed rows are written, so new arrivals are included without double counting.
    Earlier arrival days are not reloaded, and a ``ValueError`` is raised if they have gained rows. Late clicks update
    only their own event dates. Clicks that arrived on or after the date ``until`` are deferred to a later run.

    ``clicks`` may be the full history or a subset of arrival days, but must contain all rows to date for each such day.
    """
    table = KeyedTable(
        output / "item_days", _ITEM_DAY_KEYS, partition_by=["event_date"]
    )
    last_batch_id = max(table.batch_ids(), default=None)
    last_day = None if last_batch_id is None else last_batch_id // MAX_LOADS_PER_DAY
    input_days = _validate_arrivals(
        clicks, last_day, BatchDirectories(output / "_state" / "arrivals")
    )

    end_day = (
        None if until is None else (date.fromisoformat(until) - date(1970, 1, 1)).days
    )
    pending = count_behaviors_by_arrival_day(clicks, last_day, end_day)
    existing = None
    if last_day is not None:
        existing = table.lookup(
            pending,
            _ITEM_DAY_KEYS,
            (
                last_day * MAX_LOADS_PER_DAY
                if last_day in input_days
                else last_batch_id + 1
            ),
        )
    staging_dir = create_scratch_dir(output.spark) / "increments"
    increments = write_once(
        _compute_cumulative_totals(pending, existing),
        staging_dir,
        partition_by=["arrival_day"],
    )
    table.declare(increments.drop("arrival_day"))
    for (day,) in sorted(increments.select("arrival_day").distinct().collect()):
        updates = increments.filter(F.col("arrival_day") == day).drop("arrival_day")
        batch_id = day * MAX_LOADS_PER_DAY
        if day == last_day:
            updates = updates.subtract(
                table.lookup(updates, _ITEM_DAY_KEYS, before=last_batch_id + 1)
            )
            batch_id = last_batch_id + 1
            if updates.isEmpty():
                continue
        table.upsert(updates, batch_id)
    return table


def count_behaviors_by_arrival_day(
    clicks: DataFrame, start_day: int | None, end_day: int | None
) -> DataFrame:
    """Count behaviors per arrival day, event date and item, for arrivals in the epoch days ``[start_day, end_day)``."""
    dated_clicks = filter_not_null(
        _filter_by_arrival_day(clicks, start_day, end_day), "item_id", "epoch_s"
    )
    dated_clicks = dated_clicks.withColumns(
        {"arrival_day": _arrival_day(), "event_date": utc_date(seconds_to_ms())}
    )
    return count_behaviors(dated_clicks, ["arrival_day", *_ITEM_DAY_KEYS])


def _arrival_day() -> Column:
    return floor_div(F.unix_millis("arrived_at"), DAY_MS)


def _filter_by_arrival_day(
    clicks: DataFrame, start_day: int | None, end_day: int | None
) -> DataFrame:
    """Filter directly on the ``arrived_at`` column so that predicate pushdown can skip the other days."""
    if start_day is not None:
        clicks = clicks.filter(
            F.col("arrived_at") >= F.timestamp_seconds(F.lit(start_day * DAY_S))
        )
    if end_day is not None:
        clicks = clicks.filter(
            F.col("arrived_at") < F.timestamp_seconds(F.lit(end_day * DAY_S))
        )
    return filter_not_null(clicks, "arrived_at")


def _validate_arrivals(
    clicks: DataFrame, last_day: int | None, count_store: BatchDirectories
) -> set[int]:
    """Check and update the stored row counts per arrival day, and return the input's days from ``last_day`` onward.

    Earlier days are counted from file footers only, unless their total row count has changed.
    """

    def count_rows_by_day(start_day: int | None, end_day: int | None) -> dict[int, int]:
        return dict(
            _filter_by_arrival_day(clicks, start_day, end_day)
            .groupBy(_arrival_day())
            .count()
            .collect()
        )

    versions = count_store.ids()
    recent_counts = count_rows_by_day(last_day, None)
    stored_counts = dict(count_store[versions[-1]].read_json()) if versions else {}
    if last_day is not None:
        if clicks.count() - sum(recent_counts.values()) != sum(
            count for day, count in stored_counts.items() if day < last_day
        ):
            for day, count in count_rows_by_day(None, last_day).items():
                if count > stored_counts.get(day, 0):
                    raise ValueError(
                        f"rows of arrival day {day} were skipped: day {last_day} is already loaded"
                    )
        if 0 < recent_counts.get(last_day, 0) < stored_counts.get(last_day, 0):
            raise ValueError(
                f"arrival day {last_day} has fewer rows than were loaded; give all of them or none"
            )
    if stored_counts | recent_counts != stored_counts:
        count_store.publish_json(
            len(versions), sorted((stored_counts | recent_counts).items())
        )
    return set(recent_counts)


def _compute_cumulative_totals(
    pending: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Compute the running totals to upsert for each arrival day, covering the whole backlog in one pass."""
    window_spec = Window.partitionBy(*_ITEM_DAY_KEYS).orderBy(
        F.asc_nulls_first("arrival_day")
    )
    totals = union_by_name(pending, existing).withColumns(
        {name: F.sum(name).over(window_spec) for name in BEHAVIOR_COUNT_COLUMNS}
    )
    return filter_not_null(totals, "arrival_day")
