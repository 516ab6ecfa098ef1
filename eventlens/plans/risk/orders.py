"""Track each order from creation to payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_s
from eventlens.operators.joins import anti_join
from eventlens.operators.rows import filter_not_null
from eventlens.operators.watermark import MAX_TIME_MS, MIN_TIME_MS
from eventlens.sinks.tables import BucketedTable, KeyedTable
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)

CREATE, PAY = "create", "pay"
PAID, PENDING = "paid", "pending"


def track_order_payments(
    order_events: DataFrame,
    output: HadoopPath,
    *,
    deadline: str = "15 minutes",
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert each order's outcome into ``orders``, and also list abnormal outcomes in ``problem_orders``.

    An unpaid order is ``pending`` until the stream's event time passes its deadline, then becomes a ``timeout``. Late
    events are never dropped: they correct the outcome and remove the order from ``problem_orders`` if it was paid
    on time.
    """
    deadline_s = duration_s(deadline)
    orders = KeyedTable(output / "orders", ["order_id"])
    problem_orders = BucketedTable(output / "problem_orders", ["order_id"])

    def process_batch(batch: MicroBatch) -> None:
        batch.pin(deadline_s=deadline_s)
        candidates = batch.rows.drop("latest_s").withColumn("has_news", F.lit(True))
        if (pending_orders := batch.carried("pending")) is not None:
            idle_orders = anti_join(
                pending_orders, candidates, ["order_id"]
            ).withColumn("has_news", F.lit(False))
            candidates = candidates.unionByName(idle_orders)
        classified = candidates.withColumn(
            "outcome",
            _classify_order_outcome(deadline_s, _advance_max_event_time(batch)),
        )
        is_pending = F.col("outcome") == PENDING
        batch.carry(
            "pending", classified.filter(is_pending).drop("has_news", "outcome")
        )
        changed = classified.filter(F.col("has_news") | ~is_pending).drop("has_news")
        orders.upsert(changed, batch.id)
        existing_problems = problem_orders.lookup(
            changed, ["order_id"], before=batch.id
        )
        problem_orders.replace(
            existing_problems,
            changed.filter(~F.col("outcome").isin(PAID, PENDING)),
            batch.id,
        )

    event_type = F.col("event_type")
    event_time = F.col("epoch_s")
    valid_events = filter_not_null(
        order_events.filter(event_type.isin(CREATE, PAY)), "order_id", "epoch_s"
    )
    order_times = valid_events.groupBy("order_id").agg(
        F.min(F.when(event_type == CREATE, event_time)).alias("created_epoch_s"),
        F.min(F.when(event_type == PAY, event_time)).alias("paid_epoch_s"),
        F.max(event_time).alias("latest_s"),
    )
    run_stream(
        order_times, output, process_batch, trigger, stateful=True, waits_for_time=True
    )
    return orders


def _advance_max_event_time(batch: MicroBatch) -> int:
    """Update and return the maximum event time seen so far, or return ``MAX_TIME_MS`` at the end of input."""
    if batch.ends_input:
        return MAX_TIME_MS
    previous_max = F.lit(batch.progress.get("clock_s", MIN_TIME_MS))
    [batch.progress["clock_s"]] = batch.rows.agg(
        F.greatest(F.max("latest_s"), previous_max)
    ).first()
    return batch.progress["clock_s"]


def _classify_order_outcome(deadline_s: int, max_event_time_s: int) -> Column:
    created_at = F.col("created_epoch_s")
    paid_at = F.col("paid_epoch_s")
    return (
        F.when(created_at.isNull(), "no_create")
        .when(paid_at.isNull() & (created_at + deadline_s >= max_event_time_s), PENDING)
        .when(paid_at.isNull(), "timeout")
        .when(paid_at < created_at, "paid_before_create")
        .when(paid_at <= created_at + deadline_s, PAID)
        .otherwise("paid_late")
    )
