"""Reconcile order payments with receipts from payment providers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_s, floor_div
from eventlens.operators.changelog import IS_ADD, compute_changelog
from eventlens.operators.joins import SaltedJoinSide
from eventlens.operators.rows import union_by_name
from eventlens.plans.risk.orders import PAY
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.streaming.keyed import append_and_lookup_history
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import deduplicate_stream

MATCHED = "matched"
NO_RECEIPT = "no_receipt"
NO_PAYMENT = "no_payment"

_PAYMENT_COLUMNS = ["tx_id", "order_id", "paid_epoch_s"]
_RECEIPT_COLUMNS = ["tx_id", "pay_channel", "receipt_epoch_s"]


class ReconciliationResult(NamedTuple):
    """The three output tables of a reconciliation, which share the same schema."""

    matches: AppendTable
    unmatched_payments: KeyedTable
    unmatched_receipts: KeyedTable

    def read(self) -> DataFrame:
        return union_by_name(*[table.read() for table in self])


def reconcile_payments(
    order_events: DataFrame,
    receipts: DataFrame,
    output: HadoopPath,
    *,
    within: str = "5 seconds",
    trigger: Trigger = AVAILABLE_NOW,
) -> ReconciliationResult:
    """Append to ``matches`` each payment and receipt that share a transaction ID and are at most ``within`` apart.

    Other rows stay in ``unmatched_payments`` and ``unmatched_receipts`` until a match arrives, however late.
    Spark's native stream-stream join emits unmatched rows only after the watermark has evicted them from state.
    """
    within_s = duration_s(within)
    tables = ReconciliationResult(
        AppendTable(output / "matches"),
        KeyedTable(output / "unmatched_payments", _PAYMENT_COLUMNS),
        KeyedTable(output / "unmatched_receipts", _RECEIPT_COLUMNS),
    )

    def process_batch(batch: MicroBatch) -> None:
        history = append_and_lookup_history(
            batch,
            batch.rows.filter(_has_valid_join_keys("epoch_s")),
            ["tx_id"],
            within_s,
        )
        previous_results = (
            None if history is None else match_records(batch.cache(history), within_s)
        )
        changelog = batch.cache(
            compute_changelog(
                previous_results,
                match_records(union_by_name(batch.rows, history), within_s),
            )
        )
        tables.matches.append(
            changelog.filter(F.col("outcome") == MATCHED).drop(IS_ADD), batch.id
        )
        tables.unmatched_payments.apply(
            changelog.filter(F.col("outcome") == NO_RECEIPT), batch.id
        )
        tables.unmatched_receipts.apply(
            changelog.filter(F.col("outcome") == NO_PAYMENT), batch.id
        )

    payments = order_events.filter(F.col("event_type") == PAY).select(
        "tx_id", "order_id", "epoch_s"
    )
    records = union_by_name(
        payments.withColumn("is_payment", F.lit(True)),
        receipts.select("tx_id", "pay_channel", "epoch_s").withColumn(
            "is_payment", F.lit(False)
        ),
    )
    run_stream(
        deduplicate_stream(records), output, process_batch, trigger, stateful=True
    )
    return tables


def match_records(records: DataFrame, within_s: int) -> DataFrame:
    """Match deduplicated payments and receipts, keeping unmatched rows from both sides."""
    payments = (
        records.filter("is_payment")
        .select("tx_id", "order_id", "epoch_s")
        .toDF(*_PAYMENT_COLUMNS)
    )
    receipts = (
        records.filter(~F.col("is_payment"))
        .select("tx_id", "pay_channel", "epoch_s")
        .toDF(*_RECEIPT_COLUMNS)
    )
    joined = _join_by_time_bucket(
        payments, "paid_epoch_s", receipts, "receipt_epoch_s", within_s, "left"
    )
    payment_times = payments.drop("order_id").distinct()
    unmatched_receipts = _join_by_time_bucket(
        receipts,
        "receipt_epoch_s",
        payment_times,
        "paid_epoch_s",
        within_s,
        "left_anti",
    )
    outcome = F.when(F.col("receipt_epoch_s").isNull(), NO_RECEIPT).otherwise(MATCHED)
    return union_by_name(
        joined.select(
            outcome.alias("outcome"), *_PAYMENT_COLUMNS, *_RECEIPT_COLUMNS[1:]
        ),
        unmatched_receipts.withColumn("outcome", F.lit(NO_PAYMENT)),
    )


def _join_by_time_bucket(
    left: DataFrame,
    left_time_col: str,
    right: DataFrame,
    right_time_col: str,
    within_s: int,
    how: str,
) -> DataFrame:
    """Join on transaction ID and time bucket to reduce skew from placeholder IDs shared by many rows.

    Buckets that are still skewed are salted, and rows with invalid join keys bypass the join.
    """
    bucket_width_s = 2 * within_s + 1
    first_bucket, last_bucket = (
        floor_div(F.col(right_time_col) + offset, bucket_width_s)
        for offset in (-within_s, within_s)
    )
    right_bucketed = right.filter(_has_valid_join_keys(right_time_col)).withColumn(
        "cell", F.explode(F.sequence(first_bucket, last_bucket))
    )
    left_bucketed = left.filter(_has_valid_join_keys(left_time_col)).withColumn(
        "cell", floor_div(F.col(left_time_col), bucket_width_s)
    )
    is_within_tolerance = (
        F.abs(F.col(left_time_col) - F.col(right_time_col)) <= within_s
    )
    joined = (
        SaltedJoinSide(left_bucketed, ["tx_id", "cell"])
        .join(right_bucketed, how, is_within_tolerance)
        .drop("cell")
    )
    return union_by_name(joined, left.filter(~_has_valid_join_keys(left_time_col)))


def _has_valid_join_keys(time_col: str) -> Column:
    return (
        F.col("tx_id").isNotNull()
        & (F.col("tx_id") != "")
        & F.col(time_col).isNotNull()
    )
