"""Entry points for the risk queries. Each reads from a directory of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.plans.risk import accounts, orders, payments
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.microbatch import AVAILABLE_NOW_AND_FINALIZE


def login_fail_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair of consecutive failed logins by a user within two seconds."""
    return accounts.alert_on_failed_logins(
        stream_table(spark, tables, "login_log"), create_scratch_dir(spark)
    ).read()


def shared_ip_account_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the groups of accounts linked by shared IP addresses."""
    return accounts.group_users_by_shared_ip(read_table(spark, tables, "login_log"))


def order_pay_timeouts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each order's payment outcome against a 15-minute deadline."""
    order_events = stream_table(spark, tables, "order_log")
    return orders.track_order_payments(
        order_events, create_scratch_dir(spark), trigger=AVAILABLE_NOW_AND_FINALIZE
    ).read()


def payment_receipt_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Return matched payments and receipts, plus the unmatched rows from both sides."""
    order_events = stream_table(spark, tables, "order_log")
    receipts = stream_table(spark, tables, "receipt_log")
    return payments.reconcile_payments(
        order_events, receipts, create_scratch_dir(spark)
    ).read()
