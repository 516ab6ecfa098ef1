"""Detect attacks on accounts and find linked accounts in the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath, materialize
from eventlens.functions.time import duration_s
from eventlens.operators.graph import connected_components
from eventlens.operators.joins import salted_join
from eventlens.operators.ordered import PREVIOUS, with_previous
from eventlens.operators.rows import union_by_name, filter_not_null
from eventlens.sinks.tables import KeyedTable
from eventlens.streaming.keyed import append_and_lookup_history
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)


def alert_on_failed_logins(
    logins: DataFrame,
    output: HadoopPath,
    *,
    within: str = "2 seconds",
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Maintain a row in ``alerts`` for each pair of consecutive failed logins by a user at most ``within`` apart.

    Attempts are ordered by event time, so a late attempt can raise new alerts, or retract one if it falls between
    two failures.
    """
    within_s = duration_s(within)
    alerts = KeyedTable(output / "alerts", ["first_seq"])

    def process_batch(batch: MicroBatch) -> None:
        history = append_and_lookup_history(batch, batch.rows, ["user_id"], within_s)
        previous_alerts = (
            None if history is None else _find_consecutive_failures(history, within_s)
        )
        alerts.replace(
            previous_alerts,
            _find_consecutive_failures(union_by_name(batch.rows, history), within_s),
            batch.id,
        )

    is_failed = F.col("outcome").eqNullSafe("fail").alias("failed")
    attempts = filter_not_null(logins, "user_id", "epoch_s").select(
        "seq", "user_id", "epoch_s", is_failed
    )
    run_stream(attempts, output, process_batch, trigger)
    return alerts


def group_users_by_shared_ip(logins: DataFrame) -> DataFrame:
    """Group users into connected components, linking those who logged in successfully from the same IP address.

    Each user of an address is linked only to its minimum user ID, so the edge count is linear in its number of users.
    """
    successful_logins = filter_not_null(
        logins.filter((F.col("outcome") == "success") & (F.col("ip") != "")), "user_id"
    )
    ip_users = materialize(
        successful_logins.select("ip", F.col("user_id").alias("source")).distinct()
    )
    edges = salted_join(
        ip_users, ip_users.groupBy("ip").agg(F.min("source").alias("target")), ["ip"]
    )
    nodes = ip_users.select(F.col("source").alias("node")).distinct()
    user_groups = materialize(
        connected_components(nodes, edges).toDF("user_id", "group_id")
    )
    group_sizes = user_groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(user_groups, group_sizes, ["group_id"]).select(
        "user_id", "group_id", "group_size"
    )


def _find_consecutive_failures(attempts: DataFrame, within_s: int) -> DataFrame:
    attempt_pairs = with_previous(attempts, ["user_id"], ["epoch_s", "seq"], ["failed"])
    previous = F.col(PREVIOUS)
    return attempt_pairs.filter(
        F.col("failed")
        & previous["failed"]
        & (F.col("epoch_s") - previous["epoch_s"] <= within_s)
    ).select(
        "user_id",
        previous["seq"].alias("first_seq"),
        F.col("seq").alias("second_seq"),
        previous["epoch_s"].alias("first_epoch_s"),
        F.col("epoch_s").alias("second_epoch_s"),
    )
