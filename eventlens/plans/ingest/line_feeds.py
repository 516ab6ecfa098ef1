"""Ingest raw click lines and access log lines into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import seconds_to_ms, utc_date
from eventlens.operators.partitioning import union_feeds
from eventlens.sinks.tables import AppendTable, write_once
from eventlens.sources.access_log import REQUEST_FIELDS, parse_access_log
from eventlens.sources.clicks import CLICK_FIELDS, parse_click_lines
from eventlens.sources.records import REASON_COL, filter_rejected
from eventlens.sources.text import number_lines
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.quarantine import QUARANTINE_TABLE, quarantine_invalid_records


def load_clicks(
    lines: DataFrame,
    output: HadoopPath,
    *,
    strict: bool = False,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Load a stream of click lines into the ``clicks`` table, partitioned by day. Reruns process only new files.

    Invalid lines are written to ``quarantine``, or fail the load if ``strict`` is set.
    """
    return _ingest_parsed_stream(
        parse_click_lines(lines),
        CLICK_FIELDS,
        seconds_to_ms(),
        output,
        "clicks",
        strict,
        trigger,
    )


def load_requests(
    lines: DataFrame,
    output: HadoopPath,
    *,
    strict: bool = False,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Load a stream of access log lines into the ``requests`` table, partitioned by day. Reruns process only new files.

    Invalid lines are written to ``quarantine``, or fail the load if ``strict`` is set.
    """
    return _ingest_parsed_stream(
        parse_access_log(lines),
        REQUEST_FIELDS,
        F.col("event_ms"),
        output,
        "requests",
        strict,
        trigger,
    )


def validate_line_feeds(
    click_lines: DataFrame, log_lines: DataFrame, output: HadoopPath
) -> DataFrame:
    """Write the invalid lines from both feeds to a single ``quarantine`` table, with their rejection reasons.

    Also write ``line_counts``, the number of lines per feed and ``verdict`` (``accepted`` or the rejection reason).
    """
    feeds = {
        "behavior_lines": (click_lines, parse_click_lines),
        "access_log": (log_lines, parse_access_log),
    }
    rejected_by_feed = {
        feed: filter_rejected(parse(number_lines(lines))).select(
            "seq", REASON_COL, "line"
        )
        for feed, (lines, parse) in feeds.items()
    }
    quarantine = write_once(union_feeds(rejected_by_feed), output / QUARANTINE_TABLE)
    # Derive the accepted count as total minus rejected to avoid parsing both feeds a second time.
    all_lines = union_feeds(
        {
            feed: lines.select(F.lit(1).alias("lines"))
            for feed, (lines, _) in feeds.items()
        }
    )
    accepted_deltas = all_lines.unionByName(
        quarantine.select("feed", F.lit(-1).alias("lines"))
    )
    count_deltas = accepted_deltas.withColumn("verdict", F.lit("accepted")).unionByName(
        quarantine.select(
            "feed", F.col(REASON_COL).alias("verdict"), F.lit(1).alias("lines")
        )
    )
    write_once(
        count_deltas.groupBy("feed", "verdict").agg(F.sum("lines").alias("lines")),
        output / "line_counts",
    )
    return quarantine


def _ingest_parsed_stream(
    parsed: DataFrame,
    fields: Sequence[str],
    time_ms: Column,
    output: HadoopPath,
    table_name: str,
    strict: bool,
    trigger: Trigger,
) -> AppendTable:
    table = AppendTable(output / table_name, partition_by=["event_date"])

    def process_batch(batch: MicroBatch) -> None:
        valid_records = quarantine_invalid_records(batch, strict=strict)
        table.append(
            valid_records.select("seq", *fields, utc_date(time_ms).alias("event_date")),
            batch.id,
        )

    run_stream(parsed, output, process_batch, trigger)
    return table
