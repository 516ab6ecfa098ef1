"""App campaign analytics: event counts, conversion, attribution and audience overlap by channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath, materialize
from eventlens.functions.time import duration_ms
from eventlens.operators.measures import row_count
from eventlens.operators.ordered import with_row_number
from eventlens.operators.rows import filter_not_null
from eventlens.operators.sequences import MATCH, compute_funnel, as_of_join
from eventlens.operators.watermark import LatenessPolicy
from eventlens.operators.windows import SlidingWindows, sum_spans_per_window
from eventlens.sinks.tables import AppendTable
from eventlens.streaming.event_time import WindowUpdate
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)

CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"
FUNNEL_STAGES = {
    "clicked": CLICK,
    "downloaded": DOWNLOAD,
    "installed": INSTALL,
    "uninstalled": UNINSTALL,
}


def count_by_channel(
    events: DataFrame,
    output: HadoopPath,
    *,
    window: str = "1 hour",
    slide: str = "5 seconds",
    delay: str = "200 milliseconds",
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Append each closed window's counts per channel and behavior to ``channel_counts``, excluding uninstalls."""
    windows = SlidingWindows.of(window, slide)
    policy = LatenessPolicy.of(delay)
    keys = ["channel", "behavior"]
    counts = AppendTable(output / "channel_counts")

    def process_batch(batch: MicroBatch) -> None:
        update = WindowUpdate(batch, batch.rows, F.col("epoch_ms"), windows, policy)
        spans = update.accumulate(
            update.accepted.filter(_is_engagement()), keys, {"cnt": row_count()}
        )
        counts.append(
            sum_spans_per_window(update.newly_fired(spans), keys, windows), batch.id
        )

    stream = events.select("seq", "epoch_ms", *keys)
    run_stream(stream, output, process_batch, trigger, waits_for_time=True)
    return counts


def build_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the users per channel who reach each funnel stage in order: click, download, install, uninstall."""
    stages = {
        name: F.col("behavior") == behavior for name, behavior in FUNNEL_STAGES.items()
    }
    return compute_funnel(events, "channel", "user_id", "epoch_ms", stages)


def attribute_installs(events: DataFrame, lookback: str = "1 hour") -> DataFrame:
    """Attribute each install to the user's last click within ``lookback``.

    The click time and channel are null for installs with no matching click.
    """
    installs = events.filter(F.col("behavior") == INSTALL)
    clicks = filter_not_null(events.filter(F.col("behavior") == CLICK), "channel")
    matched = as_of_join(
        installs,
        clicks,
        ["user_id"],
        "epoch_ms",
        duration_ms(lookback),
        ["seq", "channel"],
    )
    click = F.col(MATCH)
    return matched.select(
        "user_id",
        F.col("epoch_ms").alias("install_ms"),
        click["epoch_ms"].alias("click_ms"),
        click["channel"].alias("channel"),
    )


def estimate_audience_overlap(events: DataFrame, lg_nom_entries: int = 16) -> DataFrame:
    """Estimate the audience union and intersection sizes of each channel pair, using one theta sketch per channel.

    The events are scanned once and only the fixed-size sketches are joined. The default sketch size gives a relative
    error of about 0.4%.
    """
    engagements = filter_not_null(events.filter(_is_engagement()), "user_id", "channel")
    sketches = materialize(
        engagements.groupBy("channel").agg(
            F.theta_sketch_agg("user_id", lg_nom_entries).alias("sketch")
        )
    )
    hashed = sketches.select(
        F.xxhash64("channel").alias("hash"), F.struct("channel", "sketch").alias("one")
    )
    numbered = materialize(with_row_number(hashed, [], ["hash"], "number"))
    preceding_number = F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias(
        "number"
    )
    exploded = numbered.filter(F.col("number") > 1).select(
        F.col("one").alias("other"), preceding_number
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("one.sketch", "other.sketch", lg_nom_entries)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("one.sketch", "other.sketch")
    )
    return exploded.join(numbered, "number").select(
        F.least("one.channel", "other.channel").alias("channel_a"),
        F.greatest("one.channel", "other.channel").alias("channel_b"),
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )


def _is_engagement() -> Column:
    return F.col("behavior") != UNINSTALL
