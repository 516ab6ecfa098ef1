"""Approximate visitor metrics from compact data structures: bitmaps, HyperLogLog sketches and Bloom filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath, materialize
from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.time import seconds_to_ms, utc_date
from eventlens.operators.bloom import build_bloom_filter, probe_bloom_filter
from eventlens.operators.rows import union_by_name, filter_not_null
from eventlens.operators.windows import HOURLY_WINDOWS, WINDOW_END
from eventlens.sinks.tables import KeyedTable, write_once
from eventlens.sources.clicks import is_view, filter_valid_views

CANDIDATE_SIZES_LOG2 = (6, 12, 18, 24, 29)


def compare_bitmap_sizes(
    clicks: DataFrame, sizes_log2: Sequence[int] = CANDIDATE_SIZES_LOG2
) -> DataFrame:
    """Return the exact visitor count, the bitmap count and the undercount for each hour and bitmap size."""
    hour_end = HOURLY_WINDOWS.first_end(seconds_to_ms()).alias(WINDOW_END)
    visitors_df = (
        filter_valid_views(clicks, "user_id", "epoch_s")
        .select(hour_end, "user_id")
        .distinct()
    )
    # Hash only once: the offset in a smaller bitmap is the low bits of the offset in a larger one.
    hashed_df = visitors_df.withColumn(
        "widest", bitmap_offset("user_id", max(sizes_log2))
    )
    offset_structs = [
        F.struct(
            F.lit(size).alias("size_log2"), (F.col("widest") % 2**size).alias("bit")
        )
        for size in sizes_log2
    ]
    bit_counts_df = (
        hashed_df.select(WINDOW_END, F.inline(F.array(*offset_structs)))
        .groupBy(WINDOW_END, "size_log2", "bit")
        .count()
    )
    return bit_counts_df.groupBy(WINDOW_END, "size_log2").agg(
        F.sum("count").alias("exact_uv"),
        F.count("*").alias("bitmap_uv"),
        (F.sum("count") - F.count("*")).alias("missed"),
    )


def write_visitor_sketches(
    clicks: DataFrame, output: HadoopPath, *, size_log2: int = 14
) -> DataFrame:
    """Upsert a HyperLogLog sketch of visitors per category and day into ``sketches``. The default error is about 1%.

    Later runs merge their clicks into the stored sketches. The merge is idempotent, so the input may be incremental
    or include clicks that were already processed.
    """
    keys = ["category_id", "event_date"]
    table = KeyedTable(output / "sketches", keys, partition_by=["event_date"])
    batch_id = max(table.batch_ids(), default=-1) + 1
    views_df = filter_valid_views(
        clicks, "user_id", "category_id", "epoch_s"
    ).withColumn("event_date", utc_date(seconds_to_ms()))
    sketches_df = views_df.groupBy(*keys).agg(
        F.hll_sketch_agg("user_id", size_log2).alias("sketch")
    )
    if batch_id:
        sketches_df = materialize(sketches_df)
        joined_df = sketches_df.join(
            table.lookup(sketches_df, keys, batch_id).withColumnRenamed(
                "sketch", "stored"
            ),
            keys,
            "left",
        )
        merged_df = joined_df.withColumn(
            "sketch", F.coalesce(F.hll_union("stored", "sketch"), "sketch")
        )
        sketches_df = merged_df.filter(
            ~F.col("sketch").eqNullSafe(F.hll_union("stored", "stored"))
        ).drop("stored")
    if not batch_id or not sketches_df.isEmpty():
        table.upsert(sketches_df, batch_id)
    return table.read()


def estimate_visitors(
    sketches_df: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Estimate unique visitors per category by merging the daily sketches for ``days`` (all days by default)."""
    if days is not None:
        sketches_df = sketches_df.filter(F.col("event_date").isin(list(days)))
    return sketches_df.groupBy("category_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv_estimate")
    )


def estimate_rollup(sketches_df: DataFrame) -> DataFrame:
    """Estimate each category's unique visitors per day and in total."""
    uv_estimate = F.hll_sketch_estimate("sketch").alias("uv_estimate")
    daily_df = sketches_df.select(
        F.lit("day").alias("grain"), "category_id", "event_date", uv_estimate
    )
    return union_by_name(
        daily_df, estimate_visitors(sketches_df).withColumn("grain", F.lit("total"))
    )


def write_visitor_filter(
    clicks: DataFrame, output: HadoopPath, *, bits_per_visitor: int = 20
) -> DataFrame:
    """Write a Bloom filter of all users who have viewed an item to ``filter``."""
    return write_once(
        build_bloom_filter(clicks.filter(is_view()), "user_id", bits_per_visitor),
        output / "filter",
    )


def check_clickers_against_filter(
    ad_clicks: DataFrame, visitor_filter: DataFrame
) -> DataFrame:
    """Count ad clicks per user and probe the Bloom filter. ``maybe_seen`` has no false negatives."""
    click_counts_df = (
        filter_not_null(ad_clicks, "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("click_count"))
    )
    return probe_bloom_filter(click_counts_df, "user_id", visitor_filter, "maybe_seen")
