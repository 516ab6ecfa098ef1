"""Item ad analytics: click counts by province, click fraud detection and purchase attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_s, seconds_to_ms, utc_date
from eventlens.operators.rows import filter_not_null
from eventlens.operators.sequences import MATCH, as_of_join
from eventlens.operators.windows import WINDOW_END, SlidingWindows
from eventlens.sinks.tables import KeyedTable
from eventlens.sources.clicks import is_buy
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)
from eventlens.streaming.native import aggregate_windows, upsert_stream

_USER_AD_DAY_KEYS = ["user_id", "ad_id", "event_date"]


def count_by_province(
    ad_clicks: DataFrame,
    output: HadoopPath,
    *,
    window: str = "1 hour",
    slide: str = "5 minutes",
    keep_for: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert ad click counts per province and window into ``province_counts``. Late clicks update their windows."""
    windows = SlidingWindows.of(window, slide)
    count = F.count("*").alias("cnt")
    counts = aggregate_windows(
        ad_clicks, ["province"], seconds_to_ms(), windows, [count], keep_for
    )
    keys = ["province", WINDOW_END]
    return upsert_stream(
        counts,
        output,
        "province_counts",
        keys,
        trigger,
        windows=windows,
        keep_for=keep_for,
    )


def blacklist_clickers(
    ad_clicks: DataFrame,
    output: HadoopPath,
    *,
    limit: int = 100,
    trigger: Trigger = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert a row into ``blacklist`` for each user who clicks one ad more than ``limit`` times in a UTC day.

    ``flagged_epoch_s`` is the time of the first click over the limit. Late-arriving clicks can move it earlier.
    """
    blacklist = KeyedTable(output / "blacklist", _USER_AD_DAY_KEYS)

    def process_batch(batch: MicroBatch) -> None:
        batch.pin(limit=limit)
        state = batch.state.keyed(
            "tallies", _USER_AD_DAY_KEYS, partition_by=["event_date"]
        )
        clicks = batch.rows.withColumn("clicks", F.lit(1))
        if (
            stored := state.lookup(clicks, _USER_AD_DAY_KEYS, before=batch.id)
        ) is not None:
            clicks = clicks.unionByName(
                stored.select(*_USER_AD_DAY_KEYS, F.inline("seconds"))
            )
        click_counts = batch.cache(_compact_click_counts(clicks, limit))
        state.upsert(click_counts, batch.id)
        flagged = click_counts.filter(F.col("click_count") > limit).select(
            *_USER_AD_DAY_KEYS,
            "click_count",
            (F.col("click_count") - limit).alias("excess_clicks"),
            F.array_max("seconds.epoch_s").alias("flagged_epoch_s"),
        )
        blacklist.upsert(flagged, batch.id)

    valid_clicks = filter_not_null(ad_clicks, "user_id", "ad_id", "epoch_s").withColumn(
        "event_date", utc_date(seconds_to_ms())
    )
    run_stream(
        valid_clicks.select(*_USER_AD_DAY_KEYS, "epoch_s"),
        output,
        process_batch,
        trigger,
    )
    return blacklist


def attribute_purchases(
    ad_clicks: DataFrame, clicks: DataFrame, lookback: str = "1 day"
) -> DataFrame:
    """Count the clicks, distinct clickers, attributed purchases and distinct buyers of each ad.

    A purchase is attributed to an item's ad if the buyer clicked that ad within the preceding ``lookback`` period.
    """
    ad_clicks = filter_not_null(ad_clicks, "user_id", "ad_id", "epoch_s")
    purchases = clicks.filter(is_buy()).withColumnRenamed("item_id", "ad_id")
    matched = as_of_join(
        purchases, ad_clicks, ["user_id", "ad_id"], "epoch_s", duration_s(lookback)
    )

    def count_by_ad(
        df: DataFrame, row_count_col: str, user_count_col: str
    ) -> DataFrame:
        return df.groupBy("ad_id").agg(
            F.count("*").alias(row_count_col),
            F.count_distinct("user_id").alias(user_count_col),
        )

    sales = count_by_ad(filter_not_null(matched, MATCH), "purchases", "buyers")
    return (
        count_by_ad(ad_clicks, "click_count", "clickers")
        .join(sales, "ad_id", "left")
        .fillna(0, ["purchases", "buyers"])
    )


def _compact_click_counts(clicks: DataFrame, limit: int) -> DataFrame:
    """Compact the clicks of each user, ad and day into at most ``limit + 1`` per-second counts.

    The second in which the limit is exceeded can only move earlier, so all later clicks are added to its count.
    Pre-aggregating by second bounds each sorted window partition to 86,400 rows, even for hot keys.
    """
    per_second = clicks.groupBy(*_USER_AD_DAY_KEYS, "epoch_s").agg(
        F.sum("clicks").alias("clicks")
    )
    day_window = Window.partitionBy(*_USER_AD_DAY_KEYS)
    prior_clicks = F.sum("clicks").over(day_window.orderBy("epoch_s")) - F.col("clicks")
    truncated = per_second.withColumns(
        {"before": prior_clicks, "total": F.sum("clicks").over(day_window)}
    ).filter(F.col("before") <= limit)
    exceeds_limit = F.col("before") + F.col("clicks") > limit
    compacted_clicks = F.when(
        exceeds_limit, F.col("total") - F.col("before")
    ).otherwise(F.col("clicks"))
    return truncated.groupBy(*_USER_AD_DAY_KEYS).agg(
        F.max("total").alias("click_count"),
        F.collect_list(F.struct("epoch_s", compacted_clicks.alias("clicks"))).alias(
            "seconds"
        ),
    )
