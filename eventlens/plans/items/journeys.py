"""User journey analysis: purchase funnels, item-to-item transitions and market baskets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.functions.time import DAY_S, duration_s, floor_div
from eventlens.operators.itemsets import find_frequent_itemsets
from eventlens.operators.ranking import RANK, top_n
from eventlens.operators.rows import filter_not_null
from eventlens.operators.sequences import compute_funnel, moves
from eventlens.sources.clicks import is_buy, is_view, filter_valid_views


def build_purchase_funnel(clicks: DataFrame) -> DataFrame:
    """Count the users per item who reach each funnel stage in order: view, cart or favorite, then purchase."""
    stages = {
        "viewers": is_view(),
        "interested": F.col("behavior").isin("cart", "fav"),
        "buyers": is_buy(),
    }
    return compute_funnel(clicks, "item_id", "user_id", "epoch_s", stages)


def rank_next_items(
    clicks: DataFrame, max_gap: str = "10 minutes", top: int = 5
) -> DataFrame:
    """For each item, rank the items viewed immediately after it by distinct visitor count."""
    views = filter_valid_views(clicks, "user_id", "item_id", "epoch_s")
    transitions = moves(views, "user_id", "epoch_s", "item_id", duration_s(max_gap))
    pair_counts = transitions.groupBy(
        F.col("source").alias("item_id"), F.col("target").alias("next_item_id")
    ).agg(F.count_distinct("user_id").alias("visitors"), F.count("*").alias("moves"))
    ranked = top_n(pair_counts, ["item_id"], "visitors", "next_item_id", top)
    return ranked.select("item_id", RANK, "next_item_id", "visitors", "moves")


def items_bought_together(
    clicks: DataFrame, inverse_min_support: int = 2000, max_size: int = 3
) -> DataFrame:
    """Find itemsets in two or more baskets (a user's daily purchases) with support of at least ``1 / inverse_min_support``."""
    purchases = filter_not_null(
        clicks.filter(is_buy()), "user_id", "item_id", "epoch_s"
    )
    basket_key = F.struct("user_id", floor_div(F.col("epoch_s"), DAY_S).alias("day"))
    basket_items = materialize(
        purchases.select(
            basket_key.alias("basket"), F.col("item_id").alias("item")
        ).distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items, max(2, math.ceil(basket_count / inverse_min_support)), max_size
    )
    return itemsets.select(
        F.col("items").alias("item_ids"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )
