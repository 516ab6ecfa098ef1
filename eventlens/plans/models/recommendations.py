"""Personalized item recommendations based on each user's category affinity.

An item's score is the probability that the user views it next: the category's share of the user's views, smoothed
towards its global share, multiplied by the item's share of the category's viewers.

Candidate generation avoids scoring every item. Within a *scope* (the ``shelf`` column), which is either one category
or the whole catalog, items rank in the same order for every user. Only the top unseen items of the scopes that a user
has viewed therefore need to be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.functions.time import floor_div
from eventlens.operators.joins import salted_join
from eventlens.operators.ordered import with_row_number
from eventlens.operators.ranking import RANK, top_n
from eventlens.operators.rows import repartition_for_explode
from eventlens.sources.clicks import filter_valid_views

_GLOBAL_SCOPE = "all"
_RANKS_PER_BUCKET = 1024


def recommend_items(
    clicks: DataFrame, cutoff_s: int, top: int = 10, prior_views: float = 20.0
) -> DataFrame:
    """Return the ``top`` unseen items for each user, based on views before ``cutoff_s``.

    ``prior_views`` is the smoothing strength: the number of a user's own views that weigh as much as the global prior.
    """
    views = filter_valid_views(clicks, "user_id", "item_id").filter(
        F.col("epoch_s") < cutoff_s
    )
    user_items = materialize(views.select("user_id", "item_id").distinct())
    item_ranks = materialize(_rank_items_by_popularity(views, user_items))
    candidates = salted_join(
        _get_candidate_ranks(user_items, item_ranks, top),
        item_ranks,
        ["shelf", "place"],
    )
    user_affinity = F.when(
        F.col("shelf") != _GLOBAL_SCOPE, F.col("seen_on_shelf") / F.col("shelf_viewers")
    ).otherwise(0.0)
    global_prior = prior_views / max(user_items.count(), 1)
    score = (
        F.col("viewers")
        * (user_affinity + global_prior)
        / (F.col("seen_in_all") + prior_views)
    )
    # An item is a candidate in at most two scopes, and its category scope gives the higher, correct score.
    top_candidates = top_n(
        candidates.select("user_id", "item_id", score.alias("score")),
        ["user_id"],
        "score",
        "item_id",
        2 * top,
    )
    deduplicated = top_candidates.groupBy("user_id", "item_id").agg(
        F.max("score").alias("score")
    )
    return top_n(deduplicated, ["user_id"], "score", "item_id", top).select(
        "user_id", RANK, "item_id", "score"
    )


def _rank_items_by_popularity(views: DataFrame, user_items: DataFrame) -> DataFrame:
    """Rank each item (``place``) by distinct viewers, both globally and within its most frequent category."""
    category_counts = views.groupBy("item_id", "category_id").count()
    primary_categories = category_counts.groupBy("item_id").agg(
        F.max(F.struct("count", "category_id"))["category_id"].alias("category")
    )
    scope = F.explode(
        F.array(
            F.coalesce(F.col("category").cast("string"), F.lit("none")),
            F.lit(_GLOBAL_SCOPE),
        )
    )
    viewer_counts = user_items.groupBy("item_id").agg(F.count("*").alias("viewers"))
    scoped_items = materialize(
        viewer_counts.join(primary_categories, "item_id").select(
            "item_id", "viewers", scope.alias("shelf")
        )
    )
    ranked = with_row_number(
        scoped_items.withColumn("order", -F.col("viewers")),
        ["shelf"],
        ["order", "item_id"],
        "place",
    )
    scope_totals = scoped_items.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_viewers")
    )
    return salted_join(ranked.drop("order"), scope_totals, ["shelf"])


def _get_candidate_ranks(
    user_items: DataFrame, item_ranks: DataFrame, top: int
) -> DataFrame:
    """Return a superset of the first ``top`` unseen ranks for each user and each scope they have viewed.

    Those ranks are at most the number of seen items plus ``top``. Ranks are split into fixed-size buckets (the ``run``
    column) so that array sizes stay bounded even for heavy users such as crawlers.
    """
    ranks_by_item = item_ranks.groupBy("item_id").agg(
        F.collect_list(F.struct("shelf", "place")).alias("places")
    )
    seen_ranks = salted_join(user_items, ranks_by_item, ["item_id"]).select(
        "user_id", F.inline("places")
    )
    bucket = floor_div(F.col("place") - 1, _RANKS_PER_BUCKET).alias("run")
    seen_buckets = seen_ranks.groupBy("user_id", "shelf", bucket).agg(
        F.collect_list("place").alias("taken")
    )

    user_window = Window.partitionBy("user_id")
    scope_window = Window.partitionBy("user_id", "shelf")
    bucket_stats = repartition_for_explode(seen_buckets, "user_id").withColumns(
        {
            "seen_on_shelf": F.sum(F.size("taken")).over(scope_window),
            "seen_in_all": F.sum(
                F.when(F.col("shelf") == _GLOBAL_SCOPE, F.size("taken"))
            ).over(user_window),
            "previous_run": F.lag("run").over(scope_window.orderBy("run")),
            "next_run": F.lead("run").over(scope_window.orderBy("run")),
        }
    )
    # Fill gaps: each non-empty bucket also covers the empty ones after it, and the first also covers those before it.
    first_bucket = F.when(F.col("previous_run").isNull(), 0).otherwise(F.col("run"))
    last_bucket = F.least(
        F.col("next_run") - 1,
        floor_div(F.col("seen_on_shelf") + top - 1, _RANKS_PER_BUCKET),
    )
    candidate_buckets = bucket_stats.filter(first_bucket <= last_bucket).withColumn(
        "run", F.explode(F.sequence(first_bucket, last_bucket))
    )
    rank_offset = F.col("run") * _RANKS_PER_BUCKET
    bucket_ranks = F.sequence(
        rank_offset + 1,
        F.least(rank_offset + _RANKS_PER_BUCKET, F.col("seen_on_shelf") + top),
    )
    unseen_ranks = F.slice(F.array_except(bucket_ranks, "taken"), 1, top).alias(
        "unseen"
    )
    candidates = materialize(
        candidate_buckets.select(
            "user_id", "shelf", "seen_on_shelf", "seen_in_all", unseen_ranks
        )
    )
    return candidates.withColumn("place", F.explode("unseen")).drop("unseen")
