"""Frequent itemset mining up to a maximum size, using prefix growth.

MLlib's FP-growth has no size limit, so two identical baskets of 40 items would make it enumerate 2**40 itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.operators.joins import salted_join
from eventlens.operators.rows import repartition_for_explode, union_by_name


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the sorted ``items`` and support count (``baskets``) of each frequent itemset of size 2 to ``max_size``.

    ``basket_items_df`` has one row per ``basket`` and ``item``. An itemset is extended only with items that are
    frequent together with its prefix, so infrequent items never generate candidates. If ``min_baskets`` is a fraction
    of all baskets, at most (mean basket size / fraction) items are frequent, which bounds every intermediate array
    regardless of basket size.
    """
    if max_size < 2:
        raise ValueError(f"a set has at least two items, got {max_size}")
    candidates_df = basket_items_df.select("basket", F.array("item").alias("items"))
    frequent_dfs = []
    for size in range(1, max_size + 1):
        support_df = candidates_df.groupBy("items").agg(F.count("*").alias("baskets"))
        frequent_df = support_df.filter(F.col("baskets") >= min_baskets)
        if size < max_size:
            frequent_df = materialize(frequent_df)
            pruned_df = salted_join(
                candidates_df, frequent_df.select("items"), ["items"], "left_semi"
            )
            candidates_df = _extend(pruned_df, size)
        frequent_dfs.append(frequent_df)
    return union_by_name(*frequent_dfs[1:])


def _extend(itemsets_df: DataFrame, size: int) -> DataFrame:
    """Extend each frequent itemset in a basket with the last item of every later itemset that shares its prefix."""
    by_prefix = itemsets_df.groupBy(
        "basket", F.slice("items", 1, size - 1).alias("prefix")
    )
    suffixes_df = by_prefix.agg(
        F.sort_array(F.collect_list(F.element_at("items", size))).alias("endings")
    )
    heads_df = materialize(suffixes_df.filter(F.size("endings") > 1)).select(
        "*", F.posexplode("endings").alias("at", "head")
    )
    tails_df = heads_df.select(
        "basket",
        F.array_append("prefix", F.col("head")).alias("items"),
        F.slice("endings", F.col("at") + 2, F.size("endings")).alias("tail"),
    )
    extensions_df = repartition_for_explode(tails_df, "basket", "items").select(
        "basket", "items", F.explode("tail").alias("next")
    )
    return extensions_df.select(
        "basket", F.array_append("items", F.col("next")).alias("items")
    )
