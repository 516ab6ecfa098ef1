"""Tests for graph algorithms and frequent itemset mining against reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest

from eventlens.operators import graph
from eventlens.operators.graph import connected_components, hops_from, page_rank
from eventlens.operators.itemsets import find_frequent_itemsets
from eventlens.plans.pages.queries import page_importance
from eventlens.plans.pages.site import build_navigation_graph
from eventlens.plans.pages.spec_sql import PAGE_CLICK_DEPTH, PAGE_TRANSITIONS
from tests.support import in_order, collect_sorted_rows, run_sql


def compute_exact_page_rank(nodes: list, edges: list[tuple]) -> np.ndarray:
    node_index = {node: position for position, node in enumerate(nodes)}
    coefficients = np.eye(len(nodes))
    for source, target, weight in edges:
        coefficients[node_index[target], node_index[source]] -= 0.85 * weight
    scores = np.linalg.solve(coefficients, np.ones(len(nodes)))
    return scores / scores.sum()


def test_page_importance_matches_exact_page_rank_within_tolerance(spark, sample_tables):
    urls, scores = zip(*collect_sorted_rows(page_importance(spark, str(sample_tables))))
    edges = collect_sorted_rows(
        run_sql(PAGE_TRANSITIONS, sample_tables).drop_columns("moves")
    )
    assert list(urls) == [
        url for url, _ in collect_sorted_rows(run_sql(PAGE_CLICK_DEPTH, sample_tables))
    ]
    np.testing.assert_allclose(scores, compute_exact_page_rank(urls, edges), rtol=1e-3)
    np.testing.assert_allclose(sum(scores), 1)


def test_page_rank_with_hub_rank_sink_dangling_and_isolated_nodes(spark):
    edges = [(0, leaf, 1 / 60) for leaf in range(1, 61)] + [
        (leaf, 0, 1.0) for leaf in range(4, 61)
    ]
    edges += [(1, 2, 1.0), (2, 1, 1.0)]
    ranks_df = page_rank(
        spark.range(62).toDF("node"),
        spark.createDataFrame(edges, ["source", "target", "share"]),
    )
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(ranks_df)],
        compute_exact_page_rank(range(62), edges),
        rtol=1e-3,
    )


@pytest.mark.parametrize(
    "algorithm",
    [page_rank, partial(hops_from, start=0), connected_components],
    ids=["rank", "hops", "components"],
)
def test_iterations_avoid_broadcast_joins(spark, monkeypatch, capsys, algorithm):
    original_save = graph._IterationCheckpoints.save

    def explain_and_save(checkpoints, df):
        df.explain()
        return original_save(checkpoints, df)

    monkeypatch.setattr(graph._IterationCheckpoints, "save", explain_and_save)
    monkeypatch.setattr(graph, "_LEVELS_BEFORE_LEAPS", 1)
    algorithm(
        spark.range(3).toDF("node"),
        spark.range(2).selectExpr("id AS source", "id + 1 AS target", "1D AS share"),
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_navigation_graph_avoids_broadcast_joins(spark, capsys):
    views = [
        (seq, "visitor", 1000 * seq, url)
        for seq, url in enumerate(["/", "/a", "/", "/b"])
    ]
    edges_df = build_navigation_graph(
        spark.createDataFrame(views, ["seq", "ip", "event_ms", "url"])
    )
    assert sorted(edges_df.collect()) == [
        ("/", "/a", 1, 0.5),
        ("/", "/b", 1, 0.5),
        ("/a", "/", 1, 1.0),
    ]
    edges_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_connected_components_with_long_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (3000, 3000),
    ]
    expected = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([2000, *range(1000, 1400)], 1000),
        3000: 3000,
    }
    nodes_df = spark.createDataFrame([(node,) for node in expected], ["node"])
    labels_df = connected_components(
        nodes_df, spark.createDataFrame(edges, ["source", "target"])
    )
    assert collect_sorted_rows(labels_df) == sorted(expected.items())


def test_hops_match_bfs_on_long_paths_with_branches_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_BEFORE_LEAPS", 2)
    paths = [
        range(300),
        [40, *range(1000, 1020), 250],
        [299, 0],
        [7, 2000, 2001],
        [3000, 3001, 3002, 3000, 3003],
    ]
    edges = [edge for path in paths for edge in pairwise(path)]
    expected, frontier = dict.fromkeys(
        sorted({node for edge in edges for node in edge})
    ), {0}
    for depth in range(len(expected)):
        expected.update(dict.fromkeys(frontier, depth))
        frontier = {
            target
            for source, target in edges
            if source in frontier and expected[target] is None
        }
    nodes_df = spark.createDataFrame([(node,) for node in expected], ["node"])
    assert (
        dict(
            collect_sorted_rows(
                hops_from(
                    nodes_df,
                    spark.createDataFrame(edges, ["source", "target"]),
                    start=0,
                )
            )
        )
        == expected
    )


def test_hops_are_null_when_start_node_is_missing(spark):
    hops_df = hops_from(
        spark.range(2).toDF("node"),
        spark.createDataFrame([(0, 1)], ["source", "target"]),
        start=9,
    )
    assert collect_sorted_rows(hops_df) == [(0, None), (1, None)]


def test_frequent_itemsets_up_to_size_four_with_skewed_basket(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(12), rng.randrange(1, 8))) for _ in range(80)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    baskets.append(range(20_000))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        spark.createDataFrame(basket_items, ["basket", "item"]),
        min_baskets=4,
        max_size=4,
    )
    assert collect_sorted_rows(itemsets_df) == in_order(
        (list(itemset), count + 1)
        for itemset, count in support_counts.items()
        if count + 1 >= 4
    )
