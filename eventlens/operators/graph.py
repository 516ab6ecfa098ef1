"""Iterative graph algorithms built on joins. Each pass is checkpointed, so losing an executor repeats only one pass.

Joins inside loops use a shuffle, since a broadcast would send a whole table through the driver on every iteration.
Edges have the columns ``source`` and ``target``, and nodes have the column ``node``.
"""

from __future__ import annotations

from itertools import count, cycle
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.folders import BatchDirectories, materialize, create_scratch_dir
from eventlens.operators.joins import SaltedJoinSide, salted_join, shuffled
from eventlens.operators.rows import union_by_name

_STEPS_PER_PASS = 6
_MAX_PASSES = 500
_LEVELS_BEFORE_LEAPS = 16


class _IterationCheckpoints:
    """Checkpoints a loop's results to a scratch directory, retaining only the last two passes."""

    def __init__(self, spark: SparkSession):
        self._folders = BatchDirectories(create_scratch_dir(spark))
        self._count = 0

    def save(self, rows: DataFrame) -> DataFrame:
        self._count += 1
        self._folders.publish(self._count, rows.write.parquet)
        self._folders.release(before=self._count - 1)
        return rows.sparkSession.read.schema(rows.schema).parquet(
            self._folders[self._count].path
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each node's PageRank (stationary probability) as ``score``, within a relative error of ``tolerance``.

    The random walk follows an edge with probability ``damping`` times its ``share``, and otherwise teleports to a
    random node. The exact scores solve a linear system whose inverse is non-negative. So once the teleport terms
    implied by the scores agree within a relative tolerance, every score is within that tolerance, however small it is.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    links = SaltedJoinSide(
        materialize(edges.select(F.col("source").alias("node"), "target", "share")),
        ["node"],
    )
    teleports = materialize(nodes.select("node", F.lit(1.0).alias("score")))
    if teleports.isEmpty():
        return teleports
    contribution_columns = F.col("target").alias("node"), (
        damping * F.col("share") * F.col("score")
    ).alias("score")

    def compute_contributions(scores: DataFrame) -> DataFrame:
        return links.join(shuffled(scores)).select(*contribution_columns)

    # Scores are scaled so that each node's teleport term is 1. Rescaling after each pass speeds up convergence.
    scores, checkpoints = teleports, _IterationCheckpoints(nodes.sparkSession)
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            scores = (
                union_by_name(compute_contributions(scores), teleports)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        scores = checkpoints.save(scores)
        signed_scores = union_by_name(
            scores.withColumn("own", F.col("score")),
            compute_contributions(scores).withColumn("score", -F.col("score")),
        )
        implied_teleports = signed_scores.groupBy("node").agg(
            F.sum("score").alias("jump"), F.sum("own").alias("own")
        )
        min_teleport, mean_teleport, max_teleport, total_score = implied_teleports.agg(
            F.min("jump"), F.avg("jump"), F.max("jump"), F.sum("own")
        ).first()
        if max_teleport - min_teleport <= tolerance * min_teleport:
            return scores.withColumn("score", F.col("score") / total_score)
        scores = scores.withColumn("score", F.col("score") / mean_teleport)
    raise ArithmeticError(
        "the scores do not converge; do the shares that leave each node add up to at most 1?"
    )


def hops_from(nodes: DataFrame, edges: DataFrame, start: Any) -> DataFrame:
    """Compute the shortest path length from ``start`` to each node as ``hops``, or null if the node is unreachable.

    Each pass relaxes the outgoing edges of the nodes improved by the previous pass. If the search gets deep, as when a
    crawler follows a million pages with no other inbound links, such chains are compressed into weighted edges.
    """
    edges = materialize(
        edges.select(F.col("source").alias("node"), "target").distinct()
    )
    links = SaltedJoinSide(edges.withColumn("length", F.lit(1)), ["node"])
    distances = nodes.select(
        "node",
        F.when(F.col("node") == start, 0).alias("hops"),
        F.lit(True).alias("improved"),
    )
    checkpoints = _IterationCheckpoints(nodes.sparkSession)
    for level in count():
        distances = checkpoints.save(distances)
        visited = distances.filter(F.col("hops").isNotNull())
        frontier = visited.filter("improved")
        if frontier.isEmpty():
            break
        if level == _LEVELS_BEFORE_LEAPS:
            links = SaltedJoinSide(
                materialize(_compress_chains(edges, start)), ["node"]
            )
            frontier = visited
        candidates = links.join(shuffled(frontier)).selectExpr(
            "target AS node", "hops + length AS offer"
        )
        min_hops = F.least(F.min("hops"), F.min("offer"))
        is_improved = ~min_hops.eqNullSafe(F.min("hops"))
        distances = (
            union_by_name(distances, candidates)
            .groupBy("node")
            .agg(min_hops.alias("hops"), is_improved.alias("improved"))
        )
    return distances.select("node", F.col("hops").cast("int"))


def _compress_chains(edges: DataFrame, start: Any) -> DataFrame:
    """Rewrite each edge to start at the head of the chain leading to it, with the total path ``length``.

    A node with a single predecessor is reachable only through it, so distances are preserved. Uses pointer jumping:
    each pass doubles how far back such nodes point, until the only ones still changing are on unreachable cycles.
    """
    in_degrees = edges.groupBy("target").agg(
        F.count("*").alias("entries"), F.min("node").alias("head")
    )
    chain_nodes = in_degrees.filter(
        (F.col("entries") == 1) & (F.col("target") != start)
    )
    chains = chain_nodes.selectExpr(
        "target AS node", "head", "1L AS length", "true AS moved"
    )
    checkpoints = _IterationCheckpoints(edges.sparkSession)
    prev_moved_count = None
    while True:
        chains = checkpoints.save(chains)
        moved_count = chains.filter("moved").count()
        if moved_count in (0, prev_moved_count):
            break
        prev_moved_count = moved_count
        next_heads = chains.selectExpr(
            "node AS head", "head AS next_head", "length AS extra"
        )
        chains = salted_join(chains, shuffled(next_heads), ["head"], "left").selectExpr(
            "node",
            "coalesce(next_head, head) AS head",
            "length + zeroifnull(extra) AS length",
            "extra > 0 AS moved",
        )
    joined = salted_join(edges, shuffled(chains), ["node"], "left")
    return joined.selectExpr(
        "coalesce(head, node) AS node", "target", "zeroifnull(length) + 1 AS length"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its ``component``, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They never increase the edge count, and
    they flatten a chain in a number of passes logarithmic in its length.
    """
    undirected_edges = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    checkpoints = _IterationCheckpoints(nodes.sparkSession)
    links = checkpoints.save(
        undirected_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    unchanged_steps = 0
    steps = cycle([_large_star, _small_star])
    while unchanged_steps < 2:
        relinked = checkpoints.save(next(steps)(links))
        unchanged_steps = (
            unchanged_steps + 1 if relinked.filter("moved").isEmpty() else 0
        )
        links = relinked.drop("moved")
    labelled = nodes.join(links.withColumnRenamed("high", "node"), "node", "left")
    return labelled.select("node", F.coalesce("low", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = salted_join(links, shuffled(min_neighbours), ["low"], "left")
    return _relink(
        joined,
        F.col("high"),
        F.coalesce("smallest", "low"),
        moved=F.col("smallest").isNotNull(),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = salted_join(links, shuffled(min_neighbours), ["high"])
    moved = F.col("low") != F.col("smallest")
    return _relink(
        joined,
        F.when(moved, F.col("low")).otherwise(F.col("high")),
        F.col("smallest"),
        moved,
    )


def _relink(joined: DataFrame, high: Column, low: Column, moved: Column) -> DataFrame:
    """Deduplicate the new links, flagging those derived from a link that ``moved``."""
    return joined.groupBy(high.alias("high"), low.alias("low")).agg(
        F.max(moved).alias("moved")
    )
