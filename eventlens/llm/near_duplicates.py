"""Cluster near-duplicate documents using LSH over DartMinHash signatures and exact verification of candidate pairs.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no cost to later stages.
2. Nodes with the same hash in a band share a bucket. Buckets are never expanded into all pairs: each member is compared
   with the bucket's *pivot*, the member whose buckets have the largest total size.
3. A bucket is resolved if all its non-pivot members end up in one cluster. Members of the remaining buckets go through
   an exact prefix filter, which ignores shingles confined to one cluster and skips boilerplate. If many candidates
   remain, they are processed in growing batches (*waves*), and pairs already in one cluster are skipped in later waves.
4. Clusters (*classes*) are the connected components of the pairs whose exact similarity meets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.llm.arrays import draw, slice_batches
from eventlens.llm.corpus import join_by_digest, text_digest, text_or_empty
from eventlens.llm.darts import MAX_TEXTS, WEIGHTINGS, WeightedShingleSets
from eventlens.operators.graph import connected_components
from eventlens.operators.joins import LookupTable
from eventlens.operators.rows import (
    repartition_for_explode,
    union_by_name,
    unique_column_name,
)

_SLICE_BYTES = 1 << 19
_ROUNDING = 1e-9
_WAVE_GROWTH = 4.0
_FEW_MEETINGS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles of ``words`` words is at least
    ``threshold``. LSH misses a pair of similarity ``s`` with probability ``(1 - s ** rows) ** bands``, which by
    default is 3 in a million at the threshold and falls steeply above it.
    """

    threshold: float = 0.8
    words: int = 5
    weighting: str = "log"
    bands: int = 32
    rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.bands, self.rows) < 1:
            raise ValueError(
                f"the threshold must be in (0, 1] and all sizes positive, got {self}"
            )
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"weighting must be one of {list(WEIGHTINGS)}, got {self.weighting!r}"
            )

    @property
    def overlap_share(self) -> float:
        """Minimum overlap of two matching texts, as a fraction of their combined weight (Xiao et al., 2008)."""
        return self.threshold / (1 + self.threshold) - _ROUNDING

    def sets(self, texts: pa.Array) -> WeightedShingleSets:
        return WeightedShingleSets.of(texts, self.words, self.weighting)


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``class_size`` (in rows).

    Null text is treated as empty. A text shorter than a shingle forms a single shingle, and a text with no words
    matches only its exact duplicates. Long texts are not truncated. Repeated rows count as duplicates, an id with
    several texts belongs to the cluster of each, and a cluster with only null ids has a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    clustered = join_by_digest(
        docs.select("doc_id", "text"), _cluster_texts(docs, likeness), "class"
    )
    return clustered.select(
        "doc_id",
        F.coalesce("class.id", "doc_id").alias("class_id"),
        F.coalesce("class.size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`near_duplicate_classes` cluster, preserving all columns."""
    cluster_col = unique_column_name(docs, "class")
    clustered = join_by_digest(
        docs,
        _cluster_texts(docs, likeness).withColumnRenamed("class", cluster_col),
        cluster_col,
    )
    cluster = F.col(cluster_col)
    is_canonical = F.col("doc_id").eqNullSafe(cluster["id"]) & (
        text_digest(text_or_empty()) == cluster["digest"]
    )
    # Only canonical rows that occur more than once need a shuffle to deduplicate.
    deduplicated = clustered.filter(
        is_canonical & cluster["is_repeated"]
    ).dropDuplicates([cluster_col])
    return (
        clustered.filter(cluster.isNull() | (is_canonical & ~cluster["is_repeated"]))
        .union(deduplicated)
        .drop(cluster_col)
    )


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each text ``digest`` to its cluster (``class``), omitting single-row clusters."""
    text = text_or_empty()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_digest(text).alias("digest"),
        text.alias("text"),
    )
    nodes = _build_nodes(texts, likeness)
    members = _bucket_members(nodes)
    candidate_nodes = nodes.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    texts = LookupTable(candidate_nodes, ["digest"]).join(texts, spread_by=["doc_id"])
    texts = materialize(
        repartition_for_explode(
            texts.select("node", "text").dropDuplicates(["node"]), "node"
        )
    )

    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    pivot_pairs = non_pivots.select(
        F.col("node").alias("source"), F.col("pivot").alias("target")
    )
    components = materialize(
        connected_components(texts.select("node"), _links(pivot_pairs, texts, likeness))
    )
    unresolved = texts.join(
        _find_unresolved_nodes(non_pivots.join(components, "node")), "node"
    )
    components = _resolve_components(
        _build_prefix_index(unresolved, likeness), components, texts, likeness
    )

    labeled = nodes.join(components, "node", "left").filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    labeled = labeled.select(
        "digest", "copies", "first", F.coalesce("component", "node").alias("component")
    )
    canonical = F.min(
        F.struct(
            "first.is_null",
            F.col("first.doc_id").alias("id"),
            "digest",
            "first.is_repeated",
        )
    )
    clusters = labeled.groupBy("component").agg(
        canonical.withField("size", F.sum("copies")).alias("class")
    )
    return (
        LookupTable(clusters.filter(F.col("class.size") > 1), ["component"])
        .join(labeled)
        .select("digest", "class")
    )


def _build_nodes(rows: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return a ``node`` id per distinct text, with its LSH ``buckets``, row count (``copies``) and ``first`` row."""

    def compute_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_indices = np.arange(likeness.bands * likeness.rows)
        for batch in slice_batches(batches, _SLICE_BYTES, MAX_TEXTS // 4):
            shingle_sets = likeness.sets(batch["text"])
            band_keys = (
                draw(shingle_sets.signatures(len(hash_indices)), hash_indices)
                .reshape(-1, likeness.rows)
                .sum(axis=1)
            )
            offsets = np.arange(len(batch) + 1) * likeness.bands
            buckets = pa.ListArray.from_arrays(
                offsets,
                band_keys.view(np.int64),
                mask=pa.array(shingle_sets.totals == 0),
            )
            yield batch.drop_columns("text").append_column("buckets", buckets)

    bucketed = rows.mapInArrow(
        compute_buckets, "doc_id long, digest binary, buckets array<long>"
    )
    # The first row has duplicates if ascending and descending tie-breaks select different rows.
    sort_keys = F.col("doc_id").isNull().alias("is_null"), "doc_id"
    first_asc, first_desc = (
        F.min(F.struct(*sort_keys, (F.col("row") * direction).alias("row")))
        for direction in (1, -1)
    )
    distinct_texts = (
        bucketed.withColumn("row", F.monotonically_increasing_id())
        .groupBy("digest")
        .agg(
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
            first_asc.withField("is_repeated", first_asc["row"] != -first_desc["row"])
            .dropFields("row")
            .alias("first"),
        )
    )
    # Sort before assigning node ids so they are deterministic across task retries.
    return materialize(
        distinct_texts.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and ``pivot`` for each member of every bucket with at least two members."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        LookupTable(bucket_sizes, ["bucket"])
        .join(memberships)
        .select("node", "bucket", total_bucket_size.alias("company"))
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    return LookupTable(pivots, ["bucket"]).join(members.drop("company"))


def _links(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``source``/``target`` pairs that meet the threshold. Skewed targets are spread across partitions."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * _SLICE_BYTES, MAX_TEXTS):
            similarity = likeness.sets(batch["source_text"]).similarity(
                likeness.sets(batch["target_text"])
            )
            yield batch.select(["source", "target"]).filter(
                similarity >= likeness.threshold - _ROUNDING
            )

    pairs = materialize(candidates.distinct())
    if pairs.isEmpty():
        return pairs
    for side in ("target", "source"):
        pairs = pairs.join(
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    return pairs.mapInArrow(verify_pairs, "source long, target long")


def _find_unresolved_nodes(non_pivots: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` from buckets whose non-pivot members span multiple components."""
    bucket_flags = non_pivots.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return (
        LookupTable(bucket_flags.filter("is_mixed"), ["bucket"])
        .join(non_pivots)
        .select("node", "component")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build a prefix-filter index in which any two matching nodes from different components share a shingle.

    Shingles are ordered from rarest to most frequent. A node's ``reach`` at a shingle is its suffix weight: the total
    weight from that shingle onwards. At the rarest shingle two texts share, this is an upper bound on their overlap.
    Frequent shingles rarely have enough suffix weight for a match, so most are pruned. A shingle's ``crowd`` is its
    dominant component, the one in which it occurs most often.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, MAX_TEXTS):
            shingle_sets = likeness.sets(batch["text"])
            columns = {
                name: batch[name].take(shingle_sets.owners)
                for name in ("node", "component")
            }
            columns |= {
                "total": shingle_sets.totals[shingle_sets.owners],
                "shingle": shingle_sets.shingles.view(np.int64),
            }
            yield pa.record_batch(columns | {"weight": shingle_sets.weights})

    threshold = likeness.threshold - _ROUNDING
    overlap_ratio = likeness.overlap_share
    schema = "node long, component long, total double, shingle long, weight double"
    shingles = materialize(
        repartition_for_explode(texts, "node").mapInArrow(explode_shingles, schema)
    )
    per_component = shingles.groupBy("shingle", "component").agg(
        F.count("*").alias("texts"), F.min("total").alias("total")
    )
    shingle_stats = per_component.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.sum("texts").alias("frequency"),
        F.min("total").alias("lightest"),
        F.max_by("component", "texts").alias("crowd"),
    )
    entries = LookupTable(
        shingle_stats.filter(F.col("components") > 1).drop("components"), ["shingle"]
    ).join(shingles)
    suffix_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    min_overlap = F.greatest(
        threshold * F.col("total"), overlap_ratio * (F.col("total") + F.col("lightest"))
    )
    entries = entries.withColumn("reach", F.sum("weight").over(suffix_window)).filter(
        F.col("reach") >= min_overlap
    )
    hash_rank = F.pmod(F.xxhash64("node"), F.lit(2**52)) / 2**52 * F.col("frequency")
    return materialize(
        entries.withColumn(
            "wave", F.floor(F.log(_WAVE_GROWTH, 1 + hash_rank / _FEW_MEETINGS))
        )
    )


def _resolve_components(
    entries: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return each node's final ``component`` after merging all matching pairs found through the prefix index."""
    for wave in count():
        is_pending = F.col("wave") >= wave
        is_last_wave = _has_few_candidate_pairs(entries, is_pending)
        edges = _links(
            _generate_candidate_pairs(
                entries, is_pending if is_last_wave else F.col("wave") == wave, likeness
            ),
            texts,
            likeness,
        )
        for side in ("source", "target"):
            edges = edges.join(
                components.withColumnRenamed("node", side), side
            ).withColumn(side, F.col("component"))
            edges = edges.drop("component")
        edges = materialize(edges.distinct())
        if not edges.isEmpty():
            vertices = union_by_name(
                *[
                    edges.select(F.col(side).alias("node"))
                    for side in ("source", "target")
                ]
            ).distinct()
            component_mapping = materialize(connected_components(vertices, edges))
            components = _relabel_components(components, component_mapping, "component")
            entries = (
                entries
                if is_last_wave
                else _relabel_components(
                    entries, component_mapping, "component", "crowd"
                )
            )
        if is_last_wave:
            return components


def _has_few_candidate_pairs(entries: DataFrame, is_pending: Column) -> bool:
    pair_count = F.count_if(F.col("component") != F.col("crowd")).cast(
        "double"
    ) * F.count_if(is_pending)
    excess = entries.groupBy("shingle").agg(
        (pair_count - _FEW_MEETINGS * F.count("*")).alias("excess")
    )
    return (excess.agg(F.sum("excess")).first()[0] or 0) <= 0


def _generate_candidate_pairs(
    entries: DataFrame, in_current_wave: Column, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each entry in the current wave with the nodes that share its shingle but are outside the dominant component.

    If two nodes stay in different components, at least one stays outside the dominant component (``crowd``), so the
    pair is considered in some wave. Nodes within the dominant component are never paired with each other.
    """
    is_dominant = F.col("component") == F.col("crowd")
    other_columns = [
        F.col(name).alias(f"other_{name}")
        for name in ("node", "component", "total", "reach", "wave")
    ]
    non_dominant = LookupTable(
        entries.filter(~is_dominant).select("shingle", *other_columns), ["shingle"]
    )
    pairs = non_dominant.join(
        repartition_for_explode(entries.filter(in_current_wave), "node")
    )
    is_canonical_order = is_dominant | (
        F.array("wave", "node") < F.array("other_wave", "other_node")
    )
    is_cross_component = F.col("component") != F.col("other_component")
    can_match = F.least("reach", "other_reach") >= likeness.overlap_share * (
        F.col("total") + F.col("other_total")
    )
    return (
        pairs.filter(is_canonical_order & is_cross_component & can_match)
        .select("other_node", "node")
        .toDF("source", "target")
    )


def _relabel_components(
    rows: DataFrame, component_mapping: DataFrame, *label_cols: str
) -> DataFrame:
    for label_col in label_cols:
        rows = (
            LookupTable(component_mapping.toDF(label_col, "merged"), [label_col])
            .join(rows, "left")
            .select(*rows.columns, "merged")
        )
        rows = rows.withColumn(label_col, F.coalesce("merged", label_col)).drop(
            "merged"
        )
    return materialize(rows)
