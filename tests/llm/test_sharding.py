"""Test that shuffled shards contain every row exactly once, in a uniformly random order set only by the seed."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from eventlens.llm.sharding import _fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import in_order, collect_sorted_rows

DOC_SCHEMA = "doc_id long, text string"
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *(generate_text(seed, 5) for seed in range(1000)),
        ]
    )
]


def get_ordered_doc_ids(shuffled_df) -> list[int]:
    return [
        row[2]
        for row in collect_sorted_rows(shuffled_df.select("shard", "slot", "doc_id"))
    ]


def test_written_shards_are_balanced_contiguous_and_complete(spark, output):
    rows = ROWS + [(None, None)] * 3 + [(4, "one text, a third of all rows")] * 500
    shards_df = write_shards(table(spark, rows, DOC_SCHEMA), output, shards=7)
    assert collect_sorted_rows(shards_df.select("doc_id", "text")) == in_order(rows)
    sizes = [len(rows) // 7 + (shard < len(rows) % 7) for shard in range(7)]
    assert collect_sorted_rows(shards_df.select("shard", "slot")) == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert sorted(name for name in output.names() if name[0] != "_") == [
        f"shard={shard}" for shard in range(7)
    ]
    with pytest.raises(FileExistsError):
        write_shards(table(spark, rows, DOC_SCHEMA), output)


def test_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(rows, partitions, seed):
        return get_ordered_doc_ids(
            shuffle_into_shards(
                table(spark, rows, DOC_SCHEMA, partitions),
                seed=seed,
                bucket_bytes=20_000,
            )
        )

    order = get_shuffled_ids(ROWS, 1, 0)
    reseeded_order = get_shuffled_ids(ROWS, 1, 1)
    assert order == get_shuffled_ids(ROWS[::-1], 6, 0)
    assert (
        np.abs(
            np.corrcoef([order, reseeded_order, range(len(order))]) - np.eye(3)
        ).max()
        < 0.12
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    shuffled_df = shuffle_into_shards(
        table(spark, ROWS + [(-1, "again")] * 800, DOC_SCHEMA), bucket_bytes=20_000
    )
    counts_by_shard = Counter(
        row[0]
        for row in collect_sorted_rows(
            shuffled_df.filter("doc_id = -1").select("shard")
        )
    )
    assert len(counts_by_shard) == 8 and max(counts_by_shard.values()) < 135


def test_fewer_rows_than_shards(spark):
    shuffled_df = shuffle_into_shards(table(spark, ROWS[:2], DOC_SCHEMA))
    assert collect_sorted_rows(shuffled_df.select("shard", "slot")) == [(0, 0), (1, 0)]


def test_bucket_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(_fisher_yates([0, 1, 2, 3], seed, 0)) for seed in range(12_000)
    )
    assert len(permutation_counts) == 24 and all(
        420 < count < 580 for count in permutation_counts.values()
    )
