"""Test near-duplicate clustering against a brute-force all-pairs comparison, and the statistics of the signatures."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import near_duplicates
from eventlens.llm.darts import WeightedShingleSets
from eventlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from eventlens.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    table,
    make_texts_df,
    words,
)
from tests.support import collect_sorted_rows

WEIGHT_FUNCTIONS = {
    "log": lambda count: 1 + math.log(count),
    "count": float,
    "binary": bool,
}


def build_weighted_shingles(text: str | None, weighting: str) -> Counter:
    tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    counts = Counter(
        " ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )
    return Counter(
        {
            shingle: WEIGHT_FUNCTIONS[weighting](count)
            for shingle, count in counts.items()
        }
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection or 1)


def brute_force_clusters(
    texts: list[str | None], config: SimilarityConfig
) -> list[int]:
    shingle_sets, cluster_ids = [
        build_weighted_shingles(text, config.weighting) for text in texts
    ], list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (texts[left] or "") == (texts[right] or "") or jaccard(
            shingle_sets[left], shingle_sets[right]
        ) >= config.threshold:
            min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def assert_matches_brute_force(spark, texts, config=SimilarityConfig()):
    expected = brute_force_clusters(texts, config)
    rows = collect_sorted_by_id(
        near_duplicate_classes(make_texts_df(spark, texts), config)
    )
    assert [(row["class_id"], row["class_size"]) for row in rows] == [
        (cluster_id, expected.count(cluster_id)) for cluster_id in expected
    ]
    return expected


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(original)), num_edits)
    return [
        f"w{rng.random()}".replace(".", "") if i in positions else word
        for i, word in enumerate(original)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_clusters_match_brute_force_near_threshold_and_on_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "MAX_SCREENED_KEYS", 200)
    rng = random.Random(3)
    texts = [
        " ".join(apply_random_edits(words(seed, 150), rng.randint(0, 5), rng))
        for seed in range(8)
        for _ in range(12)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        "one two",
        "One, two!",
        generate_text(50, 30_000),
        generate_text(50, 29_000),
    ]
    rng.shuffle(texts)
    assert 20 < len(set(assert_matches_brute_force(spark, texts))) < 90


def test_transitive_matches_form_one_cluster(spark):
    base_words = words(0, 500)
    assert set(
        assert_matches_brute_force(
            spark,
            [" ".join(base_words[start : start + 100]) for start in range(0, 400, 8)],
        )
    ) == {0}


def test_shared_boilerplate_causes_no_false_positives_or_negatives(spark):
    texts = [
        f"{generate_text(0, 140)} {generate_text(seed, 30)}" for seed in range(1, 50)
    ]
    texts += [f"{texts[10]} and more", f"{texts[20]} and more"]
    assert len(set(assert_matches_brute_force(spark, texts))) == 49


def test_texts_just_below_threshold_cluster_exactly_without_comparing_most_pairs(
    spark, monkeypatch
):
    rng = random.Random(9)
    candidate_counts = []
    original_links = near_duplicates._links

    def links_spy(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_links(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    assert_matches_brute_force(
        spark, [" ".join(apply_random_edits(words(0, 200), 3, rng)) for _ in range(700)]
    )
    assert len(candidate_counts) > 2 and sum(candidate_counts) < math.comb(700, 2) / 2


def test_similarity_threshold_is_inclusive(spark):
    first_words = words(0, 104)
    second_words = words(1, 104)
    texts = [
        " ".join(part)
        for part in (first_words, first_words[:84], second_words, second_words[:83])
    ]
    assert assert_matches_brute_force(spark, texts) == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (None, text),
        (None, other_text),
        (None, other_text),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, other_text),
        (3, f"{text} end"),
        (8, None),
    ]


@pytest.mark.parametrize("weighting", WEIGHT_FUNCTIONS)
def test_signature_match_rate_approximates_weighted_jaccard(weighting):
    line = generate_text(0, 12)
    texts = [
        f"{' '.join([line] * 9)} {generate_text(1, 40)}",
        f"{line} {line} {generate_text(1, 25)} {generate_text(2, 10)}",
    ]
    left, right = WeightedShingleSets.of(pa.array(texts), 5, weighting).signatures(4096)
    assert np.mean(left == right) == pytest.approx(
        jaccard(*(build_weighted_shingles(text, weighting) for text in texts)), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    batch_signatures = WeightedShingleSets.of(
        pa.array(["a", generate_text(0, 50), generate_text(1, 900)]), 5, "log"
    ).signatures(160)
    assert np.array_equal(
        batch_signatures[1],
        WeightedShingleSets.of(pa.array([generate_text(0, 50)]), 5, "log").signatures(
            160
        )[0],
    )
