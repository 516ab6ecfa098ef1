"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from eventlens.llm.decontamination import drop_contaminated, find_contamination
from eventlens.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_executed_plan,
    generate_text,
    table,
    make_texts_df,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[int]]:
    tokens = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        n = min(10, len(item_tokens))
        ngrams = {item_tokens[i : i + n] for i in range(len(item_tokens) - n + 1) if n}
        for i in range(len(tokens) - n + 1):
            if tokens[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(item_ids - {None})


def assert_matches_brute_force(spark, texts, items, **options):
    rows = collect_sorted_by_id(
        find_contamination(
            make_texts_df(spark, texts),
            table(spark, items, BENCHMARK_SCHEMA),
            **options,
        )
    )
    expected = [brute_force_overlap(text, items) for text in texts]
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows] == expected
    return rows


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_across_overlap_lengths_and_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    item_words = words(0, 40)
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (20, " ".join(item_words[5:30])),
        (None, generate_text(1, 12)),
    ]
    items += [
        (3, generate_text(2, 7)),
        (4, "Naïve CAFÉ"),
        (5, "naïve café"),
        (6, "x"),
        (7, None),
        (8, "?!"),
    ]
    texts = [
        f"{generate_text(size, 9, 'bb')} {', '.join(item_words[3 : 3 + size]).upper()}. {generate_text(9, 4)}"
        for size in range(7, 30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[9]] * 20,
        generate_text(1, 12),
        generate_text(2, 7),
        generate_text(2, 6),
        f"{generate_text(3, 30_000)} {items[0][1]}",
    ]
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_finds_all_overlaps_with_small_vocabulary(spark, gram):
    rng = random.Random(4)

    def generate_random_text(max_words: int) -> str:
        return " ".join(rng.choices("ab", k=rng.randint(8, max_words)))

    rows = assert_matches_brute_force(
        spark,
        [generate_random_text(90) for _ in range(60)],
        [(item_id, generate_random_text(25)) for item_id in range(5)],
        gram=gram,
    )
    assert 0 < sum(row["n_hit"] > 0 for row in rows) < len(rows)


def test_spans_are_maximal_runs_of_matched_words(spark):
    item_text = generate_text(0, 12)
    [row] = assert_matches_brute_force(
        spark, [f"a b {item_text} c {item_text} {item_text}"], [(1, item_text)]
    )
    assert row["spans"] == [{"start": 2, "end": 14}, {"start": 15, "end": 39}]


def test_short_common_prefix_does_not_match_and_case_folding_is_ascii_only(spark):
    items = [
        (item_id, f"{generate_text(0, 9)} é{item_id} {generate_text(item_id, 5)}")
        for item_id in range(1, 200)
    ]
    rows = assert_matches_brute_force(
        spark,
        [f"{generate_text(0, 9)} {word}" for word in ("other", "é7", "É7")],
        items,
    )
    assert [row["item_ids"] for row in rows] == [[], [7], []]


def test_empty_benchmark_has_no_matches(spark):
    assert_matches_brute_force(spark, [generate_text(0, 20), None], [])


def test_drops_only_contaminated_documents_without_python_udfs(spark, tmp_path):
    make_texts_df(
        spark, [generate_text(0, 30), generate_text(0, 9), None]
    ).write.parquet(f"{tmp_path}/docs")
    clean_df = drop_contaminated(
        spark.read.parquet(f"{tmp_path}/docs"),
        table(spark, [(1, generate_text(0, 15))], BENCHMARK_SCHEMA),
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(clean_df)] == [1, 2]
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(clean_df))
