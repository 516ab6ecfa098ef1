"""Test repeated-substring removal against a brute-force sliding window, and the suffix array against a naive sort."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from eventlens.llm.arrays import HASH_BASE
from eventlens.llm.repeats import remove_repeated_substrings
from eventlens.llm.suffixes import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    table,
    make_texts_df,
)


def remove_repeats_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((retained_bytes, (b"\0" + removal_mask).count(b"\0\1")))
    return results


def assert_matches_brute_force(spark, texts, length=100, partitions=3, **options):
    rows = collect_sorted_by_id(
        remove_repeated_substrings(
            make_texts_df(spark, texts, partitions), length, **options
        )
    )
    assert [
        (row["kept"], len(row["removed"])) for row in rows
    ] == remove_repeats_brute_force(texts, length)


def test_matches_brute_force_on_shared_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(seed, 30)} {passage[seed:]} {generate_text(-seed, 20)}"
        for seed in range(1, 30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[3],
        texts[3],
        "ab" * 400,
        "z" * 99,
        "z" * 100,
        "z" * 101,
        generate_text(99, 50, "cc") * 3,
    ]
    assert_matches_brute_force(spark, texts)


def test_keeps_repeat_one_byte_below_min_length(spark):
    shared = generate_text(0, 40)
    texts = [
        f"A{shared[:99]}B",
        f"C{shared[:99]}D",
        f"E{shared[100:200]}F",
        f"G{shared[100:200]}H",
    ]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_substrings(make_texts_df(spark, texts))
        )
    ] == [*texts[:3], "GH"]


def test_matches_never_cross_document_boundaries(spark):
    text = generate_text(0, 40)[:120]
    assert (
        collect_sorted_by_id(
            remove_repeated_substrings(
                make_texts_df(spark, [text[:60], text[60:], text], 1)
            )
        )[2]["text"]
        == text
    )


@pytest.mark.parametrize("hot_anchor_count", [2, 4096])
def test_dense_repeats_in_two_letter_alphabet(spark, hot_anchor_count):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randint(0, 300))) for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, texts, 20, partitions=8, hot_anchor_count=hot_anchor_count
    )


def test_text_spanning_multiple_blocks(spark):
    long_text = generate_text(0, 25_000)
    assert_matches_brute_force(
        spark, [long_text[65_400:65_700], long_text + long_text[131_000:131_200]]
    )


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    shared = generate_text(0, 30)
    row = collect_sorted_by_id(
        remove_repeated_substrings(make_texts_df(spark, [shared + "é", shared + "è"]))
    )[1]
    assert (row["kept"], row["text"]) == ("è".encode()[1:], "�")


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = generate_text(0, 40)
    docs = table(
        spark,
        [(None, text), (7, text), (7, text), (9, text)],
        "doc_id long, text string",
    )
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_sorted_by_id(remove_repeated_substrings(docs))
    ]
    assert actual == [(7, text), (7, text), (9, ""), (None, "")]


@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["sound hash", "colliding hash"])
def test_suffix_array_is_correct_despite_hash_collisions(base):
    data = bytes(random.Random(2).choices(b"abc", k=400))
    starts = np.arange(len(data))
    suffix_array = SuffixArray(
        np.frombuffer(data, np.uint8), starts, len(data) - starts, starts == 0, base
    )
    expected = sorted(starts, key=lambda start: data[start:])
    assert suffix_array.order.tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert suffix_array.common.tolist() == [-1, *lcp_lengths]
