"""Test PII detection by format and by learned context. All addresses, numbers and codes here are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from eventlens.llm.personal_data import find_personal_data, redact_personal_data
from eventlens.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    table,
    make_texts_df,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_checksum = sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_matches_brute_force(text: str | None) -> list[tuple[int, int, str]]:
    candidates = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (*match.span(), kind) for kind, match in candidates if is_valid(kind, match[0])
    )


def detect_pii(spark, texts, **options) -> set[tuple[str, str]]:
    rows = collect_sorted_by_id(
        find_personal_data(make_texts_df(spark, texts), **options)
    )
    spans = [
        (row["text"], span)
        for row in rows
        for span in row["personal_data"]
        if not span["by_format"]
    ]
    return {(text[span["start"] : span["end"]], span["kind"]) for text, span in spans}


def embed_in_prose(phrases: list[str]) -> list[str]:
    return [
        f"{generate_text(i, 6)} {phrase} {generate_text(-i - 1, 6)}"
        for i, phrase in enumerate(phrases)
    ]


def test_format_detection_matches_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(7)
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.zz",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) 010-0199",
        "(",
        "4111 1111 1111 1111",
        "10.0.0.1",
    ]
    fragments += ["256", "0", "007", "12", "é", "🙂", "٣", "_", "%", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(3000)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(find_personal_data(make_texts_df(spark, texts))),
        strict=True,
    ):
        actual = [
            (span["start"], span["end"], span["kind"])
            for span in row["personal_data"]
            if span["by_format"]
        ]
        assert actual == find_matches_brute_force(text), text


def test_long_repetitive_texts_are_fully_scanned_in_linear_time(spark):
    texts = [
        f"{fragment * 200_000} x@example.org"
        for fragment in ("a", "1", "1 ", "1.", "+1", "a@")
    ]
    for row in collect_sorted_by_id(find_personal_data(make_texts_df(spark, texts))):
        assert row["personal_data"][-1]["end"] == len(row["text"])


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_bootstraps_patterns_and_values_iteratively(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    local_numbers = [f"555-01{i:02}" for i in range(12)]
    phrases = [f"call me on +44 20 7946 0{i:03}" for i in range(120)] + [
        f"call me on {number}" for number in local_numbers
    ]
    phrases += [f"hotline: {number}" for number in (*local_numbers, "555-0199")]
    phrases += [f"order number 777-02{i:02}" for i in range(30)]
    texts = embed_in_prose(phrases)
    assert detect_pii(spark, texts, iterations=1) == {
        (number, "phone") for number in local_numbers
    }
    assert detect_pii(spark, texts) == {
        (number, "phone") for number in (*local_numbers, "555-0199")
    }


def test_learns_new_pii_kind_from_custom_seeds(spark):
    seeds_df = table(
        spark,
        [(f"px-{1000 + i}", "patient") for i in range(9)],
        "value string, kind string",
    )
    texts = embed_in_prose(
        [f"patient id PX-{1000 + i}" for i in range(10)] + ["shelf PX-2000"]
    )
    assert detect_pii(spark, texts, seeds=seeds_df) == {
        (f"PX-{1000 + i}", "patient") for i in range(10)
    }


def test_duplicate_texts_do_not_increase_pattern_support(spark):
    assert not detect_pii(
        spark, ["call me on +44 20 7946 0000"] * 50 + ["call me on 555-0100"]
    )


def test_common_word_is_not_learned_as_context_pattern(spark):
    phrases = [f"the user{i}@example.org" for i in range(40)] + ["the 2024-03-04"]
    filler = [" the ".join(generate_text(seed, 60).split()) for seed in range(40)]
    assert not detect_pii(spark, embed_in_prose(phrases) + filler)


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    texts = [
        "é mail x@example.org from 10.0.0.1.",
        "a@10.0.0.1 pays 4111-1111-1111-1111",
        "clean 1.2.3",
        None,
        "",
    ]
    docs = table(
        spark,
        [(doc_id, text, -1) for doc_id, text in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    redacted = [
        (row["text"], row["n_chars"])
        for row in collect_sorted_by_id(redact_personal_data(docs))
    ]
    assert redacted[:2] == [
        ("é mail [EMAIL] from [IP].", 25),
        ("[EMAIL] pays [CARD]", 19),
    ]
    assert redacted[2:] == [(text, -1) for text in texts[2:]]
