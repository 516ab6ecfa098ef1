"""Tests for the algebraic properties of multiset fingerprints."""

from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from eventlens.llm.fingerprints import (
    IDENTITY_LANES,
    LANES,
    compare_versions,
    fingerprint,
    likeness,
    update_fingerprint,
    sum_fingerprints,
)
from tests.llm.support import collect_sorted_by_id, generate_text, table, make_texts_df

PARAGRAPHS = [generate_text(seed, 20) for seed in range(40)]


def joined(paragraphs: list[str]) -> str:
    return "\n".join(paragraphs)


def collect_fingerprints(spark, texts) -> list[bytes]:
    return [
        row["print"]
        for row in collect_sorted_by_id(
            make_texts_df(spark, texts).withColumn("print", fingerprint(F.col("text")))
        )
    ]


def test_identity_lanes_are_sums_of_paragraph_hashes(spark):
    paragraphs = [f"line {i % 5000} é" for i in range(6000)]
    struct_format = f"<{IDENTITY_LANES}I"
    vectors = [
        struct.unpack(
            struct_format,
            hashlib.shake_128(paragraph.encode()).digest(4 * IDENTITY_LANES),
        )
        for paragraph in paragraphs
    ]
    [actual] = collect_fingerprints(spark, [joined(paragraphs)])
    assert struct.unpack_from(struct_format, actual) == tuple(
        sum(lane) % 2**32 for lane in zip(*vectors)
    )


def test_fingerprint_ignores_order_but_not_multiplicity(spark):
    variants = [
        PARAGRAPHS,
        PARAGRAPHS[::-1],
        PARAGRAPHS + PARAGRAPHS[:1],
        PARAGRAPHS * 2,
        [*PARAGRAPHS[1:], "other"],
    ]
    original, reordered, *others = collect_fingerprints(spark, map(joined, variants))
    assert original == reordered and len({original, *others}) == 4


def test_texts_without_paragraphs_have_zero_fingerprint(spark):
    assert collect_fingerprints(spark, [None, "", "\n\n"]) == [bytes(4 * LANES)] * 3


def test_incremental_update_matches_full_recompute(spark):
    original, inserted, deleted = (
        F.lit(joined(part))
        for part in (PARAGRAPHS[:30], PARAGRAPHS[30:], PARAGRAPHS[:10])
    )
    [(updated,)] = (
        spark.range(1)
        .select(update_fingerprint(fingerprint(original), inserted, deleted))
        .collect()
    )
    assert [updated] == collect_fingerprints(spark, [joined(PARAGRAPHS[10:])])


def test_version_fingerprints_are_exact_and_similarity_tracks_overlap(spark):
    replacements = [generate_text(seed, 20) for seed in range(100, 140)]
    versions = [
        joined(PARAGRAPHS[:num_shared] + replacements[num_shared:])
        for num_shared in (40, 30, 20, 0)
    ] + [None]
    rows = [
        (doc_id, joined(PARAGRAPHS), version) for doc_id, version in enumerate(versions)
    ]
    compared_df = compare_versions(
        table(spark, rows, "doc_id long, text string, new string"),
        {"new": F.col("new")},
    )
    direct_similarity = likeness(
        fingerprint(F.col("text")), fingerprint(F.col("new"))
    ).alias("direct")
    actual = collect_sorted_by_id(
        compared_df.select("doc_id", "fingerprints.new.*", direct_similarity)
    )
    assert [row["fingerprint"] for row in actual] == collect_fingerprints(
        spark, versions
    )
    assert [row["likeness"] for row in actual] == [row["direct"] for row in actual]
    assert [row["likeness"] for row in actual] == [
        1,
        *[pytest.approx(overlap, abs=0.2) for overlap in (0.75, 0.5, 0)],
        0,
    ]


def test_group_sum_equals_fingerprint_of_concatenated_text(spark):
    docs_df = make_texts_df(spark, PARAGRAPHS).select(
        (F.col("doc_id") % 2).alias("doc_id"),
        fingerprint(F.col("text")).alias("fingerprint"),
    )
    sums = [
        row["fingerprint"]
        for row in collect_sorted_by_id(sum_fingerprints(docs_df, ["doc_id"]))
    ]
    assert sums == collect_fingerprints(
        spark, [joined(PARAGRAPHS[::2]), joined(PARAGRAPHS[1::2])]
    )
