"""Tests for column expressions."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.text import tokens
from eventlens.functions.time import format_utc_timestamp
from eventlens.functions.urls import is_static_asset


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_tokens_preserves_leading_and_inner_empty_tokens(spark):
    expected = {" a  b  ": ["", "a", "", "b"], "": [""], "  ": [], "a\tb\t": ["a\tb\t"]}
    assert evaluate(spark, tokens(F.col("v")), expected, "string") == list(
        expected.values()
    )


def test_is_static_asset_matches_exact_suffix(spark):
    assets = ["/a.css", "/x.ico"]
    pages = ["/a.css?v=1", "/a.CSS", "/a.json", "/a.js\n"]
    assert (
        evaluate(spark, is_static_asset(F.col("v")), assets + pages, "string")
        == [True] * 2 + [False] * 4
    )


def test_timestamps_are_formatted_in_utc(spark):
    expected = {1710201600000: "2024-03-12 00:00:00.0", -500: "1969-12-31 23:59:59.5"}
    assert evaluate(spark, format_utc_timestamp(F.col("v")), expected, "long") == list(
        expected.values()
    )


def test_bitmap_offset_matches_known_values(spark):
    expected = {
        543462: 398203944,
        2**63 - 1: 206843804,
        -5: 2798,
        1386072: 506989027,
        3000800: 506989027,
    }
    assert evaluate(spark, bitmap_offset("v"), expected, "long") == list(
        expected.values()
    )


@pytest.mark.parametrize("size_log2", [1, 6, 29, 48])
def test_bitmap_offset_matches_polynomial_string_hash(spark, size_log2):
    ids = [
        sign * (10**power - delta)
        for power in range(19)
        for delta in (0, 1)
        for sign in (1, -1)
    ]
    ids += [2**63 - 1, -(2**63)]
    expected = [
        reduce(lambda acc, char: acc * 61 + ord(char), str(value), 0) % 2**size_log2
        for value in ids
    ]
    assert evaluate(spark, bitmap_offset("v", size_log2), ids, "long") == expected
