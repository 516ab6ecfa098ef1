"""Test prefix token counts and token IDs against the ``tokenizers`` library."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.token_counts import (
    token_count,
    truncate_to_budget,
    with_prefix_counts,
)
from eventlens.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    make_texts_df,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *[
        "the",
        "Token",
        "ization",
        "NASA",
        "über",
        "Straße",
        "İ",
        "ΟΔΟΣ",
        "日本",
        "🙂",
        "é",
        "12",
        "3.5",
        "²",
        "×",
    ],
    *[" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "\x1c", "\x85"],
    *[
        "'",
        "'s",
        "'re",
        "'LL",
        ".",
        "...",
        ",",
        "-",
        "_",
        "<|",
        "|>",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_prefix_counts_match_reference_tokenizer(spark, path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40),
        generate_text(0, 30, "cc"),
        "café ä",
        "a" * 400,
        *generate_random_texts(1500),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(with_prefix_counts(make_texts_df(spark, texts), path)),
        strict=True,
    ):
        normalized_text = row["prefixes"]["composed"] or text or ""
        assert row["prefixes"]["counts"] == [
            len(encode(normalized_text[:end]))
            for end in range(len(normalized_text) + 1)
        ], text
        assert row["prefixes"]["counts"][-1] == len(encode(text))


def test_very_long_texts_are_counted_without_truncation(spark, path, encode):
    texts = [generate_text(0, 60_000), "ab" * 20_000, "-" * 40_000, " " * 40_000 + "x"]
    counts_df = with_prefix_counts(make_texts_df(spark, texts), path)
    rows = collect_sorted_by_id(
        counts_df.select("doc_id", token_count(F.col("prefixes")).alias("tokens"))
    )
    assert [row["tokens"] for row in rows] == [len(encode(text)) for text in texts]


def test_persisted_counts_support_truncation_to_any_budget(
    spark, path, encode, tmp_path
):
    texts = [
        "Tokenization isn't monotonic: internationalization!",
        generate_text(0, 20),
        "a",
        "",
    ]
    with_prefix_counts(make_texts_df(spark, texts), path).write.parquet(
        f"{tmp_path}/counted"
    )
    budgets = [0, 1, 2, 7, 1000]
    truncated_col = F.array(
        *[
            truncate_to_budget(F.col("text"), F.col("prefixes"), budget)
            for budget in budgets
        ]
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            spark.read.parquet(f"{tmp_path}/counted").withColumn("cuts", truncated_col)
        ),
    ):
        prefixes = [text[:end] for end in range(len(text), -1, -1)]
        assert row["cuts"] == [
            next(prefix for prefix in prefixes if len(encode(prefix)) <= budget)
            for budget in budgets
        ]


def test_per_word_encoding_matches_full_text_encoding(path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 300, "bb"),
        *generate_random_texts(3000),
    ]
    encoded = (
        Encoder(Path(path).read_text(encoding="utf-8"))
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert [memoryview(ids).cast("I").tolist() for ids in encoded] == list(
        map(encode, texts)
    )
