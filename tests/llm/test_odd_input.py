"""Test every operator and stage on nulls, duplicates, very long texts, conflicting column names and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm.chat import fit_transcript_model, parse_transcripts
from eventlens.llm.corpus import read_corpus_table
from eventlens.llm.decontamination import find_contamination
from eventlens.llm.fingerprints import compare_versions
from eventlens.llm.language import fit_language_model, identify_language
from eventlens.llm.near_duplicates import near_duplicate_classes
from eventlens.llm.personal_data import find_personal_data
from eventlens.llm.repeats import remove_repeated_substrings
from eventlens.llm.sharding import shuffle_into_shards
from eventlens.llm.token_counts import with_prefix_counts
from eventlens.llm.tokenizer import tokenizer_path
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text, table
from tests.support import run_ahead

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *[
        "digest",
        "_digest",
        "_Digest_",
        "_salt",
        "class",
        "node",
        "component",
        "count",
        "row",
        "draw",
        "bytes",
        "tag",
    ],
    *[
        "bucket",
        "words",
        "leak",
        "fingerprint",
        "start",
        "end",
        "length",
        "offset",
        "ids",
        "queue",
        "doc",
        "position",
    ],
    *[
        "language",
        "personal_data",
        "value",
        "kind",
        "score",
        "label",
        "task",
        "input_0",
        "odd.name",
        "two words",
    ],
]

# The email address is synthetic test data.
EDGE_CASE_ROWS = [
    (doc_id, text, "aa", "web", None)
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, generate_text(0, 40_000), "to x@example.org"]
    )
]
EDGE_CASE_ROWS += [
    (20 + seed, generate_text(seed, 30, "bb"), "bb", None, 1) for seed in range(10)
] * 2
EDGE_CASE_ROWS += [
    (None, None, None, None, None),
    (None, generate_text(3, 30), None, "web", 2),
    (20, generate_text(4, 30), "aa", "", 0),
] * 2


def parse_chats(spark, docs, tables):
    turn_starts = F.array(F.struct(F.lit(0).alias("line"), F.lit("user").alias("role")))
    return parse_transcripts(
        docs, fit_transcript_model(docs.withColumn("openings", turn_starts))
    )


ROW_PRESERVING_STEPS = {
    "repeats": lambda spark, docs, tables: remove_repeated_substrings(docs),
    "chat": parse_chats,
    "tokens": lambda spark, docs, tables: with_prefix_counts(
        docs, tokenizer_path("word_bpe_49k.json")
    ),
    "classes": lambda spark, docs, tables: near_duplicate_classes(docs),
    "overlap": lambda spark, docs, tables: find_contamination(
        docs, read_corpus_table(spark, tables, "benchmark")
    ),
    "personal data": lambda spark, docs, tables: find_personal_data(docs),
    "shards": lambda spark, docs, tables: shuffle_into_shards(docs),
    "fingerprints": lambda spark, docs, tables: compare_versions(
        docs, {"upper": F.upper("text")}
    ),
    "languages": lambda spark, docs, tables: identify_language(
        docs, fit_language_model(docs)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)
STEPS = ROW_PRESERVING_STEPS | STAGES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    tables = str(tmp_path_factory.mktemp("corpus"))
    benchmark_rows = [(1, generate_text(0, 12, "bb")), (None, None)]
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{tables}/benchmark.parquet"
    )

    def check_step(name):
        docs = table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
        wide_df = docs.select(
            "*", *[F.lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES]
        )
        baseline, wide_result, empty_result = (
            STEPS[name](spark, df, tables).toArrow()
            for df in (docs, wide_df, docs.limit(0))
        )
        assert (
            baseline.num_rows == len(EDGE_CASE_ROWS)
            if name in ROW_PRESERVING_STEPS
            else baseline.num_rows > 0
        )
        assert sorted(
            map(repr, wide_result.select(baseline.column_names).to_pylist())
        ) == sorted(map(repr, baseline.to_pylist()))
        for column in set(wide_result.column_names) - set(baseline.column_names):
            assert set(wide_result[column].to_pylist()) == {"extra"}
        assert (
            empty_result.num_rows == 0
            and empty_result.column_names == baseline.column_names
        )
        if name in list(STAGES)[:-1]:
            assert (baseline.column_names, wide_result.column_names) == (
                docs.columns,
                wide_df.columns,
            )

    with run_ahead(request, check_step) as futures:
        yield futures


@pytest.mark.parametrize("case", STEPS)
def test_handles_edge_case_rows_extra_columns_and_empty_input(outcomes, case):
    outcomes[case].result()
