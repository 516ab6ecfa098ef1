"""Test the corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys
import zlib
from array import array
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventlens.llm import queries, spec_sql
from eventlens.llm.near_duplicates import SimilarityConfig
from eventlens.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    generate_text,
    run_corpus_sql,
    table,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_personal_data import REFERENCE_PATTERNS, find_matches_brute_force
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="module")
def docs(tables) -> list[dict]:
    return pq.read_table(tables / "documents.parquet").sort_by("doc_id").to_pylist()


def get_token_ids_by_doc(docs: list[dict], tokenizer_name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        doc["doc_id"]: tokenizer.encode(doc["text"], add_special_tokens=False).ids
        for doc in docs
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_spans, spec_sql.REPEATED_SPANS),
        (queries.benchmark_overlap, spec_sql.BENCHMARK_OVERLAP),
    ],
    ids=["repeated spans", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    actual = query(spark, str(tables)).toArrow()
    expected = run_corpus_sql(sql, tables)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected) and any(
        row[2] for row in collect_sorted_rows(actual)
    )


def test_token_counts(spark, tables, docs):
    actual = [
        (row["n_tokens"], row["over_limit"])
        for row in collect_sorted_by_id(queries.token_counts(spark, str(tables)))
    ]
    assert actual == [
        (len(ids), len(ids) > 2048)
        for ids in get_token_ids_by_doc(docs, queries.COUNTING_TOKENIZER).values()
    ]


def test_near_duplicates(spark, tables, docs):
    expected = brute_force_clusters([doc["text"] for doc in docs], SimilarityConfig())
    actual = [
        row["class_id"]
        for row in collect_sorted_by_id(queries.near_duplicates(spark, str(tables)))
    ]
    assert actual == [docs[first_index]["doc_id"] for first_index in expected] and len(
        set(actual)
    ) < len(docs)


def test_packed_pieces(spark, tables, docs):
    ids_by_doc = get_token_ids_by_doc(docs, queries.PACKING_TOKENIZER)
    pieces = collect_sorted_by_id(queries.packed_pieces(spark, str(tables)))
    for piece in pieces:
        piece_ids = [*ids_by_doc[piece["doc_id"]], 0][piece["start"] :][
            : piece["length"]
        ]
        assert (
            piece["ids_crc32"] == zlib.crc32(array("I", piece_ids))
            and piece["offset"] + len(piece_ids) <= 1024
        )
    assert sum(piece["length"] for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )


def test_personal_data_spans(spark, tables, docs):
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.personal_data_spans(spark, str(tables))),
        strict=True,
    ):
        matches = find_matches_brute_force(doc["text"])
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind in REFERENCE_PATTERNS
            for start, end, match_kind in matches
            if match_kind == kind
        )
        assert (row["spans"], row["base_sha256"]) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            spans.count(kind) for kind in REFERENCE_PATTERNS
        ]


def test_shuffled_shards(spark, tables, docs):
    actual = [
        (row["size"], row["text_crc32"])
        for row in collect_sorted_by_id(queries.shuffled_shards(spark, str(tables)))
    ]
    assert actual == [
        (len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    ]


def test_language_accuracy_on_held_out_docs(spark, tables, docs):
    rows = collect_sorted_by_id(queries.predicted_languages(spark, str(tables)))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for doc, row in zip(docs, rows)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [
        (generate_text(seed, 80, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(20)
    ]
    # The email address is synthetic test data.
    texts += [
        ("12 34 56", "aa"),
        texts[0],
        (f"{texts[1][0]} end", "aa"),
        (f"{generate_text(50, 9)} x@example.org", "aa"),
    ]
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(
        spark, [(1, generate_text(2, 15))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    ids_by_doc: dict[int, array] = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start", "ids")
    ):
        ids_by_doc.setdefault(doc_id, array("I")).frombytes(ids)
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected = {doc_id: texts[doc_id][0] for doc_id in range(40) if doc_id != 2} | {
        43: f"{generate_text(50, 9)} [EMAIL]"
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1].tolist())
        for doc_id, ids in ids_by_doc.items()
    } == expected


def test_workers_can_import_package_when_not_installed(tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from eventlens.llm.queries import token_counts
from eventlens.session import build_session
assert token_counts(build_session("shipping test", "local[1]"), {str(tables)!r}).collect()
"""
    env = {key: value for key, value in os.environ.items() if key != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, timeout=600, check=True
    )
