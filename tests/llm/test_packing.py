"""Test that sequence packing round-trips exactly and that its schedule matches sequential deficit round-robin."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from eventlens.folders import materialize
from eventlens.llm import packing
from eventlens.llm.packing import assemble_sequences, pack_documents
from eventlens.llm.tokenizer import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import collect_sorted_rows

INPUT_SCHEMA = "doc_id long, text string, source string"
SEQUENCE_LENGTH = 128


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    texts = [
        *(generate_text(seed, rng.randint(1, 120)) for seed in range(150)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
    ]
    return [
        (doc_id, text, rng.choices(["web", "books", "code", None], [6, 3, 2, 1])[0])
        for doc_id, text in enumerate(texts)
    ]


def collect_in_packed_order(pieces_df) -> list[dict]:
    return (
        pieces_df.toArrow()
        .sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        .to_pylist()
    )


def simulate_deficit_round_robin(
    quanta: dict[str, float], queue_sizes: dict[str, int]
) -> list[str]:
    """Return the source of each token in packed order."""
    deficits = dict.fromkeys(queue_sizes, 0.0)
    remaining = dict(queue_sizes)
    schedule = []
    while any(remaining.values()):
        for source in queue_sizes:
            deficits[source] += quanta[source]
            num_tokens = min(int(deficits[source]), remaining[source])
            deficits[source] -= num_tokens
            remaining[source] -= num_tokens
            schedule += [source] * num_tokens
    return schedule


def test_every_token_is_packed_once_and_only_last_sequence_is_partial(
    spark, path, rows
):
    pieces = collect_in_packed_order(
        pack_documents(table(spark, rows, INPUT_SCHEMA), path, SEQUENCE_LENGTH)
    )
    ids_by_doc, global_offset = defaultdict(list), 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            global_offset, SEQUENCE_LENGTH
        )
        assert 0 < piece["length"] <= SEQUENCE_LENGTH - piece["offset"] and piece[
            "start"
        ] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += memoryview(piece["ids"]).cast("I").tolist()
        global_offset += piece["length"]
    tokenizer = Tokenizer.from_file(path)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text, _ in rows
    }
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )


@pytest.mark.parametrize("end_id, stored_bytes", [(0, 2), (70_000, 4)])
def test_token_ids_are_stored_at_minimal_width_and_returned_as_uint32(
    spark, path, rows, monkeypatch, end_id, stored_bytes
):
    materialized_dfs = []
    monkeypatch.setattr(
        packing,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    pieces_df = pack_documents(
        table(spark, rows, INPUT_SCHEMA), path, SEQUENCE_LENGTH, end_id
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, piece_ids in collect_sorted_rows(
        pieces_df.select("doc_id", "start", "ids")
    ):
        ids_by_doc[doc_id] += memoryview(piece_ids).cast("I").tolist()
    tokenizer = Tokenizer.from_file(path)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text, _ in rows
    }
    assert sum(
        len(row.ids) for row in materialized_dfs[0].collect()
    ) == stored_bytes * sum(map(len, ids_by_doc.values()))


def test_each_sequence_matches_corpus_source_distribution(spark, path, rows):
    corpus_counts = Counter()
    sequence_counts = defaultdict(Counter)
    for piece in collect_in_packed_order(
        pack_documents(table(spark, rows, INPUT_SCHEMA), path, SEQUENCE_LENGTH)
    ):
        corpus_counts[piece["source"]] += piece["length"]
        sequence_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    for counts in list(sequence_counts.values())[:-1]:
        assert all(
            abs(counts[source] - SEQUENCE_LENGTH * size / corpus_counts.total()) <= 3
            for source, size in corpus_counts.items()
        )


@pytest.mark.parametrize("per_round", [1, 8])
def test_weighted_schedule_matches_sequential_deficit_round_robin(
    spark, path, rows, per_round
):
    quanta = {"web": 32.25, "books": 31.25, "code": 64.5}
    weights = {source: quantum / SEQUENCE_LENGTH for source, quantum in quanta.items()}
    docs = table(spark, [row for row in rows if row[2]], INPUT_SCHEMA, 8)
    pieces = collect_in_packed_order(
        pack_documents(
            docs,
            path,
            SEQUENCE_LENGTH // per_round,
            0,
            weights,
            sequences_per_round=per_round,
        )
    )
    schedule = [piece["source"] for piece in pieces for _ in range(piece["length"])]
    assert schedule == simulate_deficit_round_robin(
        quanta, dict(Counter(schedule).most_common())
    )


def test_packing_is_independent_of_partitioning_and_row_order(spark, path, rows):
    original_df = table(spark, rows, INPUT_SCHEMA, 1)
    reordered_df = table(spark, rows[::-1], INPUT_SCHEMA, 7)
    assert collect_sorted_rows(
        pack_documents(original_df, path, SEQUENCE_LENGTH)
    ) == collect_sorted_rows(pack_documents(reordered_df, path, SEQUENCE_LENGTH))


def test_packs_duplicate_rows_and_many_small_sources(spark, path):
    rows = [(None, "a b c", None)] * 40 + [
        (i, "a b c", f"site {i}") for i in range(300)
    ]
    sequences_df = assemble_sequences(
        pack_documents(table(spark, rows, INPUT_SCHEMA), path, SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
        pad_id=9,
    )
    *full_sequences, last_sequence = (
        sequences_df.toArrow().sort_by("sequence_id").to_pylist()
    )
    assert [sequence["n_tokens"] for sequence in (*full_sequences, last_sequence)] == [
        SEQUENCE_LENGTH
    ] * 10 + [80]
    assert memoryview(last_sequence["ids"]).cast("I").tolist()[79:] == [0] + [9] * 48
