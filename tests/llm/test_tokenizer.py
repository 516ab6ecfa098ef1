"""Test that the encoder's word cache saves work, stays bounded and never changes token IDs. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from eventlens.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")


@pytest.fixture
def tokenized(monkeypatch) -> list[str]:
    """Record the input text of each ``tiktoken`` encode call that receives at least one word."""
    recorded_texts = []

    def make_spy(method):
        def spy(self, text, **options):
            recorded_texts.extend([text] if text.strip("\0") else [])
            return method(self, text, **options)

        return spy

    for name in ("encode", "encode_ordinary", "encode_to_numpy"):
        monkeypatch.setattr(
            tiktoken.Encoding, name, make_spy(getattr(tiktoken.Encoding, name))
        )
    return recorded_texts


def test_cache_misses_are_batched_and_hits_skip_tokenizer(definition, tokenized):
    encoder = Encoder(definition)
    texts = pa.array(
        [generate_text(0, 40), generate_text(1, 40, "bb"), generate_text(2, 40, "cc")]
    )
    assert encoder.encode(texts) == encoder.encode(texts)
    assert len(tokenized) == 1


def test_cache_is_cleared_when_full(definition, tokenized, monkeypatch):
    monkeypatch.setattr("eventlens.llm.tokenizer._REMEMBERED_BYTES", 100)
    encoder = Encoder(definition)
    texts = pa.array([generate_text(0, 40)])
    assert encoder.encode(texts) == encoder.encode(texts)
    assert len(tokenized) == 2


@pytest.mark.parametrize("slot_bits", [1, 22])
def test_token_ids_are_independent_of_cache_state_and_hash_collisions(
    definition, monkeypatch, slot_bits
):
    monkeypatch.setattr("eventlens.llm.memo._SLOT_BITS", slot_bits)
    encoder = Encoder(definition)
    reference_tokenizer = Tokenizer.from_str(definition)
    same_affix_batches = [[f"internation{middle}alizations"] for middle in "xyx"]
    special_case_texts = [
        "a\0 a\0\0 a",
        "one<|endoftext|>two three",
        f"short {'long' * 100} short",
    ]
    for texts in 2 * [
        [],
        [None],
        EDGE_CASE_TEXTS,
        *same_affix_batches,
        special_case_texts,
        [generate_text(0, 300, "cc"), generate_text(1, 300)],
    ]:
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
        ]
        assert actual == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
