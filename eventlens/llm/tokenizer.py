"""Broadcast a BPE tokenizer to executors and chunk texts so that each task tokenizes each distinct word once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventlens.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets
from eventlens.llm.memo import MemoizedArrayFunction

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_RANKED_CHUNK_LENGTH = 256
_REMEMBERED_BYTES = 48 << 20
# Special token that delimits words, so that many can be tokenized in one call.
_SEPARATOR, _SEPARATOR_ID = "\0", 1 << 31
_VISIBLE, _LETTER = 1, 2


def tokenizer_path(name: str) -> str:
    """Return the path of the named file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file (a few MB for any corpus), so executors need no access to its path."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which match anywhere in a text, longest first."""
    return sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )


def split_into_chunks(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words at boundaries that no token of a word-splitting BPE tokenizer can span.

    A chunk ends where a visible character is followed by a space or newline, or a letter by ASCII punctuation that
    appears in none of the ``special_tokens``. Only characters that can be classified from their bytes are considered,
    since a missed boundary is harmless. Null texts are treated as empty.
    Returns the chunks of all texts and each text's offset into them.
    """
    data, offsets = to_byte_buffer(texts)
    ascii_table, lead_table, trail_table, delimiter_table = tables = np.zeros(
        (4, 256), np.uint8
    )
    ascii_table[0x21:0x7F] = lead_table[0xC3:0xE0] = _VISIBLE
    # Two-byte Latin and Cyrillic characters are letters, except two math signs and one that lowercases to end in a
    # combining mark.
    ascii_table[list(string.ascii_letters.encode())] = lead_table[0xC3:0xCA] = (
        lead_table[0xD0:0xD2]
    ) = (_VISIBLE | _LETTER)
    trail_table[:], trail_table[list("×÷İ".encode())] = _VISIBLE | _LETTER, _VISIBLE
    delimiter_table[list(b" \n")] = _VISIBLE
    delimiter_table[
        [
            ord(char)
            for char in string.punctuation
            if char not in "".join(special_tokens)
        ]
    ] = _LETTER
    raw = data.tobytes()
    ascii_flags, lead_flags, trail_flags, required_flags = (
        np.frombuffer(raw.translate(table), np.uint8) for table in tables
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        ascii_flags[1:-1] | lead_flags[:-2] & trail_flags[1:-1]
    ) & required_flags[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Chunks:
    """Dictionary-encoded output of :func:`split_into_chunks`, with the unique chunks in ``distinct``."""

    def __init__(self, texts: pa.Array, special_tokens: Sequence[str]):
        chunks, self._first_chunks = split_into_chunks(texts, special_tokens)
        encoded = chunks.view(pa.large_string()).dictionary_encode()
        self.distinct: np.ndarray = encoded.dictionary.to_numpy(zero_copy_only=False)
        self._indices = encoded.indices

    def assemble(self, values: list[bytes]) -> pa.LargeBinaryArray:
        """Given one value per distinct chunk, concatenate the values of each text's chunks."""
        per_chunk = pa.array(values, pa.large_binary()).take(self._indices)
        data, offsets = to_byte_buffer(per_chunk)
        buffers = [None, pa.py_buffer(offsets[self._first_chunks]), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._first_chunks) - 1, buffers
        )


class Encoder:
    """Encodes texts to the same token ids as the ``tokenizers`` library with ``add_special_tokens=False``.

    Plain byte-level vocabularies are encoded word by word with ``tiktoken``, which applies merges in the same order
    several times faster, and the ids of up to 48 MB of words are cached across calls. Long words, special tokens and
    other tokenizer types fall back to ``tokenizers``. ``id_type`` is the narrowest unsigned type that holds every id.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = load_tokenizer(definition)
        self._specials = get_special_tokens(self._tokenizer)
        self.id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )

    def encode(self, texts: pa.Array, id_type: np.dtype | str = "<u4") -> pa.Array:
        """Return each text's token ids as packed bytes, little-endian uint32 by default."""
        if self._ranked is None:
            data, offsets = to_byte_buffer(
                self._as_binary(
                    [self._by_library(text or "") for text in texts.to_pylist()]
                )
            )
        else:
            chunks, text_offsets = split_into_chunks(texts, self._specials)
            data, offsets = to_byte_buffer(self._ids_of_chunks(chunks))
            offsets = offsets[text_offsets]
        ids = data.view(self.id_type)
        return to_binary_array(
            ids.astype(id_type, copy=False), offsets // ids.itemsize
        ).cast(pa.binary())

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        words = chunks.view(pa.large_string())
        needs_fallback = pc.greater(pc.utf8_length(words), _MAX_RANKED_CHUNK_LENGTH)
        for special_token in (_SEPARATOR, *self._specials):
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        fallback_ids = self._as_binary(
            [
                self._by_library(word)
                for word in words.filter(needs_fallback).to_pylist()
            ]
        )
        return pc.replace_with_mask(
            self._by_rank(pc.if_else(needs_fallback, "", words)),
            needs_fallback,
            fallback_ids,
        )

    def _by_rank(self, words: pa.Array) -> pa.LargeBinaryArray:
        data, offsets = to_byte_buffer(words)
        joined = np.insert(data, offsets[1:], ord(_SEPARATOR)).tobytes().decode()
        ids = self._ranked.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        return to_binary_array(
            np.delete(ids, ends).astype(self.id_type),
            np.append(0, ends - np.arange(len(ends))),
        )

    def _by_library(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_binary(self, ids: list[list[int]]) -> pa.LargeBinaryArray:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), self.id_type),
            lengths_to_offsets(lengths),
        )

    @cached_property
    def _ids_of_chunks(self) -> MemoizedArrayFunction:
        return MemoizedArrayFunction(self._encode_chunks, _REMEMBERED_BYTES)

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        """The equivalent ``tiktoken`` encoding, or None unless this is plain byte-level BPE with ids in merge order."""
        config = json.loads(self._definition)
        if not (is_plain_byte_level(config) and supports_chunking(config)):
            return None
        vocabulary = config["model"]["vocab"]
        merged_tokens = ["".join(pair) for pair in get_bpe_merges(config)]
        if merged_tokens != sorted(set(merged_tokens), key=vocabulary.get):
            return None
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        ranks = {
            bytes(map(char_to_byte.get, token)): vocabulary[token]
            for token in [*char_to_byte, *merged_tokens]
        }
        # The word-splitting regex shared by all byte-level pre-tokenizers.
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        separator = {_SEPARATOR: _SEPARATOR_ID}
        return tiktoken.Encoding(
            "byte-level",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=separator,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder, built once per worker process and reused across its tasks."""
    return Encoder(definition)


def get_bpe_merges(config: dict) -> list[tuple[str, ...]]:
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in config["model"]["merges"]
    ]


def is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and is_standard
    )


def supports_chunking(config: dict) -> bool:
    """Return whether the model is standard BPE and no special token can span a :class:`Chunks` boundary."""
    model = config["model"]
    if model.get("type") != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        return False
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(" \n") & set(token["content"])
        for token in config["added_tokens"]
    )
