"""Exact token counts for every prefix of a text, so that token budgets can be applied without re-tokenizing.

A token sequence is a valid BPE encoding if and only if every adjacent pair is one. Among the tokens that are suffixes
of a word prefix, exactly one can therefore follow the last token of the preceding text, which gives the recurrence

    count[end] = count[end - length of that token] + 1.

Counts are not monotonic in the prefix length: one more character may complete a longer token.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable
from functools import cache, lru_cache, partial
from itertools import accumulate
from operator import sub
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import models, normalizers

from eventlens.llm.arrays import to_byte_buffer
from eventlens.llm.corpus import make_sliced_arrow_udf, text_or_empty
from eventlens.llm.tokenizer import (
    Chunks,
    supports_chunking,
    is_plain_byte_level,
    load_tokenizer,
    get_bpe_merges,
    broadcast_tokenizer,
    get_special_tokens,
)

_SLICE_BYTES = 2 << 20
_STATE_CACHE_SIZE = 200_000
_RESULT_CACHE_SIZE = 30_000
_MAX_CACHED_LENGTH = 32
_NO_TOKEN = ""


def with_prefix_counts(
    docs: DataFrame, tokenizer_file: str, output_col: str = "prefixes"
) -> DataFrame:
    """Add the struct ``output_col``, whose ``counts[i]`` is the token count of the text's first ``i`` code points.

    ``tokenizer_file`` is a byte-level or word-end BPE tokenizer in ``tokenizers`` JSON format. No special tokens are
    added, and any that appear in a text count as one token each. If the tokenizer's NFC normalization changes a text,
    the counts refer to the struct's ``composed`` field, which is otherwise null. The column can be stored as Parquet.

    Null text is treated as empty and has the counts ``[0]``. Each row is processed independently in linear time, so
    duplicate rows get the same counts. An existing ``output_col`` is replaced; other columns pass through unchanged.
    Empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    config = json.loads(definition.value)
    if not supports_chunking(config) or not (
        is_plain_byte_level(config) or _is_word_end_bpe(config)
    ):
        raise ValueError(
            f"{tokenizer_file} is neither a byte-level nor a word-end BPE tokenizer"
        )
    prefix_counts_udf = make_sliced_arrow_udf(
        lambda texts: _get_token_counter(definition.value).tabulate(texts),
        "struct<counts: array<int>, composed: string>",
        _SLICE_BYTES,
    )
    return docs.withColumn(output_col, prefix_counts_udf(text_or_empty()))


def token_count(prefixes: Column, length: Column | int | None = None) -> Column:
    """Return the token count of the first ``length`` code points, or of the whole text by default."""
    counts = prefixes["counts"]
    total = F.element_at(counts, -1)
    return (total if length is None else F.coalesce(F.get(counts, length), total)).cast(
        "long"
    )


def max_prefix_length(prefixes: Column, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens."""
    counts = prefixes["counts"]
    position_from_end = F.array_position(
        F.reverse(F.transform(counts, lambda count: count <= budget)), True
    )
    return F.size(counts) - F.when(token_count(prefixes) <= budget, 1).otherwise(
        position_from_end
    )


def truncate_to_budget(text: Column, prefixes: Column, budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left(
        F.coalesce(prefixes["composed"], text),
        max_prefix_length(prefixes, budget).cast("int"),
    )


def _is_word_end_bpe(config: dict) -> bool:
    normalizer_types = {
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    }
    return bool(config["model"].get("end_of_word_suffix")) and normalizer_types == {
        "NFC",
        "Replace",
        "Lowercase",
    }


class _WordContext(NamedTuple):
    """Recurrence state for a partial word. ``tail`` is its longest suffix that could still start a token.

    For each position in the tail, ``tokens`` holds the token that ends there, and ``counts`` holds the token count at
    that position minus the count the word would have if it ended now.
    """

    tail: str = ""
    tokens: tuple[str, ...] = (_NO_TOKEN,)
    counts: tuple[int, ...] = (0,)


class _CounterState(dict):
    """Automaton state with a context, the count delta (``step``) that led to it, and lazily cached transitions."""

    __slots__ = ("counter", "context", "step")

    def __missing__(self, symbols: str) -> _CounterState:
        next_state = self[symbols] = self.counter.advance(self.context, symbols)
        return next_state


class _WordTokenCounter:
    """Evaluates the recurrence over a word's vocabulary symbols. States are memoized, so words share most work."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        merges = get_bpe_merges(config)
        self._tokens = set(vocabulary)
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._models = {
            end: models.BPE(vocabulary, merges, end_of_word_suffix=end)
            for end in {"", self._word_end}
        }
        stems = {token.removesuffix(self._word_end) for token in vocabulary}
        self._openings = {
            stem[:length] for stem in stems for length in range(len(stem))
        }
        self._follows = lru_cache(_RESULT_CACHE_SIZE)(self._follows)
        self._states: dict[tuple[_WordContext, int], _CounterState] = {}
        self._start = self.advance(_WordContext(), "")

    def steps(self, symbol_groups: Iterable[str]) -> array:
        """Return the change in the prefix token count after each group of symbols in a word."""
        if len(self._states) > _STATE_CACHE_SIZE:
            while self._states:
                self._states.popitem()[1].clear()
            self._start = self.advance(_WordContext(), "")
        state = self._start
        return array("h", [(state := state[symbols]).step for symbols in symbol_groups])

    def advance(self, context: _WordContext, symbols: str) -> _CounterState:
        (tail, tokens, counts), step = context, 0
        for symbol in symbols:
            tail += symbol
            inner, final = self._last_token(tail, tokens, ""), self._last_token(
                tail, tokens, self._word_end
            )
            delta = counts[-len(final)] + 1
            start = next(i for i in range(len(tail) + 1) if tail[i:] in self._openings)
            counts = tuple(
                count - delta for count in (*counts[start:], counts[-len(inner)] + 1)
            )
            tail, tokens, step = (
                sys.intern(tail[start:]),
                (*tokens[start:], sys.intern(inner)),
                step + delta,
            )
        context = _WordContext(tail, tokens, counts)
        if (context, step) not in self._states:
            state = self._states[context, step] = _CounterState()
            state.counter, state.context, state.step = self, context, step
        return self._states[context, step]

    def _last_token(
        self, tail: str, previous_tokens: tuple[str, ...], word_end: str
    ) -> str:
        for i, previous in enumerate(previous_tokens[:-1]):
            if tail[i:] + word_end in self._tokens and self._follows(
                previous, tail[i:], word_end
            ):
                return tail[i:]
        return tail[-1]

    def _follows(self, previous: str, token: str, word_end: str) -> bool:
        encoded = [
            piece.value for piece in self._models[word_end].tokenize(previous + token)
        ]
        return encoded == (
            [token + word_end]
            if previous == _NO_TOKEN
            else [previous, token + word_end]
        )


class _TextTokenCounter:
    """Combines word counts into text prefix counts. Chunks are represented as *steps*: per-character count deltas."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._words = _WordTokenCounter(json.loads(definition))
        self._normalizer, self._split = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer.pre_tokenize_str,
        )
        self._special_strings = get_special_tokens(self._tokenizer)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self._special_strings)) or '(?!)'})"
        )
        self._normal = cache(
            self._normalizer.normalize_str if self._normalizer else str
        )
        self._spell_first, self._spell_inner = (
            cache(partial(self._spell, prefix)) for prefix in ("", "a")
        )
        self._known_steps = lru_cache(_RESULT_CACHE_SIZE)(self._mixed_steps)

    def tabulate(self, texts: pa.Array) -> pa.StructArray:
        composed = pa.array(map(self._composed, texts.to_pylist()), pa.string())
        chunks = Chunks(
            composed.fill_null(texts.cast(pa.string())), self._special_strings
        )
        data, offsets = to_byte_buffer(
            chunks.assemble([*map(self._steps, chunks.distinct)])
        )
        steps_per_text = np.split(data.view(np.int16), offsets[1:-1] // 2)
        counts = [
            np.cumsum(np.append(np.int16(0), steps), dtype=np.int32)
            for steps in steps_per_text
        ]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.list_(pa.int32())), composed], ["counts", "composed"]
        )

    def _composed(self, text: str) -> str | None:
        if not self._normalizer or unicodedata.is_normalized("NFC", text):
            return None
        return "".join(map(normalizers.NFC().normalize_str, self._specials.split(text)))

    def _spell(self, prefix: str, character: str) -> str | None:
        """Return the vocabulary symbols for a character between ``prefix`` and a letter; None if it splits the word."""
        words = self._split(f"{prefix}{self._normal(character)}a")
        return words[0][0][len(prefix) : -1] if len(words) == 1 else None

    def _steps(self, chunk: str) -> bytes:
        symbol_groups = [
            self._spell_first(chunk[0]),
            *map(self._spell_inner, chunk[1:]),
        ]
        if None not in symbol_groups and not self._specials.search(chunk):
            return self._words.steps(symbol_groups).tobytes()
        return (
            self._known_steps(chunk)
            if len(chunk) <= _MAX_CACHED_LENGTH
            else self._mixed_steps(chunk)
        )

    def _mixed_steps(self, chunk: str) -> bytes:
        """Return the count deltas for a chunk that is not a single word."""
        *parts, rest = self._specials.split(chunk)
        counts = [0]
        for plain, special in zip(parts[::2], parts[1::2]):
            # An incomplete special token is tokenized as ordinary text.
            self._extend(counts, plain + special[:-1])
            counts.append(counts[-len(special)] + 1)
        self._extend(counts, rest)
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the cumulative token count after each character of ``text``, which must have no special tokens."""
        normalized = "".join(map(self._normal, text))
        prefix_counts, total, previous = [counts[-1]], counts[-1], (0, counts[-1])
        for symbols, (start, end) in self._split(normalized):
            word_counts = list(accumulate(self._words.steps(symbols)))
            if len(word_counts) != end - start:
                word_counts = [
                    word_counts[n - 1]
                    for n in accumulate(
                        map(len, map(str.encode, normalized[start:end]))
                    )
                ]
            prefix_counts += [total] * (start + 1 - len(prefix_counts))
            prefix_counts += [total + count for count in word_counts]
            # A prefix pre-tokenizes differently from the full text if it ends mid-contraction or in whitespace.
            if normalized[start] == "'" and end - start == 3:
                prefix_counts[start + 2] = total + self._count(
                    normalized[start : start + 2]
                )
            elif start and normalized[start - 1 : start + 1].isspace():
                prefix_counts[start + 1] = previous[1] + self._count(
                    normalized[previous[0] : start + 1]
                )
            previous, total = (start, total), total + word_counts[-1]
        prefix_counts += [total] * (len(normalized) + 1 - len(prefix_counts))
        if len(normalized) == len(text):
            counts += prefix_counts[1:]
        else:
            counts += [
                prefix_counts[offset]
                for offset in accumulate(map(len, map(self._normal, text)))
            ]

    def _count(self, normalized: str) -> int:
        return sum(
            sum(self._words.steps(symbols)) for symbols, _ in self._split(normalized)
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TextTokenCounter:
    """Return the worker process's cached counter, so that its word caches are reused across tasks."""
    return _TextTokenCounter(definition)
