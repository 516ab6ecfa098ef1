"""Weighted word-shingle sets for texts, and their DartMinHash signatures (Christiani, 2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import (
    PrefixHashes,
    to_byte_buffer,
    draw,
    mix64,
    expand_counts,
)

# Functions that map a shingle's term frequency to its weight.
WEIGHTINGS = {
    "log": lambda counts: 1 + np.log(counts),
    "count": lambda counts: counts.astype(float),
    "binary": lambda counts: np.ones(len(counts)),
}

_SHINGLE_BITS = 54
MAX_TEXTS = 1 << (64 - _SHINGLE_BITS)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# Poisson(1) CDF scaled to 64 bits. The number of bounds that a uniform 64-bit value exceeds is a Poisson(1) sample.
_POISSON_BOUNDS = (
    np.cumsum([1 / math.e / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class WeightedShingleSets:
    """Weighted shingles for up to ``MAX_TEXTS`` texts. ``keys`` are sorted and pack a text index and a shingle hash."""

    keys: np.ndarray
    weights: np.ndarray
    size: int

    @classmethod
    def of(
        cls, texts: pa.Array, shingle_size: int, weighting: str
    ) -> WeightedShingleSets:
        """Tokenize each text and build its weighted set of ``shingle_size``-word shingles.

        Words are lower-cased runs of letters, digits and non-ASCII characters. A text with fewer than ``shingle_size``
        words forms a single shingle.
        """
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
        )
        is_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(np.diff(is_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_hashes = mix64(PrefixHashes(data).of(starts, ends - starts))
        word_offsets = np.searchsorted(starts, offsets)
        word_counts = np.diff(word_offsets)
        text_ids, positions = expand_counts(
            np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        )
        shingles = mix64(
            PrefixHashes(word_hashes).of(
                word_offsets[text_ids] + positions,
                np.minimum(word_counts, shingle_size)[text_ids],
            )
        )
        keys = text_ids.astype(np.uint64) << _SHINGLE_BITS | shingles >> (
            64 - _SHINGLE_BITS
        )
        keys, occurrences = np.unique(keys, return_counts=True)
        return cls(keys, WEIGHTINGS[weighting](occurrences), len(texts))

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> _SHINGLE_BITS).view(np.int64)

    @property
    def shingles(self) -> np.ndarray:
        return self.keys & np.uint64(2**_SHINGLE_BITS - 1)

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.size).astype(float)

    def similarity(self, other: WeightedShingleSets) -> np.ndarray:
        """Return the weighted Jaccard similarity of the texts at each index, or 0 if either text has no words."""
        _, self_idx, other_idx = np.intersect1d(
            self.keys, other.keys, assume_unique=True, return_indices=True
        )
        intersection = np.bincount(
            self.owners[self_idx],
            np.minimum(self.weights[self_idx], other.weights[other_idx]),
            self.size,
        )
        return intersection / np.maximum(self.totals + other.totals - intersection, 1)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one MinHash signature per text. Two signatures match in a bin with probability equal to similarity.

        Each shingle defines a weight-rank plane divided into unit areas. Hashing generates a Poisson-distributed number
        of darts (random points) per area, and a dart hits a text if it lies below the text's weight for that shingle.
        Each dart maps to one of ``num_hashes`` bins, which keeps the lowest-ranked hit. The searched rank range doubles
        until no bin is empty, so the cost is the text size plus about ``num_hashes * log(num_hashes)``, not their
        product.
        """
        min_hashes = np.full((self.size, num_hashes), _EMPTY_BIN, np.uint64)
        shingle_idx, weight_levels = expand_counts(
            np.ceil(self.weights).astype(np.int64)
        )
        text_ids = self.owners[shingle_idx]
        residual_weights = self.weights[shingle_idx] - weight_levels
        seeds = draw(self.shingles[shingle_idx], weight_levels)
        start_rank, end_rank = 0, 1
        while len(text_ids):
            ranks = np.arange(start_rank, end_rank, dtype=np.uint64)
            area_hashes = draw(seeds[:, None], ranks).ravel()
            area_idx, dart_idx = expand_counts(
                np.searchsorted(_POISSON_BOUNDS, area_hashes)
            )
            darts = draw(area_hashes[area_idx], dart_idx)
            seed_idx, rank_idx = np.divmod(area_idx, len(ranks))
            # Dart layout from the low bits up: weight within the area (16), bin (16), rank within the area (32).
            is_hit = (darts & 0xFFFF) < residual_weights[seed_idx] * 0x10000
            bin_idx = text_ids[seed_idx] * num_hashes + (
                (darts >> 16 & 0xFFFF) * num_hashes >> 16
            ).view(np.int64)
            np.minimum.at(
                min_hashes.ravel(),
                bin_idx[is_hit],
                (ranks[rank_idx] << 32 | darts >> 32)[is_hit],
            )
            has_empty_bin = (min_hashes == _EMPTY_BIN).any(axis=1)[text_ids]
            text_ids = text_ids[has_empty_bin]
            seeds = seeds[has_empty_bin]
            residual_weights = residual_weights[has_empty_bin]
            start_rank, end_rank = end_rank, 2 * end_rank
        return min_hashes
