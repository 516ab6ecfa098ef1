"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

HASH_BASE = int(GOLDEN_RATIO_64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def draw(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's pseudorandom sequence."""
    return mix64(seeds + indices.astype(np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group ``i`` to ``counts[i]`` entries. Return each entry's group index and 0-based position in it."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offs = offsets if values.itemsize == 1 else offsets * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offs, values))],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of string and binary data, or a single oversized row."""
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


class PrefixHashes:
    """Polynomial prefix hashes (modulo 2^64) of a sequence, for hashing any range in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE):
        powers, self._inverse_powers = _power_tables(
            base, max(20, len(values).bit_length())
        )
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._prefixes[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._inverse_powers[starts]


@lru_cache(maxsize=2)
def _power_tables(base: int, bits: int) -> tuple[np.ndarray, ...]:
    """Return the first 2^bits powers of an odd base and of its modular inverse."""
    return tuple(
        np.cumprod(np.full(1 << bits, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
