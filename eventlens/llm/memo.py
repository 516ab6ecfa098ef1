"""Memoization of expensive functions over byte strings, without allocating a Python object per string."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import GOLDEN_RATIO_64, to_binary_array, to_byte_buffer

_SLOT_BITS = 22
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class MemoizedArrayFunction:
    """Cache the results of an element-wise ``function`` over byte strings, calling it only for cache misses.

    A hash lookup finds a candidate entry, which is then compared in full, so collisions cost time but never change the
    result. The cache is cleared once the stored strings and results exceed ``max_bytes``.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._function = function
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, values: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        slots = _hash_to_slots(values)
        entries = self._entries.take(slots)
        miss_idx = pc.indices_nonzero(
            pc.not_equal(self._values.take(entries), values)
        ).to_numpy()
        encoded_misses = values.take(miss_idx).dictionary_encode()
        self._results.extend(self._function(encoded_misses.dictionary))
        entries[miss_idx] = self._entries[slots[miss_idx]] = (
            len(self._values) + encoded_misses.indices.to_numpy()
        )
        self._values.extend(encoded_misses.dictionary)
        results = self._results.take(entries)
        if self._values.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        return results

    def _forget(self) -> None:
        """Reset the cache to a single entry, the empty string, which every slot points to."""
        self._entries, self._values, self._results = (
            np.zeros(1 << _SLOT_BITS, np.int32),
            _ByteStringBuffer(),
            _ByteStringBuffer(),
        )
        empty = pa.array([b""], pa.large_binary())
        self._values.extend(empty)
        self._results.extend(self._function(empty))


class _ByteStringBuffer:
    """An append-only list of byte strings, stored in contiguous data and offset buffers."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_byte_buffer(values)
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        return to_binary_array(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._offsets, np.int64)
        ).take(indices)


def _hash_to_slots(values: pa.Array) -> np.ndarray:
    """Map each string to a cache slot by hashing its length and its first and last eight bytes."""
    data, offsets = to_byte_buffer(values)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    hashes = uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] += (
        uint64_windows[offsets[long_idx + 1] - 8] + lengths[long_idx].view(np.uint64)
    ) * GOLDEN_RATIO_64
    hashes ^= hashes >> 29
    hashes *= GOLDEN_RATIO_64
    hashes >>= 64 - _SLOT_BITS
    return hashes.view(np.int64)
