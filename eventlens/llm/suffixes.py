"""Suffix array construction by merge sort, comparing two suffixes with a logarithmic number of hash lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventlens.llm.arrays import HASH_BASE, PrefixHashes

_CommonExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixArray:
    """Suffix array over ``data[start : start + length]``, sorted within groups of consecutive entries.

    Longest common prefix (LCP) lengths are computed by binary search on prefix hashes. Adjacent entries are then
    compared byte by byte, which verifies the entire order. If a hash collision corrupted the result, the sort is rerun
    with byte comparisons.

    ``order`` lists the entries in sorted order. ``common`` is the LCP array: the number of leading bytes each entry
    shares with its predecessor, or -1 at the start of a group.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        is_group_start: np.ndarray,
        base: int = HASH_BASE,
    ):
        self._starts = starts
        self._lengths = lengths
        self._opens_group = is_group_start
        self._longest = int(lengths.max(initial=0))
        self._hashes = PrefixHashes(data, base)
        self._data = np.concatenate([data, np.zeros(self._longest + 1, np.uint8)])
        if not self._sort(self._extension_by_hash):
            self._sort(self._extension_by_bytes)
        self._ranks = np.argsort(self.order)

    def classes(self, depth: int) -> np.ndarray:
        """Return an equivalence class id per entry, shared by entries in a group whose first ``depth`` bytes match."""
        return np.cumsum(self.common < depth)[self._ranks]

    def _sort(self, lcp_fn: _CommonExtensionFn) -> bool:
        """Sort the suffixes and return whether the result passes byte-level verification."""
        self.order = self._mergesort(lcp_fn)
        non_first = np.flatnonzero(~self._opens_group)
        lower = self.order[non_first - 1]
        upper = self.order[non_first]
        self.common = np.full(len(self.order), -1)
        self.common[non_first] = lcp_fn(lower, upper)
        exact_lcp = self._extension_by_bytes(lower, upper)
        return bool(
            np.all(
                (exact_lcp == self.common[non_first])
                & (self._compare(lower, upper, exact_lcp) <= 0)
            )
        )

    def _mergesort(self, lcp_fn: _CommonExtensionFn) -> np.ndarray:
        """Run a bottom-up merge sort on all groups at once, ranking each entry in its sibling run by binary search."""
        order = np.arange(len(self._starts))
        bounds = np.append(np.flatnonzero(self._opens_group), len(order))
        group = np.cumsum(self._opens_group) - 1
        width = 1
        while len(indices := np.flatnonzero(np.diff(bounds)[group] > width)):
            group_start = bounds[group[indices]]
            group_end = bounds[group[indices] + 1]
            entries = order[indices]
            run, run_offset = np.divmod(indices - group_start, width)
            sibling_start = np.minimum(group_start + (run ^ 1) * width, group_end)
            low = sibling_start.copy()
            high = np.minimum(sibling_start + width, group_end)
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                pivots, targets = order[middle], entries[active]
                # On ties, entries from the second run go last, which keeps the sort stable.
                sorts_after = (
                    self._compare(pivots, targets, lcp_fn(pivots, targets))
                    < run[active] % 2
                )
                low[active[sorts_after]] = middle[sorts_after] + 1
                high[active[~sorts_after]] = middle[~sorts_after]
            order[
                group_start + run // 2 * 2 * width + run_offset + low - sibling_start
            ] = entries
            width *= 2
        return order

    def _extension_by_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limit = np.minimum(self._lengths[left], self._lengths[right])
        left = self._starts[left]
        right = self._starts[right]
        lcp = np.zeros(len(limit), np.int64)
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self._hashes.of(left, candidate) == self._hashes.of(right, candidate),
                candidate,
                lcp,
            )
        return lcp

    def _extension_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        suffixes = sliding_window_view(self._data, self._longest + 1)
        mismatches = suffixes[self._starts[left]] != suffixes[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return mismatches.argmax(axis=1)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return negative, zero or positive when the left suffix is less than, equal to or greater than the right."""
        return self._byte_at(left, lcp) - self._byte_at(right, lcp)

    def _byte_at(self, entries: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return np.where(
            depth < self._lengths[entries],
            self._data[self._starts[entries] + depth].astype(np.int16),
            -1,
        )
