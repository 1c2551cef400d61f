"""Suffix sorting with hash-based comparisons (Karp and Rabin 1987; Bille et al. 2013).

Two suffixes are ordered by the first byte after their longest common extension, which a binary
search over substring hashes finds in logarithmic time. A merge sort uses these comparisons to sort
all groups of suffixes at once, and the result is verified against the raw bytes.
"""

from collections.abc import Iterable

import numpy as np

from floorwatch.llm.kernels.arrays import expand_ranges, find_key_runs
from floorwatch.llm.kernels.hashing import GOLDEN, PrefixHashes, window_strings

PREFIX_BYTES = 8
VERIFY_BATCH_SIZE = 1 << 14
HASH_BASES = tuple(GOLDEN * odd % 2**64 for odd in range(1, 32, 2))


class SuffixComparator:
    """Compares suffixes by their first `depth` bytes. Every suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self._data, self._depth = data, depth
        self._hashes = PrefixHashes(data, base)
        self._whole = self._hashes.of(slice(None, -depth), slice(depth, None))

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of suffix pairs that differ within `depth` bytes."""
        matched = np.zeros(len(left), np.int64)
        remaining = self._depth
        while remaining > 1:
            mid = matched + remaining // 2
            equal = self._hashes.of(left, left + mid) == self._hashes.of(
                right, right + mid
            )
            matched = np.where(equal, mid, matched)
            remaining = remaining - remaining // 2
        return matched

    def at_most(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left suffix is less than or equal to the right one in each pair."""
        result = np.ones(len(left), bool)
        differing = np.flatnonzero(self._whole[left] != self._whole[right])
        left, right = left[differing], right[differing]
        extension = self.common_extension(left, right)
        result[differing] = (
            self._data[left + extension] <= self._data[right + extension]
        )
        return result


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-group suffix array of `starts` and a mask of entries equal to the previous.

    Only the first `depth` bytes are compared. A bytewise check of adjacent entries detects any
    suffix misplaced by a hash collision, in which case the sort is retried with the next base.
    """
    prefixes = _prefix_keys(data, starts, depth)
    order = np.lexsort((prefixes, groups))
    offsets, sizes = find_key_runs(groups[order], prefixes[order])
    tie_indices = expand_ranges(offsets + 1, sizes - 1)
    for base in bases:
        suffixes = _merge_sort(
            starts[order], offsets, sizes, SuffixComparator(data, depth, base)
        )
        signs = _compare_bytes(
            data, suffixes[tie_indices - 1], suffixes[tie_indices], depth
        )
        if (signs <= 0).all():
            equals_previous = np.zeros(len(starts), bool)
            equals_previous[tie_indices] = signs == 0
            return suffixes, equals_previous
    raise RuntimeError("the suffixes' hashes collided under every base")


def _prefix_keys(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Pack each suffix's leading bytes into an integer key that resolves most comparisons early."""
    padded = np.append(data, np.zeros(PREFIX_BYTES, np.uint8))
    words = np.ndarray(len(data), ">u8", padded, strides=padded.strides)
    return words[starts].astype(np.uint64) >> 8 * max(PREFIX_BYTES - depth, 0)


def _merge_sort(
    suffixes: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    order: SuffixComparator,
) -> np.ndarray:
    """Sort each segment in place with a bottom-up merge sort."""
    width = 1
    while (unsorted := sizes > width).any():
        offsets = offsets[unsorted]
        sizes = sizes[unsorted]
        indices = expand_ranges(offsets, sizes)
        pair_offsets = expand_ranges(0, sizes) % (2 * width)
        values = suffixes[indices]
        right_idx = np.flatnonzero(pair_offsets >= width)
        # Binary search to insert each right-run suffix before all greater left-run suffixes.
        left_starts = right_idx - pair_offsets[right_idx]
        right_values = values[right_idx]
        insert_idx, remaining = left_starts, width + 1
        while remaining > 1:
            mid = insert_idx + remaining // 2
            insert_idx = np.where(
                order.at_most(values[mid - 1], right_values), mid, insert_idx
            )
            remaining -= remaining // 2
        # The running maximum keeps targets distinct if hashes collide and is otherwise a no-op.
        targets = np.maximum.accumulate(insert_idx) + pair_offsets[right_idx] - width
        suffixes[indices[targets]] = right_values
        suffixes[np.delete(indices, targets)] = values[pair_offsets < width]
        width *= 2
    return suffixes


def _compare_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Compare suffixes bytewise, without hashing, and return -1, 0 or 1 for each pair."""
    strings = window_strings(data, depth)
    signs = np.zeros(len(left), np.int8)
    for batch_start in range(0, len(left), VERIFY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + VERIFY_BATCH_SIZE)
        left_bytes = strings[left[batch]]
        right_bytes = strings[right[batch]]
        signs[batch] = (left_bytes > right_bytes).astype(np.int8) - (
            left_bytes < right_bytes
        )
    return signs
