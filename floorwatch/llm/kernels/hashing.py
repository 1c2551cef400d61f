"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorwatch.llm.kernels.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_bytes,
    expand_ranges,
    find_true_runs,
    unpack_bytes,
)

# Odd 64-bit multipliers: the golden ratio constant and the SplitMix64 finalizer constants.
GOLDEN = 0x9E3779B97F4A7C15
SCRAMBLE_A = 0xBF58476D1CE4E5B9
SCRAMBLE_B = 0x94D049BB133111EB
# Polynomial hashes modulo 2**64 collide on certain long periodic strings.
LONGEST_POLYNOMIAL_WORD = 64


class PrefixHashes:
    """Computes any substring's polynomial hash modulo 2**64 in constant time from prefix sums."""

    def __init__(self, data: np.ndarray, base: int = GOLDEN):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        np.cumsum((data + np.uint16(1)) * powers[:-1], out=self._sums[1:])
        # Reversing the powers and dividing by the highest one gives the modular inverse powers.
        self._inverses = powers[::-1] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash each substring. Equal substrings have equal hashes, even across buffers."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


class Words(NamedTuple):
    """Words in a batch of texts: their byte ranges in `data` and each text's first word index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = PrefixHashes(self.data).of(self.starts, self.ends)
        for word_idx in np.flatnonzero(
            self.ends - self.starts > LONGEST_POLYNOMIAL_WORD
        ):
            hasher = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(hasher.digest())
        return mix_hashes(hashes)

    def values(self, indices: np.ndarray | None = None) -> pa.BinaryArray:
        """Return the words at `indices`, or all words by default."""
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        indices = np.arange(len(self.starts)) if indices is None else indices
        return pack_bytes(self.data, bounds).take(2 * indices)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one integer code per distinct word."""
        return self.values().dictionary_encode().indices.to_numpy()

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Join the words at `indices` with single spaces, one text per range in `bounds`."""
        return pc.binary_join(to_list_array(self.values(indices), bounds), b" ")


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = unpack_bytes(texts)
    return words_from_mask((data != 0x20) & (data - np.uint8(0x09) > 4), data, offsets)


def words_from_mask(
    word_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> Words:
    """Extract words as the contiguous runs of bytes where `word_mask` is true."""
    starts, ends = find_true_runs(word_mask, offsets)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(SCRAMBLE_A)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(SCRAMBLE_B)
    return hashes ^ (hashes >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of `size` hashes into an n-gram hash."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, size):
        combined *= np.uint64(GOLDEN)
        combined += hashes[shift : shift + count]
    return mix_hashes(combined)


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all `size`-unit windows within texts, and per-text offsets into them."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return expand_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def window_strings(units: np.ndarray, size: int) -> np.ndarray:
    """Return a byte-string view of each `size`-unit window for exact comparison and sorting."""
    count = max(len(units) - size + 1, 0)
    return np.ndarray(count, f"S{size * units.itemsize}", units, strides=units.strides)
