"""Exact deduplication of long byte substrings using suffix arrays (Lee et al. 2022).

Suffixes with the same leading window share a minimiser, so the corpus suffix array is built per
bucket and never materialized in full. Within each bucket, duplicate substrings are adjacent.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorwatch.llm.kernels.arrays import pack_bytes, unpack_bytes
from floorwatch.llm.kernels.hashing import PrefixHashes
from floorwatch.llm.kernels.minimisers import WindowRule
from floorwatch.llm.kernels.suffixes import sort_suffixes
from floorwatch.llm.windows import RUNS_PER_BUCKET, remove_repeated_windows


class ByteUnits(NamedTuple):
    """The concatenated bytes of a batch of texts, with each text's start offset."""

    data: np.ndarray
    offsets: np.ndarray

    def joined(self, selection: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Return the selected bytes, split into texts at `bounds`."""
        return pack_bytes(self.data[selection], bounds)


class ByteWindowRule(WindowRule):
    """Marks a byte window as a duplicate if it also occurs at any other position."""

    def units(self, texts: pa.BinaryArray) -> ByteUnits:
        return ByteUnits(*unpack_bytes(texts))

    def hashes(self, units: ByteUnits, size: int) -> np.ndarray:
        return PrefixHashes(units.data).of(slice(None, -size), slice(size, None))

    def repeats(self, classes: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
        return np.bincount(classes)[classes] > 1

    def classes(
        self, units: ByteUnits, starts: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        suffixes, equals_previous = sort_suffixes(
            units.data, starts, buckets, self.window
        )
        class_by_position = np.empty(len(units.data), np.int64)
        class_by_position[suffixes] = np.cumsum(~equals_previous) - 1
        return class_by_position[starts]


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    minimiser: int = 64,
    runs_per_bucket: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove all occurrences of duplicate byte substrings from the UTF-8 texts.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` and the `kept` bytes per row. A byte is
    removed if it is part of a `length`-byte substring that also occurs at another position, in the
    same text or a different one. Substrings never cross text boundaries. `kept` is binary because
    a removal can split a multibyte character. `minimiser` and `runs_per_bucket` only affect
    performance.

    Null texts are treated as empty. Ids are only passed through, so they may be null or non-unique,
    and duplicate rows count as ordinary duplicate text. Other columns are ignored.
    """
    deduped = remove_repeated_windows(
        docs, ByteWindowRule(length, minimiser), runs_per_bucket
    )
    return deduped.withColumnRenamed("n_units", "n_bytes")
