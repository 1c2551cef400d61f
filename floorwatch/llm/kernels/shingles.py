"""Shingle sets, document frequencies and prefixes for a prefix-filtered similarity join.

Texts are processed in blocks of bounded size. Each block emits each distinct shingle to a bucket
once, in packed arrays, and receives counts for those that occur in multiple texts. Frequencies
are counted on truncated hashes, so collisions can only overestimate them.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorwatch.llm.kernels.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    pack_bytes,
    split_batches,
    find_key_runs,
    unpack_bytes,
)
from floorwatch.llm.kernels.hashing import ngram_hashes, split_words, window_starts


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and the cap on prefix matches required for verification."""

    threshold: Fraction
    words: int
    max_matches: int

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)


def count_block_shingles(
    config: SimilarityConfig, num_buckets: int, block: pa.Table
) -> pa.Table:
    """Count each shingle's document frequency within the block, grouped by bucket."""
    shingle_sets = (
        _shingle_sets(batch["text"], config.words)
        for batch in split_batches(block.to_batches())
    )
    keys = np.sort(
        np.concatenate(
            [_bucket_keys(hashes, num_buckets) for hashes, _ in shingle_sets]
        )
    )
    group_starts, counts = find_key_runs(keys)
    return _pack_shingle_counts(
        np.full(len(group_starts), block["block"][0].as_py()),
        keys[group_starts],
        counts,
    )


def count_bucket(bucket: pa.Table) -> pa.Table:
    """Return, per block, the corpus-wide counts of its shingles that occur in multiple texts."""
    block_ids, keys, counts = _unpack_shingle_counts(bucket)
    _, key_idx = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_idx, counts)[key_idx]
    shared_idx = np.flatnonzero(totals > 1)
    return _pack_shingle_counts(
        block_ids[shared_idx], keys[shared_idx], totals[shared_idx]
    )


def profile_block(
    config: SimilarityConfig, num_buckets: int, block: pa.Table, shared_counts: pa.Table
) -> pa.Table:
    """Return each text's set size, plus its join inputs if it shares enough shingles to match."""
    _, keys, counts = _unpack_shingle_counts(shared_counts.sort_by("bucket"))
    keys = np.append(keys, np.uint64(2**64 - 1))
    counts = np.append(counts, 1)
    profiles = []
    for batch in split_batches(block.to_batches()):
        hashes, offsets = _shingle_sets(batch["text"], config.words)
        lookup_keys = _bucket_keys(hashes, num_buckets)
        positions = np.searchsorted(keys, lookup_keys)
        frequencies = np.where(keys[positions] == lookup_keys, counts[positions], 1)
        profiles.append(
            _build_profile_batch(
                config, batch, hashes.view(np.int64), frequencies, offsets
            )
        )
    return pa.Table.from_batches(profiles)


def choose_prefix_matches(
    other_doc_counts: np.ndarray, basic: int, size: int, most: int
) -> int:
    """Choose the number of required prefix matches that minimizes a set's estimated join cost.

    `other_doc_counts` counts the other sets containing each shared shingle, rarest first. `basic`
    is the prefix length for one match. Each extra match adds a shingle and its join rows, but only
    candidates with that many matches are verified, at a cost of `size` each.
    """
    join_rows = np.cumsum(other_doc_counts)[basic - 1 : basic - 1 + most]
    candidate_counts = np.minimum(
        join_rows[0], join_rows // np.arange(1, len(join_rows) + 1)
    )
    return 1 + int(np.argmin(join_rows + size * candidate_counts))


def meets_jaccard_threshold(
    config: SimilarityConfig, left_texts: pa.Array, right_texts: pa.Array
) -> pa.Array:
    """Check each pair of normalized texts against the threshold, comparing words, not hashes."""

    def to_shingles(text: pa.Scalar) -> set:
        words = text.as_py().split()
        return set(
            zip(*(words[shift:] for shift in range(min(config.words, len(words)))))
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap >= config.threshold * (len(left) + len(right) - overlap)

    return pa.array(
        map(is_similar, map(to_shingles, left_texts), map(to_shingles, right_texts)),
        pa.bool_(),
    )


def _shingle_sets(texts: pa.BinaryArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and per-text offsets into them."""
    words = split_words(pc.ascii_lower(texts.cast(pa.string(), safe=False)))
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, offsets = window_starts(sizes_to_offsets(counts + padding), size)
    hashes = ngram_hashes(padded, size)[starts]
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_idx, _ = find_key_runs(parent_indices(np.diff(offsets)), hashes)
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build 64-bit keys from each hash's bucket id (high half) and its low 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _pack_shingle_counts(
    block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    group_starts, sizes = find_key_runs(block_ids, keys >> 32)
    bounds = sizes_to_offsets(sizes)
    return pa.table(
        {
            "block": block_ids[group_starts].astype(np.int32),
            "bucket": (keys[group_starts] >> 32).astype(np.int32),
            "tails": pack_bytes(keys.astype(np.uint32), bounds),
            "counts": pack_bytes(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), bounds
            ),
        }
    )


def _unpack_shingle_counts(
    packed: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, offsets = unpack_bytes(packed["tails"].combine_chunks())
    counts, _ = unpack_bytes(packed["counts"].combine_chunks())
    sizes = np.diff(offsets) // 4
    keys = np.repeat(packed["bucket"].to_numpy().astype(np.uint64) << 32, sizes)
    keys |= low_bits.view(np.uint32)
    return np.repeat(packed["block"].to_numpy(), sizes), keys, counts.view(np.uint32)


def _build_profile_batch(
    config: SimilarityConfig,
    docs: pa.RecordBatch,
    hashes: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    shared_idx = np.flatnonzero(frequencies > 1)
    sizes = np.diff(offsets)
    bounds = np.searchsorted(shared_idx, offsets)
    # Shingles unique to one text sort first. They count towards the prefix length but never match.
    base_lengths = np.diff(bounds) - config.least_overlap(sizes) + 1
    required_matches = np.zeros(len(docs), np.int32)
    prefixes = [hashes[:0]] * len(docs)
    texts = [None] * len(docs)
    digests = [None] * len(docs)
    for row in np.flatnonzero((base_lengths > 0) & (sizes > 0)):
        shingle_idx = shared_idx[bounds[row] : bounds[row + 1]]
        shingle_idx = shingle_idx[
            np.lexsort((hashes[shingle_idx], frequencies[shingle_idx]))
        ]
        other_doc_counts = frequencies[shingle_idx] - 1
        required_matches[row] = choose_prefix_matches(
            other_doc_counts, base_lengths[row], sizes[row], config.max_matches
        )
        prefixes[row] = hashes[
            shingle_idx[: base_lengths[row] + required_matches[row] - 1]
        ]
        texts[row] = b" ".join(docs["text"][row].as_py().lower().split())
        digests[row] = sha256(texts[row]).digest()
    return pa.record_batch(
        {
            **{name: docs[name] for name in ("doc_id", "doc_key", "variant")},
            "size": sizes,
            "shared": np.diff(bounds),
            "matches": required_matches,
            "prefix": to_list_array(
                np.concatenate(prefixes), sizes_to_offsets(list(map(len, prefixes)))
            ),
            "digest": pa.array(digests, pa.binary()),
            "text": pa.array(texts, pa.binary()),
        }
    )
