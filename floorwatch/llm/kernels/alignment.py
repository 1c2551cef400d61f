"""Word-level seed-and-extend search for benchmark items in training texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorwatch.llm.kernels.arrays import (
    sizes_to_offsets,
    parent_indices,
    expand_ranges,
    find_key_runs,
    unpack_bytes,
)
from floorwatch.llm.kernels.hashing import (
    GOLDEN,
    mix_hashes,
    window_starts,
    words_from_mask,
)

MATCH, MISMATCH, GAP = 2, 1, 1
# Net score gain for a matching word one or two positions after the previous match.
# At greater distances, the penalty for the words in between is at least the match score.
NEAR_GAINS = np.array([MATCH, MATCH - min(MISMATCH, GAP)])
HITS_AT_ONCE = 1 << 20
FILTER_BITS = 22
# One word next to boilerplate often matches by chance, so require the score of two.
BEYOND_STOCK = 2 * MATCH
SEPARATOR_BEYOND_ASCII = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Alignment(NamedTuple):
    """A span of words in a text and its alignment score against an item."""

    score: int
    start: int
    end: int


def hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into lowercase alphanumeric words and return their hashes and per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), SEPARATOR_BEYOND_ASCII, " "
    )
    data, offsets = unpack_bytes(normalized)
    words = words_from_mask(IN_WORD.take(data), data, offsets)
    return words.hashes(), words.offsets


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment (Smith and Waterman 1981) in O(len(passage)) memory."""
    score, item_end, end = _best_cell(item, passage)
    _, _, length = _best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def find_alignments(
    item: np.ndarray,
    is_boilerplate: np.ndarray,
    passage: np.ndarray,
    min_score: float,
    similar_score: float,
) -> Iterator[Alignment]:
    """Yield the best alignment if it reaches `min_score`.

    If it matches only boilerplate, search the spans on either side instead. `is_boilerplate` masks
    the item's boilerplate words. An alignment that reaches `similar_score` is always accepted.
    """
    spans = [(0, len(passage))]
    while spans:
        span_start, span_end = spans.pop()
        if _best_cell(item, passage[span_start:span_end])[0] < min_score:
            continue
        score, start, end = smith_waterman(item, passage[span_start:span_end])
        start, end = span_start + start, span_start + end
        if score < similar_score and is_boilerplate.any():
            boilerplate_score, _, _ = _best_cell(
                np.where(is_boilerplate, item, 0), passage[start:end]
            )
            if boilerplate_score and score < boilerplate_score + BEYOND_STOCK:
                spans += [(span_start, start), (end, span_end)]
                continue
        yield Alignment(score, start, end)


class SeedIndex:
    """Index of benchmark item seeds: skip-bigrams with at most one skipped word.

    After its first word, an alignment's score increases only at seed hits. A passage whose hits
    cannot add up to the item's minimum score therefore contains no match, regardless of how the
    edits are distributed.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, min_scores: np.ndarray):
        if (min_scores <= MATCH).any():
            raise ValueError("a copy must be worth more than one equal word")
        lengths = np.diff(offsets)
        self._needed = min_scores - MATCH
        # The longest match has all the item's words plus as many insertions as the score allows.
        self._reach = lengths + ((MATCH * lengths - min_scores) // GAP).astype(np.int64)
        bigrams, starts, skips = _hash_skip_bigrams(words, offsets)
        self._pairs, codes = np.unique(bigrams, return_inverse=True)
        seeds = np.stack((skips, codes, parent_indices(lengths)[starts]))
        seeds = seeds[:, np.lexsort(seeds)]
        self._skips, self._codes, self._items = seeds.take(
            find_key_runs(*seeds[1:])[0], axis=1
        )
        self._filter = np.zeros(1 << FILTER_BITS, bool)
        self._filter[self._pairs & (1 << FILTER_BITS) - 1] = True

    def passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield each candidate passage's text index, item index, and start and end in `words`."""
        bigrams, starts, skips = _hash_skip_bigrams(words, offsets)
        candidates = np.flatnonzero(self._filter[bigrams & (1 << FILTER_BITS) - 1])
        candidates = candidates[np.argsort(bigrams[candidates])]
        codes = np.searchsorted(self._pairs, bigrams[candidates])
        is_hit = self._pairs.take(codes, mode="clip") == bigrams[candidates]
        starts = starts[candidates[is_hit]]
        skips = skips[candidates[is_hit]]
        counts = np.bincount(codes[is_hit], minlength=len(self._pairs))
        hit_offsets = sizes_to_offsets(counts)
        matched_seeds = np.flatnonzero(counts[self._codes])
        # Process items in batches: text shared by many items hits a seed of each at every word.
        item_starts, _ = find_key_runs(self._items[matched_seeds])
        batch_starts, _ = find_key_runs(
            sizes_to_offsets(counts[self._codes[matched_seeds]])[item_starts]
            // HITS_AT_ONCE
        )
        for seeds in np.split(matched_seeds, item_starts[batch_starts])[1:]:
            sizes = counts[self._codes[seeds]]
            hits = expand_ranges(hit_offsets[self._codes[seeds]], sizes)
            seeds = np.repeat(seeds, sizes)
            has_skip = skips[hits] | self._skips[seeds]
            yield from self._promising(
                self._items[seeds], starts[hits], has_skip, offsets
            )

    def _promising(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        skips: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Return spans that could reach an item's minimum score, using the best hit per word."""
        packed_hits = np.sort((items * offsets[-1] + starts) << 1 | skips)
        packed_hits = packed_hits[find_key_runs(packed_hits >> 1)[0]]
        keys = packed_hits >> 1
        cum_gains = sizes_to_offsets(NEAR_GAINS[packed_hits & 1])
        items, starts = np.divmod(keys, offsets[-1])
        texts = parent_indices(np.diff(offsets))[starts]
        window_sizes = np.minimum(self._reach[items], offsets[texts + 1] - starts)
        window_ends = np.searchsorted(keys, keys + window_sizes)
        candidates = np.flatnonzero(
            cum_gains[window_ends] - cum_gains[:-1] >= self._needed[items]
        )
        texts = texts[candidates]
        items = items[candidates]
        span_starts = starts[candidates]
        span_ends = np.minimum(
            starts[window_ends[candidates] - 1] + len(NEAR_GAINS) + 1,
            offsets[texts + 1],
        )
        run_starts, sizes = find_key_runs(
            texts, items, np.cumsum(span_starts >= np.roll(span_ends, 1))
        )
        merged = (
            texts[run_starts],
            items[run_starts],
            span_starts[run_starts],
            span_ends[run_starts + sizes - 1],
        )
        return zip(*(column.tolist() for column in merged))


def _hash_skip_bigrams(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hash, start and skip count of every word pair close enough to raise a score."""
    results = []
    for skip in range(len(NEAR_GAINS)):
        starts, _ = window_starts(offsets, skip + 2)
        bigrams = mix_hashes(
            words[starts] * np.uint64(GOLDEN) + words[starts + skip + 1]
        )
        results.append((bigrams.view(np.int64), starts, np.full(len(starts), skip)))
    return tuple(map(np.concatenate, zip(*results)))


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and the exclusive item and passage ends where it first occurs."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_costs = GAP * np.arange(len(row))
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # Adding back the gap costs reduces horizontal gaps to a cumulative maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row[end := int(row.argmax())] > best[0]:
            best = (int(row[end]), item_end, end)
    return best
