"""Split texts into segments of consecutive windows that share a minimiser.

A window's minimiser is the smallest hash among the shorter n-grams in it (Roberts et al. 2004).
Identical windows always share a minimiser, and adjacent windows usually do.

A run is a row with a text's `doc_key` and `variant`, its `first` window and a window `count`.
A segment is a run plus its target `bucket` and a `packed` payload of the units its windows cover.
Its `echoes` column holds the relative offsets of its duplicates within the same text.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from floorwatch.llm.kernels.arrays import (
    coverage_mask,
    coalesce_batches,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    split_batches,
    expand_ranges,
    find_key_runs,
    find_true_runs,
)

Batches = Iterable[pa.RecordBatch]
RUN_COLUMNS = ["doc_key", "variant", "first", "count"]
COMBINE_BATCH_BYTES = 16 << 20
MATCH_BATCH_BYTES = 1 << 19


class TextUnits(Protocol):
    """The words or bytes of a batch of texts, indexed consecutively across the batch."""

    offsets: np.ndarray

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Join the units at `indices` into one text per range in `bounds`."""


@dataclass(frozen=True)
class WindowRule(ABC):
    """Defines how texts are split into windows and which windows count as duplicates."""

    window: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a minimiser must be at least one unit long and fit in the window"
            )

    @abstractmethod
    def units(self, texts: pa.BinaryArray) -> TextUnits:
        """Split texts into units (words or bytes)."""

    @abstractmethod
    def hashes(self, units: TextUnits, size: int) -> np.ndarray:
        """Hash each sliding window of `size` units."""

    @abstractmethod
    def repeats(self, content_ids: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
        """Return a mask of duplicate occurrences, given their content ids and document keys."""

    @abstractmethod
    def classes(
        self, units: TextUnits, starts: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Assign zero-based content ids, one per distinct window within a bucket."""


def minimiser_runs(rule: WindowRule, docs: Batches) -> Iterator[pa.RecordBatch]:
    """Group all windows into runs of at most `rule.window` windows that share a `minimiser`.

    A run is `periodic` if its minimiser occurs in it twice, so it may contain duplicate windows.
    """
    for batch in split_batches(docs):
        units = rule.units(batch["text"])
        hashes = rule.hashes(units, rule.gram)
        minimisers = _sliding_minimum(hashes, rule.window - rule.gram + 1)
        bounds = np.union1d(find_key_runs(minimisers)[0], units.offsets)
        doc_idx = np.searchsorted(units.offsets, bounds[:-1], "right") - 1
        ends = np.minimum(bounds[1:], units.offsets[doc_idx + 1] - rule.window + 1)
        run_counts = -(-np.maximum(ends - bounds[:-1], 0) // rule.window)
        span_idx = parent_indices(run_counts)
        starts = bounds[span_idx] + rule.window * expand_ranges(0, run_counts)
        doc_idx = doc_idx[span_idx]
        counts = np.minimum(ends[span_idx] - starts, rule.window)
        min_positions = np.flatnonzero(hashes[: len(minimisers)] == minimisers)
        is_periodic = np.searchsorted(min_positions, starts) < np.searchsorted(
            min_positions, starts + counts - 1
        )
        yield (
            _build_run_batch(batch, doc_idx, starts - units.offsets[doc_idx], counts)
            .append_column("minimiser", pa.array(minimisers[starts].view(np.int64)))
            .append_column("periodic", pa.array(is_periodic))
        )


def pack_segments(rule: WindowRule, docs: Batches) -> Iterator[pa.RecordBatch]:
    """Build segments from each document's `runs` column.

    Duplicates found within this task are emitted as runs without a payload. Remaining segments
    with a skewed (`crowded`) minimiser are split into windows, each bucketed by its own hash.
    """
    for segments in coalesce_batches(
        (_build_segments(rule, batch) for batch in split_batches(docs)),
        COMBINE_BATCH_BYTES,
    ):
        duplicates, candidates = _split_duplicate_segments(rule, segments)
        yield _drop_segment_payloads(duplicates)
        is_skewed = np.asarray(candidates["crowded"])
        candidates = candidates.drop_columns("crowded")
        yield _collapse_duplicate_segments(candidates.filter(~is_skewed))
        chunks = split_batches(
            [candidates.filter(is_skewed)], "packed", MATCH_BATCH_BYTES // rule.window
        )
        for windows in coalesce_batches(
            (_split_into_windows(rule, chunk) for chunk in chunks), COMBINE_BATCH_BYTES
        ):
            duplicates, candidates = _split_duplicate_segments(rule, windows)
            yield from (
                _drop_segment_payloads(duplicates),
                _collapse_duplicate_segments(candidates),
            )


def repeated_runs(rule: WindowRule, segments: Batches) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows from segments sorted by bucket and `doc_key`.

    A bucket may span any number of batches, since only its distinct segments are carried over.
    As a result, a run may be emitted more than once.
    """
    carryover = []
    for batch in segments:
        yield batch.filter(batch["packed"].is_null()).select(RUN_COLUMNS)
        for chunk in split_batches(
            [batch.filter(batch["packed"].is_valid())], "packed", MATCH_BATCH_BYTES
        ):
            rows = pa.concat_batches([*carryover, chunk])
            duplicates, candidates = _split_duplicate_segments(rule, rows)
            yield from _expand_duplicate_runs(
                duplicates.select(RUN_COLUMNS), duplicates["echoes"]
            )
            yield from _find_repeated_windows(rule, candidates)
            last_bucket = rows.slice(find_key_runs(rows["bucket"].to_numpy())[0][-1])
            carryover = [
                last_bucket.take(
                    np.unique(_content_ids(last_bucket), return_index=True)[1]
                )
            ]


def remove_runs(rule: WindowRule, docs: Batches) -> Iterator[pa.RecordBatch]:
    """Remove the units covered by `runs`, yielding each remaining text and its removal counts."""
    for batch in split_batches(docs):
        units = rule.units(batch["text"])
        _, starts, counts = _flatten_runs(batch, units)
        is_removed = coverage_mask(
            starts, starts + counts + rule.window - 1, units.offsets[-1]
        )
        retained_idx = np.flatnonzero(~is_removed)
        bounds = np.searchsorted(retained_idx, units.offsets)
        span_offsets = np.searchsorted(
            find_true_runs(is_removed, units.offsets)[0], units.offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": np.diff(units.offsets),
                "n_removed": np.diff(units.offsets - bounds),
                "n_spans": np.diff(span_offsets),
                "kept": units.joined(retained_idx, bounds),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_run_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    run_starts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    key_columns = batch.select(RUN_COLUMNS[:2]).take(row_idx).columns
    range_columns = [pa.array(run_starts, pa.int32()), pa.array(counts, pa.int32())]
    return pa.record_batch(key_columns + range_columns, RUN_COLUMNS)


def _flatten_runs(
    docs: pa.RecordBatch, units: TextUnits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, first unit and window count of each run in the `runs` column."""
    runs = docs["runs"].flatten()
    doc_idx = parent_indices(docs["runs"].value_lengths().fill_null(0).to_numpy())
    starts = units.offsets[doc_idx] + runs.field("first").to_numpy()
    return doc_idx, starts, runs.field("count").to_numpy()


def _build_segments(rule: WindowRule, docs: pa.RecordBatch) -> pa.RecordBatch:
    units = rule.units(docs["text"])
    runs = docs["runs"].flatten()
    doc_idx, starts, counts = _flatten_runs(docs, units)
    return (
        _build_run_batch(docs, doc_idx, starts - units.offsets[doc_idx], counts)
        .append_column("bucket", runs.field("minimiser"))
        .append_column("packed", _pack_units(rule, units, starts, counts))
        .append_column("crowded", runs.field("crowded"))
    )


def _split_into_windows(rule: WindowRule, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Split segments wherever the window hash changes."""
    units = rule.units(segments["packed"])
    counts = segments["count"].to_numpy()
    segment_idx = parent_indices(counts)
    starts = expand_ranges(units.offsets[:-1], counts)
    hashes = rule.hashes(units, rule.window)[starts].view(np.int64)
    group_starts, counts = find_key_runs(segment_idx, hashes)
    segment_idx = segment_idx[group_starts]
    starts = starts[group_starts]
    run_starts = (
        segments["first"].to_numpy()[segment_idx] + starts - units.offsets[segment_idx]
    )
    return (
        _build_run_batch(segments, segment_idx, run_starts, counts)
        .append_column("bucket", pa.array(hashes[group_starts]))
        .append_column("packed", _pack_units(rule, units, starts, counts))
    )


def _pack_units(
    rule: WindowRule, units: TextUnits, starts: np.ndarray, counts: np.ndarray
) -> pa.Array:
    sizes = counts + rule.window - 1
    return units.joined(expand_ranges(starts, sizes), sizes_to_offsets(sizes))


def _drop_segment_payloads(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent known duplicates and drop their payloads; they can go to any bucket."""
    doc_keys, variants, run_starts, counts = (
        segments[name].to_numpy() for name in RUN_COLUMNS
    )
    offsets = sizes_to_offsets(counts)
    group_starts, sizes = find_key_runs(doc_keys, variants, run_starts - offsets[:-1])
    return (
        _build_run_batch(
            segments,
            group_starts,
            run_starts[group_starts],
            offsets[group_starts + sizes] - offsets[group_starts],
        )
        .append_column(
            "bucket", pa.array(doc_keys[group_starts] ^ variants[group_starts])
        )
        .append_column("packed", pa.nulls(len(group_starts), pa.binary()))
        .append_column("echoes", pa.nulls(len(group_starts), pa.list_(pa.int32())))
    )


def _collapse_duplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate segments within each text, storing the copies' relative offsets in `echoes`."""
    doc_keys, variants, run_starts = (
        segments[name].to_numpy() for name in RUN_COLUMNS[:3]
    )
    keys = np.stack((variants, doc_keys, _content_ids(segments)))
    order = np.lexsort(keys)
    group_starts, sizes = find_key_runs(*keys[:, order])
    distances = np.delete(
        run_starts[order] - np.repeat(run_starts[order[group_starts]], sizes),
        group_starts,
    )
    duplicate_offsets = to_list_array(distances, sizes_to_offsets(sizes - 1))
    return segments.take(order[group_starts]).append_column("echoes", duplicate_offsets)


def _expand_duplicate_runs(
    runs: pa.RecordBatch, duplicate_offsets: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    run_idx = parent_indices(duplicate_offsets.value_lengths().to_numpy())
    run_starts, counts = (runs[name].to_numpy()[run_idx] for name in ("first", "count"))
    yield from (
        runs,
        _build_run_batch(
            runs, run_idx, run_starts + duplicate_offsets.flatten().to_numpy(), counts
        ),
    )


def _content_ids(segments: pa.RecordBatch) -> np.ndarray:
    return segments["packed"].dictionary_encode().indices.to_numpy()


def _split_duplicate_segments(
    rule: WindowRule, segments: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return whole-segment duplicates, and the rest plus one copy of any payload they lack."""
    content_ids = _content_ids(segments)
    is_duplicate = rule.repeats(content_ids, segments["doc_key"].to_numpy())
    is_candidate = ~is_duplicate
    is_candidate[
        np.delete(
            np.unique(content_ids, return_index=True)[1], content_ids[is_candidate]
        )
    ] = True
    return segments.filter(is_duplicate), segments.filter(is_candidate)


def _find_repeated_windows(
    rule: WindowRule, segments: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    units = rule.units(segments["packed"])
    counts = segments["count"].to_numpy()
    segment_idx = parent_indices(counts)
    offsets = sizes_to_offsets(counts)
    buckets = segments["bucket"].to_numpy()[segment_idx]
    content_ids = rule.classes(
        units, expand_ranges(units.offsets[:-1], counts), buckets
    )
    starts, ends = find_true_runs(
        rule.repeats(content_ids, segments["doc_key"].to_numpy()[segment_idx]), offsets
    )
    segment_idx = segment_idx[starts]
    run_starts = (
        segments["first"].to_numpy()[segment_idx] + starts - offsets[segment_idx]
    )
    runs = _build_run_batch(segments, segment_idx, run_starts, ends - starts)
    return _expand_duplicate_runs(runs, segments["echoes"].take(segment_idx))
