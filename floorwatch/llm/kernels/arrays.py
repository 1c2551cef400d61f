"""Index arithmetic for ragged arrays stored as flat values and offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's working arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 18


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `limit` bytes of `column`, plus one value."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)[
            :-1
        ]
        for start, num_rows in zip(*find_key_runs(byte_offsets // limit)):
            yield batch.slice(start, num_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `limit` bytes."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= limit:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the item index for each position in the flattened array, given the item sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values, splitting runs at `boundaries`."""
    padded = np.concatenate(([False], mask, [False]))
    continues_run = padded[1:] & padded[:-1]
    continues_run[boundaries] = False
    return np.flatnonzero(padded[1:] ^ continues_run), np.flatnonzero(
        padded[:-1] ^ continues_run
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the ranges, which may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from `data` and offsets measured in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
