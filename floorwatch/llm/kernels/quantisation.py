"""Binary hashing by iterative quantization (Gong and Lazebnik 2011), with exact reranking."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CODE_BITS = 64
ROTATION_ITERATIONS = 25
MAX_HASH_TABLES = 32


class Quantizer(NamedTuple):
    """Hyperplanes through the data mean. Each group of `key_bits` forms one hash table's key."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    tables: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each hash table."""
        planes = self.planes[:, : self.tables * self.key_bits]
        bits = (_pad_or_wrap(unit_vectors, len(self.centre)) - self.centre) @ planes > 0
        table_bits = bits.reshape(len(bits), self.tables, self.key_bits)
        return table_bits @ (1 << np.arange(self.key_bits, dtype=np.int32))


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to L2-normalized float64 rows."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return _normalize_rows(
        np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that minimizes the binary quantization error of centered points."""
    rotation = np.linalg.qr(rng.normal(size=2 * points.shape[1:])).Q
    for _ in range(ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int, seed: int
) -> Quantizer:
    """Fit a quantizer with the fewest hash tables that reach `recall` for pairs at the threshold.

    Recall is estimated from sample vectors and copies rotated to the threshold similarity. If too
    many tables would be needed, keys are shortened, down to zero bits, where every pair collides.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centered = sample - mean
    pca_axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -CODE_BITS:]
    num_rotations = -(-key_bits * MAX_HASH_TABLES // pca_axes.shape[1])
    planes = pca_axes @ np.hstack(
        [learn_rotation(centered @ pca_axes, rng) for _ in range(num_rotations)]
    )

    queries, targets = sample[rng.integers(len(sample), size=(2, 4000))]
    directions = targets - mean + 1e-3 * rng.normal(size=queries.shape)
    orthogonal = _normalize_rows(
        directions - queries * (directions * queries).sum(axis=1, keepdims=True)
    )
    neighbors = threshold * queries + np.sqrt(1 - threshold**2) * orthogonal
    for bits in range(key_bits, 0, -1):
        quantizer = Quantizer(mean, planes, bits, MAX_HASH_TABLES)
        collided = np.logical_or.accumulate(
            quantizer.keys(queries) == quantizer.keys(neighbors), axis=1
        )
        if (meets_recall := collided.mean(axis=0) >= recall).any():
            return quantizer._replace(tables=1 + int(meets_recall.argmax()))
    return Quantizer(mean, planes, 0, 1)


def compute_bucket_keys(quantizer: Quantizer, vectors: pa.ListArray) -> pa.ListArray:
    """Compute the bucket keys of vectors that may differ in dimension."""
    dims = vectors.value_lengths().to_numpy()
    keys = np.zeros((len(vectors), quantizer.tables), np.int32)
    for dim in np.unique(dims):
        keys[dims == dim] = quantizer.keys(to_unit_vectors(vectors.filter(dims == dim)))
    return pa.FixedSizeListArray.from_arrays(keys.ravel(), quantizer.tables).cast(
        pa.list_(pa.int32())
    )


def cosine_similarities(
    left_vectors: pa.ListArray, right_vectors: pa.ListArray
) -> pa.Array:
    """Compute the cosine similarity of each pair of equal-dimension vectors."""
    dims = left_vectors.value_lengths().to_numpy()
    result = np.zeros(len(left_vectors))
    for dim in np.unique(dims):
        pair = (
            to_unit_vectors(side.filter(dims == dim))
            for side in (left_vectors, right_vectors)
        )
        result[dims == dim] = np.vecdot(*pair)
    return pa.array(result)


def find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    """Compare two bucket partitions and return each matched node's neighbor count and local root.

    A pair is counted only in the first hash table where it collides. Same-clique pairs are skipped.
    """
    table_idx, left_part, right_part = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    nodes, copy_counts, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    unit_vectors = to_unit_vectors(tile["embedding"].combine_chunks())
    left_idx = np.flatnonzero(parts == left_part)
    right_idx = np.flatnonzero(parts == right_part)
    is_similar = unit_vectors[left_idx] @ unit_vectors[right_idx].T >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if left_part == right_part else is_similar
    )
    src, dst = left_idx[rows], right_idx[columns]
    keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for group_ids in (tile["clique"].to_numpy(), *keys.T[:table_idx]):
        is_new_pair = group_ids[src] != group_ids[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]
    degrees = np.bincount(src, copy_counts[dst], len(tile)) + np.bincount(
        dst, copy_counts[src], len(tile)
    )
    roots = nodes[_local_roots(src, dst, len(tile))]
    result = pa.table({"node": nodes, "root": roots, "links": degrees.astype(np.int64)})
    return result.filter(degrees > 0)


def _local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _pad_or_wrap(rows: np.ndarray, width: int) -> np.ndarray:
    """Resize rows to `width` by zero-padding, or by wrapping and summing the extra columns."""
    padded = np.pad(rows, ((0, 0), (0, -rows.shape[1] % width)))
    return padded.reshape(len(rows), -1, width).sum(axis=1)
