"""Isolation tree training and scoring (Liu, Ting and Zhou, ICDM 2008).

Trees are stored as Arrow tables of nodes. The root is node 1, and node i has children 2i (values
<= `split`) and 2i + 1. A node whose `feature_index` or `split` is null is a leaf.
"""

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649
WORD_BITS = 64
WORDS_PER_BLOCK = 32
ROWS_PER_BATCH = 1024


def draw_samples(
    pool: np.ndarray,
    population_size: int,
    n_trees: int,
    sample_size: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample `sample_size` rows without replacement, independently for each tree.

    `pool` is a prefix of a random permutation of the population. Rows of such a permutation are
    exchangeable, so the distinct sampled indices can be remapped to its first rows.
    """
    if len(pool) < min(n_trees * sample_size, population_size):
        raise ValueError(
            "too few rows were drawn; the row identity must tell repeated rows apart"
        )
    indices = np.stack(
        [
            rng.choice(population_size, sample_size, replace=False)
            for _ in range(n_trees)
        ]
    )
    return pool[
        np.unique(indices, return_inverse=True)[1].reshape(n_trees, sample_size)
    ]


def grow_trees(
    samples: np.ndarray, first_tree_no: int, rng: np.random.Generator
) -> pa.Table:
    """Build one tree per sample in a (trees, rows, features) array, vectorized level by level."""
    n_trees, n_rows, n_features = samples.shape
    max_depth = (n_rows - 1).bit_length()
    points = samples.reshape(-1, n_features)
    tree_no = np.arange(first_tree_no, first_tree_no + n_trees)
    node_no = np.ones(n_trees, np.int64)
    size = np.full(n_trees, n_rows)
    levels = []
    while len(node_no):
        offsets = np.cumsum(size) - size
        low, high = np.minimum.reduceat(points, offsets), np.maximum.reduceat(
            points, offsets
        )
        is_internal = (low < high).any(axis=1) & (len(levels) < max_depth)
        feature = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
        low, high = (bound[np.arange(len(node_no)), feature] for bound in (low, high))
        split = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        levels.append(
            pa.table(
                {
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "feature_index": pa.array(feature, pa.int32(), mask=~is_internal),
                    "split": pa.array(split, mask=~is_internal),
                    "size": size.astype(np.int32),
                }
            )
        )

        points = points[np.repeat(is_internal, size)]
        parent = np.repeat(np.arange(is_internal.sum()), size[is_internal])
        value = points[np.arange(len(points)), feature[is_internal][parent]]
        child = 2 * parent + (value > split[is_internal][parent])
        points = points[np.argsort(child, kind="stable")]
        tree_no = np.repeat(tree_no[is_internal], 2)
        node_no = (2 * node_no[is_internal, None] + (0, 1)).ravel()
        size = np.bincount(child)
    return pa.concat_tables(levels).combine_chunks()


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected path length in a tree built from `n_rows` rows."""
    n_minus_one = np.maximum(n_rows - 1, 1)
    estimate = 2 * (np.log(n_minus_one) + EULER_GAMMA) - 2 * n_minus_one / (
        n_minus_one + 1
    )
    return np.where(n_rows > 2, estimate, n_rows == 2)


def group_indices_by_key(keys: pa.Array) -> list[tuple[object, np.ndarray]]:
    """Return a (key, row indices) pair for each distinct key."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return list(zip(encoded.dictionary.to_pylist(), groups))


class LeafIndex:
    """Bitmask index that finds a point's leaf in every tree without tree traversal.

    Each leaf is an axis-aligned box. For each feature, a value's rank among the split thresholds
    selects a bitmask of the leaves whose range contains it. ANDing the masks across features leaves
    one set bit per tree, which identifies the leaf. The lookup is exact and follows the bit-vector
    approach of Lucchese et al. (SIGIR 2015).
    """

    def __init__(self, nodes: pa.Table, n_features: int):
        tree_no, low, high, path_length = _compute_leaf_bounds(nodes, n_features)
        _, first_leaf, leaf_counts = np.unique(
            tree_no, return_index=True, return_counts=True
        )
        word_counts = -(-leaf_counts // WORD_BITS)
        padding = (np.cumsum(word_counts) - word_counts) * WORD_BITS - first_leaf
        bit_idx = np.arange(len(tree_no)) + np.repeat(padding, leaf_counts)
        block_idx, bit_idx = np.divmod(bit_idx, WORD_BITS * WORDS_PER_BLOCK)
        block_leaves = np.split(
            np.arange(len(tree_no)), np.flatnonzero(np.diff(block_idx)) + 1
        )
        self.trees = len(leaf_counts)
        self.blocks = [
            _build_block_index(bit_idx[idx], low[idx], high[idx], path_length[idx])
            for idx in block_leaves
        ]

    def mean_path_length(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return each point's mean path length; `columns` holds one array per feature."""
        distinct = [
            np.unique(np.nan_to_num(column), return_inverse=True) for column in columns
        ]
        total = np.zeros(len(columns[0]))
        for splits, masks, lengths in self.blocks:
            ranks = [
                np.searchsorted(s, values)[inverse]
                for s, (values, inverse) in zip(splits, distinct)
            ]
            word_offsets = np.arange(0, lengths.size, WORD_BITS + 1)
            for start in range(0, len(total), ROWS_PER_BATCH):
                batch = slice(start, start + ROWS_PER_BATCH)
                leaf_bits = masks[0].take(ranks[0][batch], axis=0)
                for mask, rank in zip(masks[1:], ranks[1:]):
                    leaf_bits &= mask.take(rank[batch], axis=0)
                # The trailing zero count is the leaf's bit offset; a zero word gives WORD_BITS.
                leaf_bits -= np.uint64(1)
                total[batch] += lengths.take(
                    np.bitwise_count(leaf_bits) + word_offsets
                ).sum(axis=1)
        return total / self.trees


def _compute_leaf_bounds(nodes: pa.Table, n_features: int) -> tuple[np.ndarray, ...]:
    """Return the tree number, (low, high] bounds and path length of each reachable leaf."""
    tree_no, node_no, size = (
        nodes[name].to_numpy() for name in ("tree_no", "node_no", "size")
    )
    feature = nodes["feature_index"].fill_null(-1).to_numpy()
    split = nodes["split"].fill_null(np.nan).to_numpy()
    node_keys = tree_no * (2 * node_no.max() + 2) + node_no
    key_order = np.argsort(node_keys, kind="stable")

    frontier = key_order[node_no[key_order] == 1]
    low, high = np.full((len(frontier), n_features), -np.inf), np.full(
        (len(frontier), n_features), np.inf
    )
    levels = []
    while len(frontier):
        is_internal = (feature[frontier] >= 0) & ~np.isnan(split[frontier])
        is_leaf = ~is_internal & (low < high).all(axis=1)
        path_length = len(levels) + expected_path_length(size[frontier[is_leaf]])
        levels.append(
            (tree_no[frontier[is_leaf]], low[is_leaf], high[is_leaf], path_length)
        )

        frontier = frontier[is_internal]
        low, high = np.repeat(low[is_internal], 2, axis=0), np.repeat(
            high[is_internal], 2, axis=0
        )
        left, right = (
            (np.arange(side, len(low), 2), feature[frontier]) for side in (0, 1)
        )
        high[left] = np.minimum(high[left], split[frontier])
        low[right] = np.maximum(low[right], split[frontier])
        child_keys = (
            (node_keys[frontier] + node_no[frontier])[:, None] + (0, 1)
        ).ravel()
        frontier = key_order.take(
            np.searchsorted(node_keys, child_keys, sorter=key_order), mode="clip"
        )
        if not np.array_equal(node_keys[frontier], child_keys):
            raise ValueError("the forest has an inner node without both children")
    leaf_arrays = [np.concatenate(part) for part in zip(*levels)]
    tree_order = np.argsort(leaf_arrays[0], kind="stable")
    return tuple(part[tree_order] for part in leaf_arrays)


def _build_block_index(
    bit_idx: np.ndarray, low: np.ndarray, high: np.ndarray, path_length: np.ndarray
) -> tuple:
    """Build each feature's sorted splits and per-rank bitmasks, plus the path length per bit."""
    word_idx, bit_offset = np.divmod(bit_idx, WORD_BITS)
    lengths = np.zeros((word_idx[-1] + 1, WORD_BITS + 1))
    lengths[word_idx, bit_offset] = path_length
    splits, masks = [], []
    for bounds in np.stack([low.T, high.T], axis=1):
        values, rank = np.unique(bounds, return_inverse=True)
        bit_flips = np.zeros((len(values) + 1, len(lengths)), np.uint64)
        np.bitwise_xor.at(
            bit_flips,
            (rank.reshape(2, -1) + 1, word_idx),
            1 << bit_offset.astype(np.uint64),
        )
        splits.append(values)
        masks.append(np.bitwise_xor.accumulate(bit_flips))
    return splits, masks, lengths
