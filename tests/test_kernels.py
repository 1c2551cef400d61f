"""Tests comparing the NumPy kernels with recursive and path-counting reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorwatch.kernels.kolmogorov import ks_p_value
from floorwatch.kernels.trees import LeafIndex, draw_samples, grow_trees
from tests import naive

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
coordinates = st.sampled_from([0.0, 1.0, np.nextafter(1.0, 2)]) | st.floats(-1e6, 1e6)
samples = st.lists(st.tuples(coordinates, coordinates), min_size=2, max_size=40).map(
    np.array
)


@deterministic_settings
@given(samples)
def test_tree_splits_sample_until_max_depth_or_identical_points(points):
    node_rows = grow_trees(points[None], 5, np.random.default_rng(0)).to_pylist()
    nodes = {node["node_no"]: node for node in node_rows}
    stack = [(1, points)]
    while stack:
        node_no, rows = stack.pop()
        node = nodes.pop(node_no)
        at_max_depth = node_no.bit_length() - 1 == np.ceil(np.log2(len(points)))
        assert (node["tree_no"], node["size"]) == (5, len(rows))
        assert (node["split"] is None) == (
            at_max_depth or not np.ptp(rows, axis=0).any()
        )
        if node["split"] is not None:
            left_mask = rows[:, node["feature_index"]] <= node["split"]
            stack += [
                (2 * node_no, rows[left_mask]),
                (2 * node_no + 1, rows[~left_mask]),
            ]
    assert not nodes


def test_leaf_index_matches_tree_traversal_including_split_boundaries():
    points = np.random.default_rng(1).normal(size=(1500, 3))
    nodes = naive.grow_forest(points, 50, random.Random(1))
    for point, node in zip(
        points, (node for node in nodes if node["split"] is not None)
    ):
        point[node["feature_index"]] = node["split"]
    points[-2:] = [[np.inf, 0, -np.inf], [-1e300, 1e300, 0]]

    path_lengths = LeafIndex(pa.Table.from_pylist(nodes[::-1]), 3).mean_path_length(
        list(points.T)
    )

    scores = 2 ** (-path_lengths / naive.expected_depth(256))
    np.testing.assert_allclose(
        scores, naive.compute_anomaly_scores(nodes, points, 256), rtol=1e-13
    )


def test_single_point_and_batch_scores_are_identical():
    rng = np.random.default_rng(2)
    index = LeafIndex(grow_trees(rng.normal(size=(70, 256, 3)), 0, rng), 3)
    columns = rng.normal(size=(3, 1100))
    unbatched = [
        index.mean_path_length(list(columns[:, [i]]))[0] for i in range(1000, 1100)
    ]
    assert index.mean_path_length(list(columns))[1000:].tolist() == unbatched


def test_leaf_index_rejects_tree_with_missing_node():
    nodes = grow_trees(np.arange(8.0).reshape(1, 8, 1), 0, np.random.default_rng(0))
    with pytest.raises(ValueError, match="without both children"):
        LeafIndex(nodes.slice(0, len(nodes) - 1), 1)


def test_sample_overlap_matches_sampling_from_full_population():
    population_size, num_draws = 50_000, 100 * 256
    tree_samples = draw_samples(
        np.arange(27_000), population_size, 100, 256, np.random.default_rng(3)
    )
    assert all(len(set(sample)) == 256 for sample in tree_samples)
    expected_distinct = population_size * (1 - np.exp(-num_draws / population_size))
    assert len(np.unique(tree_samples)) == pytest.approx(expected_distinct, rel=0.02)


@pytest.mark.parametrize(
    ("statistic", "n", "m", "p_value"),
    [
        (0, 4, 4, 1),
        (0.5, 4, 4, 54 / 70),
        (1, 4, 4, 2 / 70),
        (5 / 12, 3, 4, 31 / 35),
        (1, 1, 39, 0.05),
        (1, 40, 40, 0),
    ],
)
def test_p_values_match_known_values(statistic, n, m, p_value):
    assert ks_p_value(statistic, n, m) == pytest.approx(p_value, abs=1e-15)


@deterministic_settings
@given(st.integers(1, 150), st.integers(1, 150), st.floats(0, 1))
def test_p_values_match_exact_path_counts(n, m, fraction):
    statistic = round(fraction * n * m) / (n * m)
    assert ks_p_value(statistic, n, m) == pytest.approx(
        naive.ks_p_value(statistic, n, m), rel=1e-9
    )


@pytest.mark.parametrize(
    ("statistic", "n", "m"),
    [
        (0.05, 10_000, 700),
        (0.12, 10_000, 700),
        (0.046, 10_000, 10_000),
        (0.05, 10_001, 700),
        (1e-4, 50_000, 20_000),
    ],
)
def test_exact_and_asymptotic_p_values_match_reference(statistic, n, m):
    assert ks_p_value(statistic, n, m) == pytest.approx(
        naive.ks_p_value(statistic, n, m), rel=1e-9
    )
