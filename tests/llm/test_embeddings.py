"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from floorwatch.llm import embeddings, queries
from floorwatch.llm.kernels.quantisation import learn_rotation
from floorwatch.sources.local import create_local_dataframe
from tests.llm import brute_force
from tests.support import assert_same_rows, load, rows_of

SCHEMA = "vec_id long, embedding array<double>, label int, node string, keys string, kept string"


def make_embedding_row(vec_id, vector, label=0) -> dict:
    return {"vec_id": vec_id, "embedding": vector, "label": label}


def run_embedding_classes(spark, rows: list[dict]) -> list[dict]:
    return rows_of(
        embeddings.cluster_embeddings(create_local_dataframe(spark, rows, SCHEMA))
    )


def compute_expected_classes(rows: list[dict]) -> list[dict]:
    edges = brute_force.find_cosine_pairs(rows)
    degrees = Counter(node for edge in edges for node in edge)
    roots = brute_force.smallest_reachable([row["vec_id"] for row in rows], edges)
    return [
        {
            "vec_id": vec_id,
            "n_links": degrees[vec_id],
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in roots.items()
    ]


def test_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)) * np.geomspace(4, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.allclose((points @ rotation > 0).mean(axis=0), 0.5, atol=0.05)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng, rows = np.random.default_rng(2), []
    for pair_idx, cosine in enumerate([0.9301, 0.9299] * 400):
        anchor, orthogonal = np.linalg.qr(rng.normal(0.3, size=(48, 2))).Q.T
        neighbour = 7 * (cosine * anchor + np.sqrt(1 - cosine**2) * orthogonal)
        rows += [
            make_embedding_row(2 * pair_idx, list(anchor)),
            make_embedding_row(2 * pair_idx + 1, list(neighbour)),
        ]
    expected_ids = {
        node for edge in brute_force.find_cosine_pairs(rows) for node in edge
    }
    matched_degrees = {
        row["vec_id"]: row["n_links"]
        for row in run_embedding_classes(spark, rows)
        if row["n_links"]
    }
    assert matched_degrees.keys() <= expected_ids and set(matched_degrees.values()) == {
        1
    }
    assert len(matched_degrees) >= 0.95 * len(expected_ids)


@pytest.mark.parametrize("margin", [embeddings.ROUNDING_MARGIN, 0.01735])
def test_dense_cluster_edges_are_counted_once_inside_and_outside_clique(
    spark, monkeypatch, margin
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_PART", 30)
    # With the wider margin, only part of the dense cluster qualifies for the clique.
    monkeypatch.setattr(embeddings, "ROUNDING_MARGIN", margin)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(100, 32))
    vectors = [*cluster, *cluster[:20], *cluster[:5], *rng.normal(size=(200, 32))]
    rows = [
        make_embedding_row(int(i), list(vector))
        for i, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    assert_same_rows(run_embedding_classes(spark, rows), compute_expected_classes(rows))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        make_embedding_row(100 + i, vector) for i, vector in enumerate(invalid_vectors)
    ]
    rows += [
        make_embedding_row(120, [1.0, 2.0], None),
        make_embedding_row(121, [1.0, 2.0], None),
    ]
    rows += [
        make_embedding_row(122, [1.0, 2.0], 1),
        make_embedding_row(123, [1.0, 2.0, 0.0]),
    ]
    expected = [(row["vec_id"], 0, row["vec_id"], True) for row in rows]
    scales = [(1, 1.0), (1, 1.0), (2, 2.0**900), (None, 2.0**-900)]
    rows += [make_embedding_row(vec_id, [scale, 2 * scale]) for vec_id, scale in scales]
    expected += [(vec_id, 3, 1, vec_id == 1) for vec_id, _ in scales]
    assert Counter(
        tuple(row.values()) for row in run_embedding_classes(spark, rows)
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_classes(spark, []) == []


def test_similar_embeddings_matches_brute_force_on_sample(spark, sample_dir):
    expected = compute_expected_classes(load(sample_dir, "embeddings"))
    assert_same_rows(queries.similar_embeddings(spark, sample_dir), expected)
