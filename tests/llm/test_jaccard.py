"""Test Jaccard near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from floorwatch.llm import jaccard, queries
from floorwatch.llm.components import connected_components
from floorwatch.llm.corpus import select_keyed_texts
from floorwatch.llm.kernels.shingles import choose_prefix_matches
from floorwatch.sources.local import create_local_dataframe
from tests.llm import brute_force
from tests.llm.samples import (
    make_document,
    create_documents_df,
    apply_random_edits,
    make_documents,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
    generate_text,
)
from tests.support import assert_same_rows, load


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]
    roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    expected = [
        {"node": node, "root": root} for node, root in roots.items() if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_matches_brute_force_on_large_cluster_threshold_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "HOLDERS_PER_CELL", 20)
    rng = random.Random(2)
    original = generate_text(1, 120)
    short_text_words = generate_text(2, 12).split()
    texts = [apply_random_edits(original, rng.randrange(1, 6), rng) for _ in range(250)]
    edit_chain = [generate_text(3, 200)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, rng))
    # Nested sets of 8, 6 and 4 shingles: the similarity of the first two is exactly the threshold.
    texts += [
        *edit_chain,
        *(" ".join(short_text_words[:count]) for count in (12, 10, 8)),
    ]
    texts += ["A b\tC", "a B c ", "a b", "É b c", "é b c", "ab ab ab ab ab"]
    rng.shuffle(texts)
    docs = make_documents(texts) + make_edge_case_text_documents()
    clusters_df = jaccard.cluster_near_duplicates(create_documents_df(spark, docs))
    assert_same_rows(clusters_df, brute_force.jaccard_components(docs))


def test_matches_brute_force_on_dense_overlaps_in_small_vocabulary(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    docs = make_documents(
        " ".join(rng.sample(letters, rng.randint(1, 12))) for _ in range(400)
    )
    clusters_df = jaccard.cluster_near_duplicates(
        create_documents_df(spark, docs), 0.6, words=1
    )
    assert_same_rows(clusters_df, brute_force.jaccard_components(docs, 60, 1))


def test_null_and_duplicate_ids_do_not_affect_cluster_membership(spark):
    clusters_df = jaccard.cluster_near_duplicates(
        create_documents_df(spark, make_edge_case_id_documents())
    )
    roots = [8000, 8000, 8001, 8001, 8001, None, None]
    expected = [
        {"doc_id": doc["doc_id"], "component_id": root}
        for doc, root in zip(make_edge_case_id_documents(), roots)
    ]
    assert_same_rows(clusters_df.drop("n_shingles"), expected)


def test_heavily_duplicated_rows_do_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 20_000)
    unique_docs = make_documents(generate_text(seed, 60) for seed in range(30))
    duplicate_docs = [make_document(None, f"{unique_docs[3]['text']} more")] * 500 + [
        make_document(77, None)
    ] * 401
    docs_df = create_documents_df(spark, unique_docs + duplicate_docs)

    partitioned_df, _ = jaccard._partition_into_blocks(select_keyed_texts(docs_df))
    assert (
        max(n_rows for _, n_rows in partitioned_df.groupBy("block").count().collect())
        < 150
    )

    assignments = (
        [(doc_id, doc_id) for doc_id in range(30)]
        + [(None, 3)] * 500
        + [(77, 77)] * 401
    )
    expected = [
        {"doc_id": doc_id, "component_id": root} for doc_id, root in assignments
    ]
    assert_same_rows(
        jaccard.cluster_near_duplicates(docs_df).drop("n_shingles"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard.cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
    )


def test_similar_documents_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force.jaccard_components(load(sample_dir, "documents"))
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "following, matches", [([20] * 3, 4), ([20, 9000, 9000], 2), ([9000], 1)]
)
def test_prefix_is_extended_only_while_cheaper_than_verification(following, matches):
    candidate_counts = np.array([20] * 5 + following)
    assert choose_prefix_matches(candidate_counts, basic=5, size=100, most=8) == matches
