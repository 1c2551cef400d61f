"""Test language identification: gradient correctness, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorwatch.llm import queries
from floorwatch.llm.kernels import gru
from floorwatch.llm.language import identify_language, is_held_out, train_language_model
from tests.llm.samples import (
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
    generate_text,
)
from tests.support import assert_same_rows, load, rows_of

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES_BY_LANGUAGE = {"up": ["abc", "def"], "down": ["cba", "fed"]}


def make_labelled_documents() -> list[dict]:
    return [
        make_document(
            doc_id, generate_text(doc_id, 40, SYLLABLES_BY_LANGUAGE[lang]), lang
        )
        for doc_id, lang in enumerate(["up", "up", "up", "down"] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, make_labelled_documents()), steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[3:, 1] = gru.PAD_SYMBOL
    _, gradients = gru.loss_and_gradient(network, symbols, labels)
    for name, gradient in gradients._asdict().items():
        delta, weights = 1e-6 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                network._replace(**{name: perturbed}), symbols, labels
            )[0]
            for perturbed in (weights + delta, weights - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_model_learns_character_order_and_scores_full_text(spark, model):
    up_text, down_text = (
        generate_text(500, 20_000, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    docs_df = create_documents_df(
        spark,
        make_documents([up_text[:40], down_text[:40], up_text[:50_000] + down_text]),
    )
    rows = rows_of(identify_language(docs_df, model).orderBy("doc_id"))
    assert [row["lang_pred"] for row in rows] == ["up", "down", "down"]
    assert rows[2]["score"] == pytest.approx(
        len(down_text) / (len(down_text) + 50_000), abs=0.03
    )


def test_edge_case_rows_get_one_prediction_each(spark, model):
    docs = (
        make_edge_case_text_documents()
        + make_edge_case_id_documents()
        + make_documents(["12 + 3", "🙂"])
    )
    rows = rows_of(identify_language(create_documents_df(spark, docs), model))
    assert len(rows) == len(docs)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] in SYLLABLES_BY_LANGUAGE and 0.49 < row["score"] <= 1
            )
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_predicts_undetermined_without_usable_training_data(spark):
    docs_df = create_documents_df(
        spark, [make_document(1, "words", None), make_document(2, "123", "up")]
    )
    untrained_model = train_language_model(docs_df)
    assert [
        row.lang_pred for row in identify_language(docs_df, untrained_model).collect()
    ] == ["und"] * 2
    empty_df = create_documents_df(spark, [])
    assert identify_language(empty_df, train_language_model(empty_df)).collect() == []


def test_held_out_accuracy_and_no_label_leakage(spark, sample_dir, tmp_path):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in load(sample_dir, "documents")}
    rows = rows_of(queries.language_predictions(spark, sample_dir))
    held_out_predictions = {
        row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]
    }
    assert held_out_predictions.keys() == {
        i for i in true_labels if zlib.crc32(str(i).encode()) % 3 == 1
    }
    assert (
        np.mean([true_labels[i] == lang for i, lang in held_out_predictions.items()])
        >= 0.95
    )

    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(5)
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.language_predictions(spark, str(tmp_path)), rows, tolerance=1e-5
    )
