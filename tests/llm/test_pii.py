"""Test weakly supervised PII detection. All names, addresses and numbers are fictitious."""

import random

import numpy as np
import pytest

from floorwatch.llm import queries
from floorwatch.llm.pii import find_personal_data, fit_label_model
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    make_documents,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
    generate_text,
)
from tests.support import assert_same_rows, load, rows_of

FRAGMENTS = [
    *(
        "a@b.c",
        "_d",
        "@",
        "x.org",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "é",
        "🙂",
        "\n",
        "0",
        "00",
    ),
    *(
        "1.2",
        "255.",
        "256.",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111111",
        "555 0100",
    ),
]


def test_base_spans_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(800)] + [
        "é a@b.c " * 3000
    ]
    docs = (
        make_documents(texts, 1000)
        + make_edge_case_text_documents()
        + make_edge_case_id_documents()
        + load(sample_dir, "documents")
    )
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.personal_data_report(spark, str(tmp_path))
    expected = brute_force.span_report(docs, brute_force.PII_RULES)
    assert_same_rows(report_df.drop("spans"), expected)


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [fragment * 300_000 for fragment in ("7", "7 ", "a", "A", "+1 ")] + [
        "a@b" + ".c" * 300_000
    ]
    rows = rows_of(
        find_personal_data(create_documents_df(spark, make_documents(texts))).orderBy(
            "doc_id"
        )
    )
    assert [[span["kind"] for span in row["spans"]] for row in rows] == [[]] * 5 + [
        ["email"]
    ]


def test_classifier_adds_likely_pii_spans_and_ignores_non_pii(spark):
    cases = {
        "Please call (415) 555-0134 today": [("local_phone", "(415) 555-0134")],
        "or phone +1 (415) 555-0134": [("phone", "+1 (415) 555-0134")],
        "SSN: 219-09-9999": [("national_id", "219-09-9999")],
        "Dear Jane Doe, thanks": [("name", "Jane Doe")],
        "who lives at 12 Maple Street now": [("street", "12 Maple Street")],
        "order 100 200 3000 of part 000-12-3456": [],
        "version 10.300.2.1 of the Blue Planet": [],
        "serial 9999999999999999": [],
    }
    texts = [
        f"{case} {generate_text(seed, 10)}" for seed in range(10) for case in cases
    ]
    rows = rows_of(
        find_personal_data(create_documents_df(spark, make_documents(texts))).orderBy(
            "doc_id"
        )
    )
    detected_spans = [
        [(span["kind"], text[span["start"] : span["end"]]) for span in row["spans"]]
        for text, row in zip(texts, rows)
    ]
    assert detected_spans == 10 * list(cases.values())


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((100_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    prevalence, estimated_accuracies, _ = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert prevalence == pytest.approx(0.3, abs=0.02)
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
