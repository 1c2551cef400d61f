"""Test secret scanning and the ledger of scanned blobs. All credentials used here are fake."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from floorwatch.llm import queries
from floorwatch.llm.secret_scan import RULES, BlobLedger, scan_secrets
from floorwatch.llm.spans import redact
from floorwatch.sources.local import create_local_dataframe
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    make_documents,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
)
from tests.support import assert_same_rows, load, rows_of

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "ſecret",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
    ),
    *("=", " = ", ":", '"', "'", " ", "\n", "é", "🙂", "abcdef", "x" * 11, "9"),
]


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def history(spark, *versions):
    rows = [dict(zip(("path", "revision", "text"), version)) for version in versions]
    return create_local_dataframe(spark, rows, "path string, revision int, text string")


def get_detected_secrets(row: dict) -> list[tuple[str, str]]:
    return [
        (span["kind"], row["text"][span["start"] : span["end"]])
        for span in row["secrets"]
    ]


def test_base_spans_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(600)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "é 0123456789abcdef" * 5000,
        "f" * 200_000,
    ]
    docs = (
        make_documents(texts, 1000)
        + make_edge_case_text_documents()
        + make_edge_case_id_documents()
        + load(sample_dir, "documents")
    )
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_report(spark, str(tmp_path))
    assert_same_rows(
        report_df.drop("spans"), brute_force.span_report(docs, brute_force.SECRET_RULES)
    )


def test_detects_known_secret_formats(spark, ledger):
    secrets_by_kind = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "service_token": "ghp_" + "MadeUp" * 6,
        "web_token": "eyJNYWRlVXAi.eyJNYWRlVXAi." + "MadeUp" * 4,
        "url_password": "admin:madeup",
    }
    template = (
        "{private_key} and {service_token}, {web_token} at db://{url_password}@host"
    )
    [row] = rows_of(
        scan_secrets(
            history(spark, ("a", 1, template.format(**secrets_by_kind))), ledger
        )
    )
    assert get_detected_secrets(row) == list(secrets_by_kind.items())


def test_scans_only_new_blob_rule_pairs_and_reports_findings_for_every_path(
    spark, ledger
):
    secret = "passwd: made-up-value"
    initial_versions = [("a", 1, secret), ("a", 2, "clean"), ("copy", 1, secret)]
    scan_secrets(history(spark, *initial_versions), ledger)
    assert ledger.entries().count() == 2 * len(RULES)

    versions_df = history(
        spark, *initial_versions, ("renamed", 3, secret), (None, None, "secret=shorter")
    )
    assert [row.text for row in ledger.unseen(versions_df, RULES).collect()] == [
        "secret=shorter"
    ]
    rows = rows_of(scan_secrets(versions_df, ledger))
    assert {
        (row["path"], row["revision"]): get_detected_secrets(row)
        for row in rows
        if row["secrets"]
    } == {
        version_key: [("assign", secret)]
        for version_key in [("a", 1), ("copy", 1), ("renamed", 3)]
    }
    assert ledger.unseen(versions_df, RULES).isEmpty()

    stricter_rules = [replace(RULES[0], min_length=6), *RULES[1:]]
    assert [
        row.due for row in ledger.unseen(versions_df, stricter_rules).collect()
    ] == 3 * [[stricter_rules[0].version]]
    assert (
        scan_secrets(versions_df, ledger, stricter_rules)
        .filter(F.size("secrets") == 1)
        .count()
        == 4
    )
    assert ledger.entries().count() == 3 * len(RULES) + 3


def test_redact_merges_overlapping_spans(spark, ledger):
    expected_by_text = {
        '🙂 token = "0123456789abcdef01" é 0123456789abcdef': '🙂 [REDACTED]" é [REDACTED]',
        "0123456789abcdef!": "[REDACTED]!",
        "clean": "clean",
        None: None,
    }
    scanned_df = scan_secrets(
        create_documents_df(spark, make_documents(expected_by_text)), ledger
    )
    assert (
        dict(
            scanned_df.select("text", redact(F.col("text"), F.col("secrets"))).collect()
        )
        == expected_by_text
    )


def test_empty_input_returns_no_rows(spark, ledger):
    assert scan_secrets(create_documents_df(spark, []), ledger).collect() == []
