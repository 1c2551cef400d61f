"""Tests comparing incremental token totals with a full recomputation."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from floorwatch.llm import bpe, queries
from floorwatch.llm.token_counts import (
    GROUP_COLUMNS,
    TokenRollup,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from floorwatch.sources.local import create_local_dataframe
from tests.llm.brute_force import load_reference_tokenizer
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
)
from tests.support import assert_same_rows, load

COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens long"


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path / "rollup"))


def generate_token_counts(seed: int, num_rows: int) -> list[dict]:
    rng = random.Random(seed)
    choices = (
        ["web", "web", "books", None],
        ["en", None],
        ["v1", "v2"],
        [None, 0, 7, 2**33],
    )
    return [
        dict(zip((*GROUP_COLUMNS, "n_tokens"), map(rng.choice, choices)))
        for _ in range(num_rows)
    ]


def aggregate_token_counts(counts: list[dict]) -> list[dict]:
    doc_counts, token_totals = Counter(), Counter()
    for row in counts:
        key = tuple(row[name] for name in GROUP_COLUMNS)
        doc_counts[key] += 1
        token_totals[key] += row["n_tokens"] or 0
    return [
        dict(
            zip(GROUP_COLUMNS, key), n_docs=doc_counts[key], n_tokens=token_totals[key]
        )
        for key in doc_counts
    ]


def test_totals_reflect_out_of_order_inserts_deletes_and_updates(spark, rollup):
    original = generate_token_counts(1, 200)
    updated = generate_token_counts(2, 40)
    batches = {
        0: build_insert_deltas(
            create_local_dataframe(spark, original[:160], COUNTS_SCHEMA)
        ),
        1: build_delete_deltas(
            create_local_dataframe(spark, original[:150], COUNTS_SCHEMA)
        ),
        3: build_update_deltas(
            create_local_dataframe(spark, original[160:], COUNTS_SCHEMA),
            create_local_dataframe(spark, updated, COUNTS_SCHEMA),
        ),
        2: build_insert_deltas(
            create_local_dataframe(spark, original[160:], COUNTS_SCHEMA)
        ),
    }
    assert all(
        rollup.commit(deltas_df, batch_id) for batch_id, deltas_df in batches.items()
    )
    assert_same_rows(rollup.totals(after=0), aggregate_token_counts(original[:160]))
    assert_same_rows(rollup.totals(after=1), aggregate_token_counts(original[150:160]))
    assert_same_rows(
        rollup.totals(), aggregate_token_counts(original[150:160] + updated)
    )


def test_commit_is_atomic_and_idempotent(spark, rollup):
    counts = generate_token_counts(3, 50)
    deltas_df = build_insert_deltas(
        create_local_dataframe(spark, counts, COUNTS_SCHEMA)
    )
    with pytest.raises(PySparkException):
        rollup.commit(deltas_df.withColumn("sign", F.raise_error(F.lit("lost"))), 0)
    assert rollup.totals().collect() == []
    assert [rollup.commit(deltas_df, 0) for _ in range(2)] == [True, False]
    assert_same_rows(rollup.totals(), aggregate_token_counts(counts))


def test_token_totals_counts_each_document_once(spark, sample_dir, tmp_path):
    docs = (
        load(sample_dir, "documents")
        + make_edge_case_text_documents()
        + make_edge_case_id_documents()
    )
    tokenizer = load_reference_tokenizer()
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    version = {"tokenizer_version": bpe.load_vocabulary().version}
    counts = [
        doc | version | {"n_tokens": len(tokenizer.encode(doc["text"] or ""))}
        for doc in docs
    ]
    assert_same_rows(
        queries.token_totals(spark, str(tmp_path)), aggregate_token_counts(counts)
    )


def test_empty_batch_commits_without_changing_totals(spark, rollup):
    assert rollup.commit(
        build_insert_deltas(create_local_dataframe(spark, [], COUNTS_SCHEMA)), 0
    )
    assert rollup.totals().collect() == []
