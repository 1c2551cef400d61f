"""Test word- and byte-level passage deduplication against brute-force window counting."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorwatch.llm import queries, windows
from floorwatch.llm.kernels import minimisers, suffixes
from floorwatch.llm.substrings import WordWindowRule, remove_seen_passages
from floorwatch.llm.suffix_array import ByteWindowRule, remove_repeated_bytes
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
from tests.support import assert_same_rows, load, select_columns

OPERATORS = [
    (remove_seen_passages, brute_force.without_seen_passages),
    (remove_repeated_bytes, brute_force.without_repeated_bytes),
]


def make_corpus_with_repeats() -> list[dict]:
    rng = random.Random(1)
    passage = generate_text(1, 70)
    original = generate_text(2, 400)
    texts = [
        f"{generate_text(10 + i, i)}\n{passage}\t{generate_text(50 + i, 60)}"
        for i in range(30)
    ]
    texts += [apply_random_edits(original, i % 5, rng) for i in range(20)]
    texts += [" ".join(original.split()[:count]) for count in (49, 50, 51)]
    texts += [
        delimiter + generate_text(size, 80)[:size] + delimiter
        for size in (199, 200)
        for delimiter in "<>"
    ]
    texts += [
        "k" * 200,
        "m" * 201,
        f"{generate_text(3, 50)} {'la ' * 75}{generate_text(4, 50)}",
    ]
    texts += ["tick tock " * count for count in (400, 30, 900)]
    rng.shuffle(texts)
    return make_documents(texts)


@pytest.mark.parametrize("runs_per_bucket", [3, 1000])
@pytest.mark.parametrize("operator, direct", OPERATORS)
def test_matches_brute_force_on_edge_cases_and_shared_passages(
    spark, operator, direct, runs_per_bucket
):
    docs = (
        make_corpus_with_repeats()
        + make_edge_case_text_documents()
        + make_edge_case_id_documents()
    )
    result_df = operator(
        create_documents_df(spark, docs), runs_per_bucket=runs_per_bucket
    )
    assert_same_rows(result_df, direct(docs))


@pytest.mark.parametrize("operator, direct", OPERATORS)
def test_matches_brute_force_with_short_windows_and_small_alphabet(
    spark, operator, direct
):
    rng = random.Random(2)
    docs = make_documents(
        "".join(rng.choices("ab \0", k=rng.randrange(80))) for _ in range(300)
    )
    result_df = operator(create_documents_df(spark, docs), 7, 2, runs_per_bucket=200)
    assert_same_rows(result_df, direct(docs, 7))


@pytest.mark.parametrize("operator, direct", OPERATORS)
def test_heavily_duplicated_rows_do_not_skew_partitions(
    spark, monkeypatch, operator, direct
):
    monkeypatch.setattr(windows, "FLOOD_BYTES", 5_000)
    unique_docs = make_documents(generate_text(seed, 80) for seed in range(10))
    later_duplicates = [
        make_document(None, f"{unique_docs[3]['text']} {generate_text(20, 60)}")
    ] * 400
    earlier_duplicates = [
        make_document(-1, f"{generate_text(21, 60)} {unique_docs[5]['text']}")
    ] * 30
    docs = (
        unique_docs
        + later_duplicates
        + earlier_duplicates
        + [make_document(77, None)] * 101
    )
    result_df = operator(create_documents_df(spark, docs).coalesce(1))
    assert_same_rows(result_df, direct(docs))
    partition_counts = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(n_rows for _, n_rows in partition_counts) < 300


@pytest.mark.parametrize("operator", [remove_seen_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "query, direct",
    [
        (queries.seen_passage_report, brute_force.without_seen_passages),
        (queries.repeated_bytes_report, brute_force.without_repeated_bytes),
    ],
)
def test_reports_match_brute_force_on_sample(spark, sample_dir, query, direct):
    report_df = query(spark, sample_dir)
    deduplicated_rows = direct(load(sample_dir, "documents"))
    expected = [
        row | {"kept_sha256": brute_force.digest(row["kept"])}
        for row in deduplicated_rows
    ]
    assert_same_rows(report_df, select_columns(expected, *report_df.columns))


@pytest.mark.parametrize(
    "rule, spared", [(WordWindowRule(2, 1), {0}), (ByteWindowRule(3, 1), set())]
)
def test_finds_duplicates_when_bucket_spans_single_row_batches(spark, rule, spared):
    schema = to_arrow_schema(StructType.fromDDL(windows.SEGMENTS))
    segment = {"variant": 0, "first": 0, "count": 1, "bucket": 7, "echoes": []}
    batches = [
        pa.RecordBatch.from_pylist(
            [segment | {"doc_key": key, "packed": packed}], schema
        )
        for key, packed in enumerate([b"a b", b"a c", b"a b", b"a d", b"a b"])
    ]
    runs = pa.Table.from_batches(minimisers.repeated_runs(rule, batches))
    assert set(runs["doc_key"].to_pylist()) == {0, 2, 4} - spared


def get_sorted_prefixes(text: bytes, prefix_length: int, hash_bases) -> list[bytes]:
    starts = np.arange(max(len(text) - prefix_length + 1, 0))
    data = np.frombuffer(text, np.uint8)
    suffix_array, equals_previous = suffixes.sort_suffixes(
        data, starts, np.zeros_like(starts), prefix_length, hash_bases
    )
    prefixes = [text[start : start + prefix_length] for start in suffix_array]
    assert sorted(suffix_array) == list(starts)
    assert list(equals_previous[1:]) == [a == b for a, b in zip(prefixes, prefixes[1:])]
    return prefixes


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"b", b"\0", b"\xff"]), max_size=60),
    st.integers(1, 40),
)
def test_suffixes_are_sorted_in_byte_order(fragments, prefix_length):
    prefixes = get_sorted_prefixes(
        b"".join(fragments), prefix_length, suffixes.HASH_BASES
    )
    assert prefixes == sorted(prefixes)


def test_suffix_sort_detects_hash_collision_and_retries_with_next_base():
    # With base 1 a hash is the sum of the bytes, so these endings all collide.
    text = b"".join(b"........" + ending for ending in (b"cba", b"bca", b"abc", b"cba"))
    with pytest.raises(RuntimeError):
        get_sorted_prefixes(text, 11, [1])
    prefixes = get_sorted_prefixes(text, 11, [1, *suffixes.HASH_BASES])
    assert prefixes == sorted(prefixes)
