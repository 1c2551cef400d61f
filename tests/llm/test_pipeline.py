"""Test the pipeline stages from raw documents to token ids. The credential used here is fake."""

import random

import pytest

import corpus_pipeline
from floorwatch.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.brute_force import load_reference_tokenizer
from tests.llm.samples import (
    BENCHMARK_ITEMS,
    create_benchmark_df,
    make_document,
    create_documents_df,
    apply_random_edits,
    embedded,
    make_documents,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
    generate_text,
)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    create_benchmark_df(spark, BENCHMARK_ITEMS).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    clean_texts = [generate_text(seed, 150) for seed in range(20)]
    text_with_secret = (
        f"{generate_text(30, 40)} password=made-up-password {generate_text(31, 40)}"
    )
    near_duplicate = apply_random_edits(clean_texts[1], 2, random.Random(1))
    texts_to_drop = [
        None,
        "12 34",
        clean_texts[0],
        near_duplicate,
        embedded(BENCHMARK_ITEMS[0], 40),
    ]
    docs = [
        *make_documents([*clean_texts, text_with_secret, *texts_to_drop]),
        make_document(2, clean_texts[2]),
    ]
    create_documents_df(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")

    rows = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id").collect()
    expected = [
        *clean_texts,
        text_with_secret.replace("password=made-up-password", "[REDACTED]"),
    ]
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (doc_id, encoding.ids)
        for doc_id, encoding in enumerate(
            load_reference_tokenizer().encode_batch(expected)
        )
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    docs = make_edge_case_text_documents() + make_edge_case_id_documents()
    result_df = stage(spark, create_documents_df(spark, docs), corpus_dir)
    assert result_df.count() == len(docs) - {
        "language_id": 7,
        "near_duplicates": 4,
    }.get(name, 0)
    assert name == "bpe_encoding" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, create_documents_df(spark, []), corpus_dir).collect() == []
