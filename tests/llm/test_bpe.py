"""Test the backtracking BPE encoder and its decoder against the `tokenizers` library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorwatch.llm import bpe, queries
from floorwatch.llm.kernels.backtracking import Encoder, decode_ids
from floorwatch.sources.local import create_local_dataframe
from tests.llm.brute_force import digest, load_reference_tokenizer
from tests.llm.samples import (
    create_documents_df,
    make_documents,
    make_edge_case_id_documents,
    make_edge_case_text_documents,
)
from tests.support import assert_same_rows, load

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "é",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "12",
        "½",
        "the",
        "ing",
        "!!",
    ),
]


@pytest.fixture(scope="module", params=[bpe.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def assert_agrees(request):
    vocabulary = bpe.load_vocabulary(request.param)
    reference = load_reference_tokenizer(request.param)
    encoder = Encoder(**vocabulary.encoding)

    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = encoder.encode(pa.array(texts, pa.binary()))
        assert ids.to_pylist() == expected
        decoded = decode_ids(ids, **vocabulary.decoding).cast(pa.string()).to_pylist()
        assert decoded == [
            reference.decode(token_ids, skip_special_tokens=False)
            for token_ids in expected
        ]

    return assert_matches_reference


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=20))
def test_encode_and_decode_match_reference_on_arbitrary_text(assert_agrees, fragments):
    assert_agrees(["".join(fragments)])


def test_latin_characters_match_reference_in_varied_contexts(assert_agrees):
    assert_agrees([f"{c} A{c}b 1{c}!{c}{c}'S{c}" for c in map(chr, range(0x400))])


def test_words_requiring_backtracking_match_reference(assert_agrees):
    rng = random.Random(1)
    for letters in ("ab", "aeinrst", "!.-*", "éaß漢"):
        assert_agrees(
            ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(2000)]
        )


def test_very_long_words_match_reference(assert_agrees):
    assert_agrees(
        ["a" * 100_001, "".join(random.Random(1).choices("aeinrst", k=100_000))]
    )


def test_token_round_trip_matches_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    docs = (
        load(sample_dir, "documents")
        + make_edge_case_text_documents()
        + make_edge_case_id_documents()
    )
    reference = load_reference_tokenizer()
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = [
        reference.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc in docs
    ]
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": digest(" ".join(map(str, ids))),
            "decoded_sha256": digest(reference.decode(ids, skip_special_tokens=False)),
        }
        for doc, ids in zip(docs, encoded)
    ]
    assert_same_rows(queries.token_round_trip(spark, str(tmp_path)), expected)


def test_lossless_vocabulary_round_trips_text(spark):
    vocabulary = bpe.load_vocabulary("byte_bpe_50k.json")
    docs = make_edge_case_text_documents() + make_documents(FRAGMENTS)
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, docs), vocabulary), vocabulary
    )
    assert dict(decoded_df.collect()) == {
        doc["doc_id"]: doc["text"] or "" for doc in docs
    }


def test_decode_skips_null_and_unknown_token_ids(spark):
    token_id_lists = [None, [], [0, None, -1, 10**6, 1]]
    rows = [{"doc_id": i, "token_ids": ids} for i, ids in enumerate(token_id_lists)]
    encoded_df = create_local_dataframe(
        spark, rows, "doc_id long, token_ids array<int>"
    )
    assert dict(bpe.decode(encoded_df, bpe.load_vocabulary()).collect()) == {
        0: "",
        1: "",
        2: '! "',
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(create_documents_df(spark, []), bpe.load_vocabulary()).collect()
        == []
    )


def test_load_vocabulary_rejects_non_bpe_models(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="not a plain BPE"):
        bpe.load_vocabulary("other.json", str(tmp_path))
