"""Test benchmark decontamination with synthetic items injected into synthetic documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorwatch.llm import queries
from floorwatch.llm.decontamination import (
    MatchCriteria,
    decontaminate,
    find_contamination,
)
from floorwatch.llm.kernels import alignment
from floorwatch.llm.kernels.alignment import GAP, MATCH, MISMATCH, smith_waterman
from floorwatch.llm.kernels.arrays import sizes_to_offsets
from tests.llm.brute_force import local_alignment_score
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
from tests.support import load, rows_of

INSTRUCTION = generate_text(99, 14)
short_word_id_lists = st.lists(st.integers(0, 3), max_size=25)


def run_contamination_check(spark, passages, items) -> list[dict]:
    docs_df = create_documents_df(
        spark, make_documents(map(embedded, passages, range(2000, 3000)))
    )
    return rows_of(
        find_contamination(docs_df, create_benchmark_df(spark, items)).orderBy("doc_id")
    )


@settings(deadline=None)
@given(short_word_id_lists, short_word_id_lists)
def test_smith_waterman_matches_brute_force(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert score == local_alignment_score(item, passage, MATCH, MISMATCH, GAP)
    assert score == local_alignment_score(
        item, passage[start:end], MATCH, MISMATCH, GAP
    )


@pytest.mark.parametrize("shard_words", [400, 1_000_000])
def test_flags_injected_items_but_not_clean_texts(spark, shard_words):
    rng = random.Random(1)
    injected = [(0, BENCHMARK_ITEMS[0])] * 60
    injected += [
        (i, apply_random_edits(text, len(text.split()) // 6, rng))
        for i, text in enumerate(BENCHMARK_ITEMS)
    ]
    injected += [
        (1, BENCHMARK_ITEMS[1].upper().replace(" ", " — ")),
        (11, " ".join(BENCHMARK_ITEMS[11].split()[9:22])),
    ]
    clean_passages = [
        INSTRUCTION,
        " ".join(BENCHMARK_ITEMS[2].split()[:6]),
        " ".join(BENCHMARK_ITEMS[3].split()[::-1]),
        "ab",
    ]
    passages = [passage for _, passage in injected] + clean_passages
    docs = (
        make_documents(map(embedded, passages, range(2000, 3000)))
        + make_edge_case_text_documents()
        + make_edge_case_id_documents()
    )
    questions = [f"{INSTRUCTION} {generate_text(200 + i, 25)}" for i in range(10)]
    benchmark_df = create_benchmark_df(
        spark,
        [*BENCHMARK_ITEMS, *questions, None, "", "ab", *[BENCHMARK_ITEMS[0]] * 20],
    )

    criteria = MatchCriteria(shard_words=shard_words)
    rows = rows_of(
        find_contamination(create_documents_df(spark, docs), benchmark_df, criteria)
    )
    flagged_by_id = {row["doc_id"]: row for row in rows if row["contaminated"]}
    assert len(rows) == len(docs)
    assert {doc_id: row["item_id"] for doc_id, row in flagged_by_id.items()} == {
        doc_id: item_id for doc_id, (item_id, _) in enumerate(injected)
    }
    expected_exact_match = {
        "n_items": 1,
        "similarity": 1,
        "first_word": 30,
        "end_word": 50,
    }
    assert expected_exact_match.items() <= flagged_by_id[0].items()


@pytest.mark.parametrize("group", [8, 9, 40])
def test_flags_shared_template_regardless_of_item_count(spark, group):
    *items, variant = (
        f"{generate_text(300, 20)} slot{i} {generate_text(301, 19)}"
        for i in range(group + 1)
    )
    variant_row, verbatim_row = run_contamination_check(
        spark, [variant, items[5]], items
    )
    assert {
        "n_items": group,
        "item_id": 0,
        "similarity": 77 / 80,
    }.items() <= variant_row.items()
    assert {
        "n_items": group,
        "item_id": 5,
        "similarity": 1,
    }.items() <= verbatim_row.items()
    docs_df = create_documents_df(spark, make_documents([variant, "clean"]))
    clean_df = decontaminate(docs_df, create_benchmark_df(spark, items))
    assert [row.text for row in clean_df.collect()] == ["clean"]


def test_flags_shared_passage_but_not_boilerplate_instruction(spark):
    majority_passage = generate_text(310, 60)
    minority_passage = generate_text(311, 60)
    long_question = generate_text(312, 80)
    items = [f"{majority_passage} {generate_text(320 + i, 10)}" for i in range(9)]
    items += [f"{minority_passage} {generate_text(340 + i, 90)}" for i in range(9)]
    items += [f"{INSTRUCTION} {generate_text(360 + i, 25)}" for i in range(9)]
    items += [f"{INSTRUCTION} {long_question}"]
    boundary_excerpt = " ".join(items[-1].split()[7:21])
    excerpt_before_instruction = " ".join([*long_question.split()[-13:], INSTRUCTION])
    rows = run_contamination_check(
        spark,
        [
            majority_passage,
            minority_passage,
            INSTRUCTION,
            boundary_excerpt,
            excerpt_before_instruction,
        ],
        items,
    )
    assert [row["n_items"] for row in rows] == [9, 9, 0, 1, 1]


def test_flags_evenly_edited_copies_iff_score_meets_threshold(spark):
    # These synthetic edits break every word trigram of the item, and some also break every bigram.
    item = [f"word{i}" for i in range(40)]
    edits = [
        (3, "other"),
        (2, "{} other"),
        (1, "{} other"),
        (3, ""),
        (2, "other"),
        (2, ""),
    ]
    variants = [
        " ".join(
            word if i % step else edit.format(word) for i, word in enumerate(item, 1)
        )
        for step, edit in edits
    ]
    scores = [
        local_alignment_score(item, variant.split(), MATCH, MISMATCH, GAP)
        for variant in variants
    ]
    rows = run_contamination_check(spark, variants, [" ".join(item)])
    assert [score >= MatchCriteria().least_score(40) for score in scores] == [
        True
    ] * 4 + [False] * 2
    assert [row["similarity"] for row in rows] == [
        score / 80 for score in scores[:4]
    ] + [0, 0]


@pytest.mark.parametrize("hits_at_once", [7, 1 << 20])
def test_seed_index_finds_every_best_alignment_meeting_threshold(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(alignment, "HITS_AT_ONCE", hits_at_once)
    rng = np.random.default_rng(3)
    for vocab_size in range(2, 22):
        sequences = [
            rng.integers(0, vocab_size, n, np.uint64) for n in rng.integers(0, 40, 14)
        ]
        items, texts, min_scores = sequences[:6], sequences[6:], rng.integers(3, 14, 6)
        words = np.concatenate(texts)
        offsets = sizes_to_offsets(list(map(len, texts)))
        index = alignment.SeedIndex(
            np.concatenate(items), sizes_to_offsets(list(map(len, items))), min_scores
        )
        seeded_scores = np.zeros((len(texts), len(items)))
        for text_idx, item_idx, start, end in index.passages(words, offsets):
            assert offsets[text_idx] <= start < end <= offsets[text_idx + 1]
            score = smith_waterman(items[item_idx], words[start:end]).score
            seeded_scores[text_idx, item_idx] = max(
                seeded_scores[text_idx, item_idx], score
            )
        expected_scores = np.array(
            [[smith_waterman(item, text).score for item in items] for text in texts]
        )
        assert (seeded_scores == expected_scores)[expected_scores >= min_scores].all()


def test_rows_with_duplicate_ids_are_evaluated_independently(spark):
    texts = [f"{generate_text(5, 30_000)} {BENCHMARK_ITEMS[0]}", "clean"]
    docs_df = create_documents_df(
        spark, [make_document(i, text) for i in (1, 1, None) for text in texts]
    )
    clean_df = decontaminate(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in clean_df.collect()] == ["clean"] * 3


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = create_documents_df(spark, make_documents(BENCHMARK_ITEMS))
    benchmark_df = create_benchmark_df(spark, BENCHMARK_ITEMS)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(BENCHMARK_ITEMS)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_contamination_report_flags_all_verbatim_items_in_sample(spark, sample_dir):
    items = [item["text"] for item in load(sample_dir, "benchmark")]
    docs = load(sample_dir, "documents")
    contaminated_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in (doc["text"] or "") for item in items)
    }
    report_df = queries.contamination_report(spark, sample_dir).filter("contaminated")
    flagged_ids = {row.doc_id for row in report_df.collect()}
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 2 * len(contaminated_ids)
    )
