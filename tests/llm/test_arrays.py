"""Test the array utilities shared by the corpus kernels against plain Python equivalents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from floorwatch.llm.kernels.arrays import coverage_mask, coalesce_batches, split_batches
from floorwatch.llm.kernels.hashing import split_words

no_deadline = settings(deadline=None)
text_lists = st.lists(st.text(" \t\x0b\r\x1cab\0é", max_size=12), max_size=12)


@no_deadline
@given(text_lists)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.binary())[1:])
    actual = words.values().to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == [
        text.encode().split() for text in texts
    ]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_word_hashes_avoid_polynomial_hash_collision():
    # The Thue-Morse word and its complement collide modulo 2**64 under every odd base.
    pair = (
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    )
    assert len(set(split_words(pa.array(pair)).hashes())) == 2


@no_deadline
@given(text_lists, st.integers(1, 30))
def test_split_and_coalesce_batches_preserve_rows_and_order(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    coalesced = coalesce_batches(split_batches([batch, batch], limit=limit), 2 * limit)
    assert [
        text for output_batch in coalesced for text in output_batch["text"].to_pylist()
    ] == 2 * texts


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 10))))
def test_coverage_mask_is_union_of_overlapping_ranges(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    expected = {
        position for start, size in spans for position in range(start, start + size)
    }
    assert set(np.flatnonzero(coverage_mask(starts, starts + sizes, 40))) == expected
