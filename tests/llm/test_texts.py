"""Test that vectorised word splitting matches splitting each text individually."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymill.llm import texts
from assaymill.llm.ragged import slice_by_weight
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [" ", "\n", "a", "A", "é", "\0", ".", "abcdefgh", "z" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(input_texts):
    hashes = texts.word_hashes(
        pa.array(input_texts, pa.string()), texts.ASCII_NON_ALPHANUMERIC
    )
    expected = list(map(brute_force.words, input_texts))
    assert hashes.sizes.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


def test_distinct_words_and_indices_reconstruct_word_sequences():
    vocabulary, word_indices = texts.distinct_words(pa.array(EDGE_CASE_TEXTS))
    reconstructed = [
        vocabulary.take(row.values).to_pylist() for row in word_indices.to_arrow()
    ]
    assert reconstructed == [
        re.findall(r"[^ \t-\r]+", text or "") for text in EDGE_CASE_TEXTS
    ]


def test_row_exceeding_weight_limit_gets_separate_slice():
    slices = slice_by_weight(np.array([1, 2, 9, 0, 3, 3]), 3)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]
