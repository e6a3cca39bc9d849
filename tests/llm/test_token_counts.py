"""Test token counts from the shared trie against segmenting each pre-token separately."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from assaymill.llm.token_counts import ForwardTrie, UnigramModel, count_tokens
from assaymill.llm.tokenization import resolve_vocabulary_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

PIECES = st.text("abé", min_size=1, max_size=4)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(PIECES, st.integers(-6, -1), min_size=1),
    st.lists(st.text("abé漢", max_size=9)),
    st.sampled_from([5, 1000]),
)
def test_prefix_sharing_preserves_token_counts(scores, words, max_nodes):
    trie = ForwardTrie(UnigramModel(scores), max_nodes)
    expected = [brute_force.unigram_token_count(word, scores) for word in words]
    assert list(map(trie.count, words)) == expected


def test_shared_prefix_is_scored_once(model):
    trie = ForwardTrie(model)
    for word in ("token", "tokens", "tokenize", "token"):
        trie.count(word)
    assert len(trie) == len("token" + "s" + "ize")


def test_counts_match_huggingface_unigram(model):
    reference = Unigram(list(model.scores.items()), 0, False)
    trie = ForwardTrie(model)
    for word in "▁Internationalisation ▁thwhingon ▁großartig, ▁x86_64 ▁a".split():
        assert trie.count(word) == len(reference.tokenize(word))


def test_counts_tokens_in_full_documents(spark, model):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (8, EDGE_CASE_TEXTS[8])]
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)), model)
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", text or "")
        counts = [
            brute_force.unigram_token_count(f"▁{word}", model.scores) for word in words
        ]
        expected.append((doc_id, len(words), sum(counts)))
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_pre_tokens", "n_tokens") == expected
    )
    assert count_tokens(documents(spark, []), model).isEmpty()


def test_long_pre_token_is_counted_exactly_within_node_limit():
    scores = {"a": -2.1, "b": -2.3, "ab": -3.7, "abba": -4.9}
    word = "abbaabé" * 300
    trie = ForwardTrie(UnigramModel(scores), max_nodes=5)
    assert trie.count(word) == brute_force.unigram_token_count(word, scores)
    assert len(trie) <= 5
