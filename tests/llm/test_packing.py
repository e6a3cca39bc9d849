"""Test tokenization and best-two-fit bin packing against reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaymill.llm.packing import assemble_sequences, pack_sequences, plan_sequences
from assaymill.llm.tokenization import token_pieces, resolve_vocabulary_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a " * 63,
    "a " * 64,
    "it's 12.5 <|endoftext|>x <|ENDOFTEXT|>",
]
DOCS = [*enumerate(TEXTS), (3, TEXTS[3])]


def expand_packing_plan(lengths, capacity):
    plan = plan_sequences(Counter(lengths), capacity)
    return [sorted(pattern.elements()) for pattern, n in plan for _ in range(n)]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_plan_matches_brute_force_packing(length_counts):
    lengths = list(Counter(length_counts).elements())
    assert expand_packing_plan(lengths, 30) == brute_force.best_two_fit(lengths, 30)


def test_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizer(spark, name, by_word):
    path, expected = resolve_vocabulary_path(name), []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in DOCS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 64):
            piece = np.array(ids[start : start + 64], "<u4")
            expected.append((doc_id, start // 64, start, len(piece), piece.tobytes()))
    docs_df = with_conflicting_columns(documents(spark, [*DOCS, (None, "no id")]))
    assert collect_sorted_rows(token_pieces(docs_df, path, 64, 1, by_word)) == sorted(
        expected
    )


def test_sequences_contain_every_piece_at_its_offset(spark):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    pieces_df = token_pieces(documents(spark, DOCS), path, 64, 1, by_word=True)
    packed_df = pack_sequences(with_conflicting_columns(pieces_df), 64)
    packed_rows = packed_df.collect()
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df), "sequence_id", "ids", "lengths"
    )
    expected = brute_force.best_two_fit([row.length for row in pieces_df.collect()], 64)
    assert [sorted(lengths) for _, _, lengths in sequences] == expected
    for row in packed_rows:
        assert sequences[row.sequence_id][1][4 * row.offset :].startswith(row.ids)


def test_accepts_empty_table_and_rejects_invalid_lengths(spark):
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}
    assert pack_sequences(table(spark, [], **types), 10).isEmpty()
    with pytest.raises(ValueError, match="3 lengths"):
        pack_sequences(table(spark, [(1, 0, 11), (2, 0, 0), (3, 0, None)], **types), 10)
