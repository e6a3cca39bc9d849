"""Test phrase search, proximity search and contamination reports against brute force."""

import random

import pyarrow as pa
import pytest

from assaymill.llm.decontamination import check_corpus_contamination, drop_contaminated
from assaymill.llm.phrase_index import build_index, find_passages
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

PASSAGE = [f"q{n}" for n in range(30)]
ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[10:25])),
    (3, "Short, item!"),
    (3, "Short, item!"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
    (6, "again " * 40),
]


def items_table(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def make_contaminated_text(n_quoted, n_filler):
    return " ".join(PASSAGE[:n_quoted] + ["filler"] * n_filler)


def test_contamination_report_matches_brute_force(spark):
    texts = [
        make_contaminated_text(30, 5).upper().replace(" ", " -- "),
        make_contaminated_text(12, 0),
        " ".join(PASSAGE[12:20]),
        make_contaminated_text(13, 247),
        make_contaminated_text(13, 248),
        "a SHORT item, a short. Item",
        "one nameless item",
        *EDGE_CASE_TEXTS,
    ]
    docs = [*enumerate(texts), (0, texts[0])]
    docs_df = with_conflicting_columns(documents(spark, [*docs, (None, texts[0])]))
    report = collect_sorted_rows(
        check_corpus_contamination(
            docs_df, with_conflicting_columns(items_table(spark, ITEMS))
        )
    )
    assert report == brute_force.contamination(docs, ITEMS)
    assert report[0] == (0, 35, 30, ["10", "2"], True)
    assert [row[-1] for row in report[2:6]] == [False, False, True, False]


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_do_not_depend_on_segments_or_blocks(spark, slop):
    rng = random.Random(slop)
    docs = [(n, " ".join(random_words(rng, n, 5))) for n in range(60)]
    items = [(n, " ".join(random_words(rng, 1 + n % 4, 6))) for n in range(20)]
    index = build_index(documents(spark, docs), segment_bytes=500)
    matches_df = find_passages(
        index, items_table(spark, items), 4, slop, block_bytes=200
    )
    matched_positions = {
        (doc_id, int(item_id), position)
        for doc_id, item_id, start, end, _ in matches_df.collect()
        for position in range(start, end)
    }
    assert matched_positions == {
        (doc_id, item_id, position)
        for doc_id, text in docs
        for item_id, phrase in items
        for position in brute_force.proximity_match_positions(text, phrase, slop)
    }


def test_distinct_texts_with_same_id_are_checked_separately(spark):
    docs_df = documents(
        spark, [(1, make_contaminated_text(14, 0)), (1, "clean"), (2, "clean")]
    )
    items_df = items_table(spark, ITEMS)
    assert collect_sorted_rows(check_corpus_contamination(docs_df, items_df)) == [
        (1, 1, 0, [], False),
        (1, 14, 14, ["2"], True),
        (2, 1, 0, [], False),
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, items_df)) == [(2, "clean")]


def test_only_contaminated_documents_are_dropped(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, make_contaminated_text(20, 0)), (2, "clean"), (3, None)])
    )
    clean_df = drop_contaminated(docs_df, items_table(spark, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,), (3,)]


def test_empty_tables(spark):
    assert check_corpus_contamination(
        documents(spark, []), items_table(spark, ITEMS)
    ).isEmpty()
    report_df = check_corpus_contamination(
        documents(spark, [(1, "a b"), (2, None)]), items_table(spark, [])
    )
    assert collect_sorted_rows(report_df) == [
        (1, 2, 0, [], False),
        (2, 0, 0, [], False),
    ]
