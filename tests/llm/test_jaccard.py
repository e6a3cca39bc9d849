"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from assaymill.llm import jaccard, segment_index
from assaymill.llm.segments import PartitionScheme, shingle_sets
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    collect_sorted_rows,
    with_conflicting_columns,
)


def make_mutated_texts(seed, sizes, n_mutations):
    """Generate randomly edited texts with similarities above and below any threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [random_words(rng, size)]
        for _ in range(n_mutations):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            edit_limit = size // 5 + 2
            words[start : start + rng.randrange(edit_limit)] = random_words(
                rng, rng.randrange(edit_limit)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    numbered_words = [f"n{n}" for n in range(200)]
    texts = [
        # Sharing 60 of 75 shingles matches across two bands; 75 of 94 is just below the threshold.
        *(" ".join(numbered_words[:n]) for n in (64, 79, 98)),
        "Few words only",
        "few  WORDS\nonly",
        "only words few",
        *EDGE_CASE_TEXTS * 2,
        *make_mutated_texts(1, [3, 8, 12, 20, 36, 68, 132, 260, 520] * 2, 14),
    ]
    docs = [*enumerate(texts), (0, texts[0])]
    docs_df = with_conflicting_columns(documents(spark, [*docs, (None, texts[0])]))
    groups = collect_sorted_rows(jaccard.find_near_duplicate_groups(docs_df))
    assert groups == brute_force.similar_groups(docs)
    assert [row[2] for row in groups[:7]] == [0, 0, 0, 2, 3, 3, 5]


@pytest.mark.parametrize("percent", [45, 80])
def test_candidates_include_all_similar_pairs_and_prune_most_others(spark, percent):
    texts = make_mutated_texts(percent, [1, 2, 4, 7, 15, 16, 31, 33, 64, 130] * 2, 12)
    sets = shingle_sets(pa.array(texts), 1)
    ids = pa.array(range(len(texts)))
    columns = {"set_id": ids, "family": ids, "shingles": sets.to_arrow()}
    sets_df = spark.createDataFrame(pa.table(columns))
    candidates = segment_index.candidate_pairs(
        sets_df, PartitionScheme(percent)
    ).collect()
    shingles_by_id = {n: brute_force.shingles(text, 1) for n, text in enumerate(texts)}
    similar_pairs = brute_force.similar_pairs(shingles_by_id, percent)
    assert similar_pairs <= set(map(tuple, candidates))
    assert 100 < len(similar_pairs) and len(candidates) < 4 * len(similar_pairs)


def test_deduplicates_large_group_without_comparing_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base_text = " ".join(random_words(random.Random(0), 150))
    near_duplicates = [(n, f"{base_text} {n // 2}") for n in range(10, 1210)]
    docs_df = with_conflicting_columns(
        documents(spark, [*near_duplicates, (1, None), (2, "twice"), (2, "twice")])
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,), (10,)]
    assert sum(pair_counts) < len(near_duplicates)


def test_empty_table_has_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_preserves_all_groups_when_id_has_multiple_texts(spark):
    docs = [(2, "shared"), (5, "own"), (5, "shared"), (7, "first"), (7, "second")]
    duplicates = [(5, "own"), (8, "second"), (8, "shared")]
    assert (
        collect_sorted_rows(
            jaccard.drop_near_duplicates(documents(spark, docs + duplicates))
        )
        == docs
    )
