"""Test rank-order language profiles against a brute-force out-of-place distance."""

from collections import Counter

import pyarrow as pa
import pytest

from assaymill.llm import language
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

# Synthetic training sentences.
LABELLED = [
    ("en", "The weather is nice and the children are playing in the garden."),
    ("en", "There is nothing that they would rather do this evening."),
    ("de", "Das Wetter ist schön und die Kinder spielen draußen im Garten."),
    ("de", "Es gibt nichts, was sie heute lieber machen würden."),
    (None, "Nobody said which language this is."),
    ("fr", None),
]


def train_profiles(spark, rows):
    return language.learn_profiles(
        table(spark, rows, lang=pa.string(), text=pa.string())
    )


def nearest_language(text):
    counts = {"de": Counter(), "en": Counter()}
    for lang, sentence in LABELLED[:4]:
        counts[lang] += brute_force.ngram_counts(sentence)
    doc_profile = brute_force.ngram_profile(brute_force.ngram_counts(text), 300)
    if not doc_profile:
        return "und", 0.0
    distances = {}
    for lang in counts:
        lang_profile = brute_force.ngram_profile(counts[lang], 1000)
        distances[lang] = sum(
            abs(lang_profile[g] - doc_profile[g]) if g in lang_profile else 300
            for g in doc_profile
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(1 - distances[best_lang] / (300 * len(doc_profile)))


def test_predictions_match_out_of_place_distance(spark):
    texts = [
        "THE OTHER THING",
        "die schönen Kinder",
        *EDGE_CASE_TEXTS,
        "THE OTHER THING",
    ]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    predictions_df = language.identify_language(
        docs_df, train_profiles(spark, LABELLED)
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ]
    assert actual == list(map(nearest_language, texts))
    assert [lang for lang, _ in actual[:5]] == ["en", "de", "und", "und", "und"]


def test_prediction_uses_full_text(spark):
    text = f"{LABELLED[0][1]} " * 20_000 + f"{LABELLED[2][1]} " * 60_000
    predictions_df = language.identify_language(
        documents(spark, [(None, text)]), train_profiles(spark, LABELLED)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("de",)]


def test_ties_are_broken_alphabetically(spark):
    profiles = train_profiles(spark, [("zz", "same text"), ("aa", "same text")])
    predictions_df = language.identify_language(
        documents(spark, [(1, "same text")]), profiles
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("aa", 1.0)]


def test_filters_out_texts_in_unknown_languages(spark):
    texts = ["This.", "Погода хорошая", "12 34", None]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    filtered_df = language.filter_by_language_score(
        docs_df, train_profiles(spark, LABELLED)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs_df)[:1]
    no_profiles_df = language.filter_by_language_score(
        docs_df, train_profiles(spark, [])
    )
    assert collect_sorted_rows(no_profiles_df) == collect_sorted_rows(docs_df)[:2]


def test_empty_tables(spark):
    predictions_df = language.identify_language(
        documents(spark, [(1, "text")]), train_profiles(spark, [])
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert language.identify_language(
        documents(spark, []), train_profiles(spark, LABELLED)
    ).isEmpty()
