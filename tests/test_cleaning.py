"""Test vocabulary building and feature encoding."""

from math import inf, nan

import pytest

from assaymill.operators import cleaning, skew
from assaymill.scratch import materialise
from tests.builders import collect_by_key, rows, table

SCHEMA = """compound_id string, counts map<string,int>, slots array<double>,
    terms array<struct<term:string,amount:double>>"""
FEATURES = ["counts", "slots", "terms"]
COMPOUNDS = [
    (
        "a",
        {"same": 2, "varies": 1, "Twin": 1, "twin": 1, "near": 1, "rare": 9},
        [1.0, 5.0, nan, -2.0, -2.0],
        [("é", 1.0), ("é", 3.0), ("é", inf), ("z", 1.0), (None, 1.0), None],
    ),
    (
        "b",
        {"same": 2, "varies": 1, "Twin": 3, "twin": 3, "near": 2},
        [1.0, 6.0, inf, 4.0, 4.0, 8.0],
        [("z", 2.0), ("é", -1.0), ("zero", 0.0), ("none", None)],
    ),
    ("c", {"same": 2, "varies": 4}, [1.0, None, 3.0, -0.0], None),
]


@pytest.fixture(scope="module")
def features(spark):
    return materialise(table(spark, SCHEMA, COMPOUNDS))


@pytest.fixture(scope="module")
def vocabulary(features):
    return materialise(cleaning.build_vocabulary(features, FEATURES, min_support=2))


def test_keys_are_classified_by_first_matching_rule(vocabulary):
    assert rows(vocabulary.drop("total")) == [
        ("counts", "Twin", 2, "kept", None, 0),
        ("counts", "near", 2, "kept", None, 1),
        ("counts", "rare", 1, "rare", None, None),
        ("counts", "same", 3, "constant", None, None),
        ("counts", "twin", 2, "duplicate", "Twin", None),
        ("counts", "varies", 3, "kept", None, 2),
        ("slots", "0000", 3, "constant", None, None),
        ("slots", "0001", 2, "kept", None, 0),
        ("slots", "0002", 1, "rare", None, None),
        ("slots", "0003", 2, "kept", None, 1),
        ("slots", "0004", 2, "duplicate", "0003", None),
        ("slots", "0005", 1, "rare", None, None),
        ("terms", "z", 2, "kept", None, 0),
        ("terms", "é", 2, "kept", None, 1),
    ]
    widths = cleaning.widths(vocabulary, [*FEATURES, "absent"])
    assert widths == {"counts": 3, "slots": 2, "terms": 2, "absent": 0}


@pytest.mark.parametrize("max_keys", [None, 1, 6])
def test_small_and_large_vocabularies_encode_identically(
    features, vocabulary, monkeypatch, max_keys
):
    if max_keys:
        monkeypatch.setattr(cleaning, "MAX_INLINE_SLOTS", 1)
        monkeypatch.setattr(cleaning, "MAX_COMMON_KEYS", max_keys)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    encoded_df = cleaning.encode(features, vocabulary, FEATURES)
    assert encoded_df.columns == features.columns + [f"{f}_clean" for f in FEATURES]
    assert {dtype for _, dtype in encoded_df.dtypes[4:]} == {"map<bigint,double>"}
    assert {
        compound_id: row[4:] for compound_id, row in collect_by_key(encoded_df).items()
    } == {
        "a": ({0: 1, 1: 1, 2: 1}, {0: 5, 1: -2}, {0: 1, 1: 3}),
        "b": ({0: 3, 1: 2, 2: 1}, {0: 6, 1: 4}, {0: 2, 1: -1}),
        "c": ({2: 4}, {}, {}),
    }


def test_encoding_with_frozen_vocabulary_counts_unseen_keys(spark, vocabulary):
    input_rows = [("new", {"near": 7, "rare": 1, "novel": 1}), ("bare", {})]
    input_df = table(spark, SCHEMA, input_rows)
    encoded_df = cleaning.encode(input_df, vocabulary, ["counts"], count_unseen=True)
    actual = rows(encoded_df, "compound_id", "counts_clean", "counts_unseen")
    assert actual == [("bare", {}, 0), ("new", {1: 7}, 1)]


def test_rejects_unknown_and_non_feature_columns(features):
    with pytest.raises(ValueError, match="unknown feature"):
        cleaning.explode_features(features, ["absent"])
    with pytest.raises(ValueError, match="is no feature"):
        cleaning.explode_features(features, ["compound_id"])
