"""Tests for label merging, pruning, assay correlation and fold assignment."""

from itertools import combinations
from random import Random
from statistics import correlation

import pytest

from assaymill import scratch
from assaymill.operators import assay_pairs, folds, label_matrix
from assaymill.schemas import CLUSTER_MAPPING, LABELS, SchemaError
from tests.builders import rows, table


def test_merge_keeps_or_drops_unlabelled_compounds(spark):
    compounds_df = table(
        spark, "compound_id string", [("both",), ("open",), ("untested",)]
    )
    label_rows = [("both", "A9", 1), ("both", "A10", -1), ("both", "A2", None)]
    labels_df = table(
        spark, LABELS, [*label_rows, ("open", "A2", None), ("lost", "A2", 1)]
    )
    columns = ["compound_id", *label_matrix.LABEL_LISTS, "n_active", "n_open"]
    labelled_row = ("both", ["A10", "A9"], [-1, 1], 1, 1)
    assert rows(label_matrix.merge(compounds_df, labels_df), *columns) == [labelled_row]
    assert rows(
        label_matrix.merge(compounds_df, labels_df, keep_unlabelled=True), *columns
    ) == [
        labelled_row,
        ("open", [], [], 0, 1),
        ("untested", [], [], 0, 0),
    ]


def test_iterative_pruning_converges_and_removes_intermediate_tables(spark, tmp_path):
    core_rows = [
        (c, a, label) for c, label in (("x", 1), ("y", -1)) for a in ("X", "Y")
    ]
    chain_rows = [(f"c{n}", f"a{n}", 1) for n in range(15)]
    chain_rows += [(f"c{n + 1}", f"a{n}", -1) for n in range(14)] + [("x", "a14", -1)]
    labels_df = table(
        spark, LABELS, [*core_rows, *chain_rows, ("x", "Z", None)]
    ).coalesce(1)
    with scratch.temporary(spark, str(tmp_path)):
        assert (
            rows(label_matrix.core(labels_df, min_each=1, min_per_compound=2))
            == core_rows
        )
        assert len(list(tmp_path.glob("*/table-*"))) == 2


def test_finds_only_injected_frequent_hitter_among_random_labels(spark):
    rng = Random(11)
    label_rows = [
        (f"C{c}", target, 1 if rng.random() < (1 + target % 5) / 10 else -1)
        for c in range(500)
        for target in range(20)
    ]
    label_rows += [("hitter", t, 1) for t in range(10)] + [
        ("few", t, 1) for t in range(9)
    ]
    labels_df = table(
        spark, "compound_id string, target_id bigint, label int", label_rows
    )
    hitters_df = label_matrix.find_frequent_hitters(labels_df)
    assert rows(hitters_df, "compound_id", "n_targets", "n_active") == [
        ("hitter", 10, 10)
    ]


def test_pivot_stores_assay_ids_in_column_metadata(spark):
    label_rows = [("x", "B", 1), ("y", "B", -1), ("x", "C", 1), ("z", "A", -1)]
    labels_df = table(spark, LABELS, [*label_rows, ("y", "C", None)])
    top_assays = label_matrix.top_assays_by_label_count(labels_df, 2)
    pivoted_df = label_matrix.pivot_labels(labels_df, [*top_assays, None])
    assert [f.metadata.get("assay_id") for f in pivoted_df.schema[1:]] == [
        "B",
        "A",
        None,
    ]
    assert rows(pivoted_df) == [
        ("x", 1, None, None),
        ("y", -1, None, None),
        ("z", None, -1, None),
    ]


@pytest.mark.parametrize(("min_common", "tile_rows"), [(1, 2_000), (6, 4)])
def test_assay_correlation_includes_control_compounds(spark, min_common, tile_rows):
    rng = Random(4)
    assays = {
        f"A{a}": {
            f"C{c}": 1 if a == 0 else rng.choice([1, -1])
            for c in range(30)
            if rng.random() < (0.95 if c < 7 else 0.2)
        }
        for a in range(20)
    }
    label_rows = [(c, a, label) for a in assays for c, label in assays[a].items()]
    expected = []
    for a, b in combinations(sorted(assays), 2):
        label_pairs = [
            (assays[a][c], assays[b][c]) for c in assays[a] if c in assays[b]
        ]
        if len(label_pairs) >= min_common:
            x, y = zip(*label_pairs)
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            phi = pytest.approx(correlation(x, y), abs=1e-12) if has_variance else None
            n_agree = sum(i == j for i, j in label_pairs)
            expected.append(
                (a, b, len(label_pairs), n_agree, label_pairs.count((1, 1)), phi)
            )
    labels_df = table(spark, LABELS, [*label_rows, ("C99", "A1", None)])
    correlation_df = assay_pairs.assay_correlation(labels_df, min_common, tile_rows)
    assert rows(correlation_df) == expected


def test_assigns_folds_by_min_cluster_id_and_detects_leakage(spark):
    mapping_rows = [
        ("a", 4),
        ("a", 4),
        ("a", 9),
        ("a", None),
        ("b", -1),
        ("c", 3),
        ("c", 6),
    ]
    mapping_df = table(
        spark, CLUSTER_MAPPING, [*mapping_rows, (None, 1), ("z", 1), ("z", 2)]
    )
    structure_rows = [("a", "one"), ("b", "two"), ("c", "two"), ("d", "one")]
    structures_df = table(spark, "compound_id string, structure string", structure_rows)
    assert rows(folds.assign_folds(structures_df.drop("structure"), mapping_df)) == [
        ("a", 2, 4, 1),
        ("b", 1, -1, 2),
        ("c", 2, 3, 0),
        ("d", 0, None, None),
    ]
    assert rows(folds.find_leakage(structures_df, mapping_df)) == [
        ("mapping", "a", 1, [0, 1]),
        ("structure", "b", 2, [0, 2]),
    ]
    explicit_folds_df = folds.fold_table(
        mapping_df.selectExpr("*", "cluster_id div 4 AS fold")
    )
    assert dict(rows(explicit_folds_df, "compound_id", "fold")) == {
        "a": 1,
        "b": 0,
        "c": 0,
        "z": 0,
    }
    with pytest.raises(SchemaError, match="cluster_id"):
        folds.fold_table(mapping_df.drop("cluster_id"))


@pytest.mark.parametrize("sizes", [[5], [60, *[1] * 120], list(range(1, 30))])
def test_balanced_folds_differ_by_at_most_one_cluster(spark, sizes):
    label_rows = [(f"C{c}", f"A{a}", 1) for c, n in enumerate(sizes) for a in range(n)]
    mapping_df = table(
        spark, CLUSTER_MAPPING, [(f"C{c}", c) for c in range(len(sizes))]
    )
    assignments = rows(
        folds.balanced_folds(table(spark, LABELS, label_rows), mapping_df)
    )
    assert [row[:3] for row in assignments] == [(c, 1, n) for c, n in enumerate(sizes)]
    fold_sizes = [sum(n for *_, n, fold in assignments if fold == k) for k in range(3)]
    assert sum(fold_sizes) == sum(sizes)
    assert max(fold_sizes) - min(fold_sizes) <= max(sizes)
