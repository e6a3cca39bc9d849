"""Tests for label, target and feature reports, on inputs verifiable by hand."""

from math import sqrt

from pytest import approx

from assaymill import schemas
from assaymill.operators import (
    descriptors,
    folds,
    integrity,
    label_matrix,
    pooling,
)
from assaymill.schemas import LABELS
from tests.builders import chain, molecules, ring, rows, table

FINGERPRINT_SCHEMA = "compound_id string, codes array<string>, fold int"


def test_integrity_check_counts_each_violation_type(spark):
    activities = [(1, "a", "A"), (2, "a", "A"), (3, None, "A"), (4, "a", "unknown")]
    result_df = integrity.check_release(
        table(spark, schemas.ACTIVITIES, activities),
        table(spark, schemas.ASSAYS, [("A", 1), ("B", None), ("C", 99)]),
        table(spark, schemas.TARGETS, [(1,), (2,)]),
    )
    assert rows(result_df) == [
        ("activity_no_compound", 4, 1),
        ("activity_repeated", 4, 1),
        ("activity_unknown_assay", 4, 1),
        ("assay_no_target", 3, 2),
        ("assay_unused", 3, 2),
        ("target_unused", 2, 1),
    ]


def test_assay_stats_distinguish_conflicts_from_undetermined_labels(spark):
    input_rows = [("a", "A", 1, False), ("b", "A", -1, False), ("c", "A", None, True)]
    labels_df = table(
        spark, LABELS | {"conflict": "boolean"}, [*input_rows, ("a", "B", None, False)]
    )
    assert rows(label_matrix.assay_stats(labels_df)) == [
        ("A", 3, 1, 1, 1, 0, 0.5),
        ("B", 1, 0, 0, 0, 1, None),
    ]


def test_assays_at_support_threshold_are_kept_and_numbered_lexicographically(spark):
    label_counts = {"A9": (10, 10), "A10": (10, 11), "A2": (9, 50)}
    input_rows = [
        (f"C{n}", assay, label)
        for assay, (n_active, n_inactive) in label_counts.items()
        for n, label in enumerate([1] * n_active + [-1] * n_inactive + [None])
    ]
    labels_df = table(spark, LABELS, input_rows)
    tasks_df = label_matrix.with_task_numbers(
        label_matrix.find_supported_assays(labels_df)
    )
    counts_df = (
        label_matrix.filter_by_assays(labels_df, tasks_df)
        .groupBy("assay_id", "task_no")
        .count()
    )
    assert rows(counts_df) == [("A10", 0, 21), ("A9", 1, 20)]


def test_unmatched_compounds_are_reported_with_a_reason(spark):
    statuses = [
        ("both", "ok"),
        ("both", "header"),
        ("open", "ok"),
        ("broken", "header"),
    ]
    records_df = table(
        spark, "compound_id string, status string", [*statuses, (None, "no_id")]
    )
    label_rows = [("both", "A", 1), ("open", "A", None), ("broken", "A", 1)]
    labels_df = table(spark, LABELS, [*label_rows, ("lost", "A", 1), ("lost", "B", -1)])
    assert rows(label_matrix.find_unmatched_compounds(records_df, labels_df)) == [
        ("broken", "rejected_structure", 1),
        ("lost", "no_structure", 2),
        ("open", "no_label", 0),
    ]


def test_fold_summary_counts_unmapped_compounds_separately(spark):
    label_rows = [
        ("a", "A", 1),
        ("a", "B", 1),
        ("b", "A", -1),
        ("c", "B", 1),
        ("x", "A", -1),
    ]
    labels_df = table(spark, LABELS, [*label_rows, ("d", "A", None)])
    mapping_df = table(spark, schemas.CLUSTER_MAPPING, zip("abcd", [3, 3, 6, 1]))
    assert rows(folds.summarise_folds(labels_df, mapping_df)) == [
        (-1, 1, 0, 0, 0, 1, 1, 0),
        (0, 3, 2, 2, 3, 1, 2, 1),
    ]


def test_one_active_label_makes_a_structure_active_for_its_source(spark):
    ids = [("ChEMBL", c, "ChEMBL", kept_id) for c, kept_id in ("aa", "ba", "cc")]
    ids += [("screen", s, "ChEMBL", kept_id) for s, kept_id in ("xa", "yc")]
    labels = [("ChEMBL", "a", 7, -1), ("ChEMBL", "b", 7, 1), ("screen", "x", 7, 1)]
    labels += [("ChEMBL", "c", 7, -1), ("screen", "y", 7, 1), ("screen", "y", 8, 1)]
    key_schema = "dataset string, compound_id string"
    result_df = pooling.source_agreement(
        table(spark, f"{key_schema}, target_id bigint, label int", labels),
        table(spark, f"{key_schema}, kept_dataset string, kept_id string", ids),
    )
    assert rows(result_df) == [(7, 1, 0, 1, 0, 0.5)]


def test_descriptors_match_known_values(spark):
    drawings = {
        "benzene": ring("CCCCCC", 4),
        "propanol": chain("CCCOH").beside(chain(["Pt"])),
    }
    assert rows(descriptors.molecular_descriptors(molecules(spark, drawings))) == [
        ("benzene", 6, 0, approx(72.066), 0, 0, 1, 1, 6, 6, 0, 24, 24, approx(3)),
        (
            "propanol",
            5,
            2,
            approx(247.112),
            1,
            1,
            2,
            0,
            None,
            0,
            1,
            10,
            8,
            approx(sqrt(2) + 0.5),
        ),
    ]
