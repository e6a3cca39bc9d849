"""Tests that models learn a synthetic signal without training on the held-out fold."""

from random import Random

import numpy as np
import pytest

from assaymill.models import evaluation, projection
from assaymill.operators import cleaning
from assaymill.schemas import LABELS
from assaymill.scratch import materialise
from tests.brute_force import roc_auc, digest
from tests.builders import rows, table

# A compound is active in the large assay if it has the first code.
CODES = [digest(str(n)) for n in range(12)]
FEATURE_SETS = {f"C{n:04}": Random(n).sample(CODES, n % 8) for n in range(1_500)}
FOLDS = {name: n % 3 for n, name in enumerate(FEATURE_SETS)}
MATRIX = [
    (name, "large", 1 if CODES[0] in FEATURE_SETS[name] else -1)
    for name in FEATURE_SETS
]
MATRIX += [("C0000", "one fold", 1), ("C0003", "one fold", -1)]
MATRIX += [("C0000", "alike", -1), ("C0001", "alike", 1), ("C0002", "alike", 1)]


@pytest.fixture(scope="module")
def fingerprints(spark):
    input_rows = [
        (name, FOLDS[name], sorted(codes)) for name, codes in FEATURE_SETS.items()
    ]
    schema = "compound_id string, fold int, codes array<string>"
    return materialise(table(spark, schema, input_rows))


def solve_normal_equations(matrix, target, sample_weights, objective):
    """Solve weighted ridge regression and return [intercept, *coefficients]."""
    design = np.column_stack([np.ones(len(matrix)), matrix])
    penalties = [objective.intercept_penalty] + [objective.penalty] * matrix.shape[1]
    weighted = design.T * sample_weights
    return np.linalg.solve(weighted @ design + np.diag(penalties), weighted @ target)


def test_pca_with_ten_thousand_features_matches_dense_svd(spark, tmp_path):
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(36, 2)) * [3, 2]
    matrix = factors @ rng.normal(1, size=(2, 10_000))
    matrix += rng.normal(5, 0.01, matrix.shape)
    matrix[:3, :4] = 0
    input_rows = [(f"C{n:02}", row) for n, row in enumerate(matrix)]
    features_df = materialise(
        table(spark, "compound_id string, dense array<double>", input_rows)
    )
    vocabulary_df = materialise(cleaning.build_vocabulary(features_df, ["dense"]))
    components_df = projection.principal_components(
        features_df, vocabulary_df, "dense", f"{tmp_path}/axes"
    )

    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1)
    axes = np.linalg.svd(matrix, full_matrices=False).Vh[:2].T
    expected = matrix @ (axes * np.sign(axes.sum(axis=0)))
    np.testing.assert_allclose(
        [r[1:] for r in rows(components_df)], expected, rtol=0, atol=1e-6
    )


def test_roc_auc_matches_pairwise_comparison(spark):
    rng = Random(10)
    labelled_scores = [(rng.choice([1, -1]), rng.randrange(9)) for _ in range(200)]
    actives, inactives = (
        [s for x, s in labelled_scores if x == label] for label in (1, -1)
    )
    concordance = [(a > i) + (a == i) / 2 for a in actives for i in inactives]
    score_rows = [("both", *pair) for pair in labelled_scores] + [
        ("actives only", 1, 3)
    ]
    scores_df = table(spark, "assay_id string, label int, score int", score_rows)
    actual = rows(evaluation.area_under_roc(scores_df, ["assay_id"]))
    expected_auc = pytest.approx(np.mean(concordance))
    assert actual == [("both", len(actives), len(inactives), expected_auc)]
    assert roc_auc(labelled_scores) == expected_auc
