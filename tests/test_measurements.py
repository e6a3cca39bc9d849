"""Tests for measurement standardisation and replicate resolution."""

from math import inf, nan

import pytest

from assaymill.operators import measurements
from assaymill.schemas import MEASUREMENTS, UNIT_FACTORS, SchemaError
from tests.builders import collect_by_key, rows, table

# Each case is ((relation, value, unit, comment), (expected problem, expected label)).
CASES = [
    (("=", 1000.0, "nM", None), (None, 1)),
    (("=", 1000.1, "nM", None), (None, None)),
    ((" ~ ", 10.0, " uM ", None), (None, -1)),
    (("<", 1.0, "uM", None), (None, 1)),
    (("<=", 50.0, "uM", None), (None, None)),
    ((">", 5.0, "nM", None), (None, None)),
    ((">=", 10.0, "uM", None), (None, -1)),
    (("=", 5.0, "nM", "Inactive"), (None, 1)),
    (("=", 5.0, "uM", " NOT Active "), (None, -1)),
    (("=", 5.0, "uM", "active?"), (None, None)),
    ((None, None, None, "Active"), ("no_value", 1)),
    (("=", 5.0, "NM", None), ("unit", None)),
    (("=", nan, None, None), ("unit", None)),
    (("=", nan, "nM", None), ("bad_value", None)),
    ((">", inf, "nM", None), ("bad_value", None)),
    ((">", 1e308, "uM", None), ("bad_value", None)),
    (("=", 0.0, "nM", None), ("bad_value", None)),
    ((None, -1.0, "nM", None), ("bad_value", None)),
    ((None, 5.0, "nM", None), ("relation", None)),
    (("<<", 5.0, "nM", "\tactive"), ("relation", None)),
]


def create_standardised_measurements(spark, values, **thresholds):
    """Build standardised rows from (compound, relation, value, unit, comment) tuples."""
    activity_rows = [
        (n, c, "ASY1", "IC50", *rest) for n, (c, *rest) in enumerate(values)
    ]
    units_df = table(spark, UNIT_FACTORS, [("nM", 1.0), ("uM", 1000.0)])
    activities_df = table(spark, MEASUREMENTS, activity_rows)
    return measurements.standardise(activities_df, units_df, **thresholds)


def make_exact_measurements(compound_id, *values):
    return [(compound_id, "=", float(value), "nM", None) for value in values]


def test_standardise_flags_problems_and_assigns_labels(spark):
    result_df = create_standardised_measurements(
        spark, [("C", *inputs) for inputs, _ in CASES]
    )
    actual = rows(result_df, "activity_id", "problem", "label")
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(CASES)]


def test_thresholds_are_configurable(spark):
    thresholds = {"active_max_nm": 10, "inactive_min_nm": 100}
    result_df = create_standardised_measurements(
        spark, make_exact_measurements("C", 10, 50, 100), **thresholds
    )
    assert rows(result_df, "value_nm", "label") == [(10, 1), (50, None), (100, -1)]
    with pytest.raises(ValueError, match="thresholds"):
        create_standardised_measurements(
            spark, [], active_max_nm=100, inactive_min_nm=10
        )


def test_schema_error_lists_all_invalid_columns(spark):
    invalid_df = table(spark, MEASUREMENTS | {"standard_value": "string"}, [])
    with pytest.raises(SchemaError, match="assay_id .* missing; standard_value .*"):
        measurements.standardise(
            invalid_df.drop("assay_id"), table(spark, UNIT_FACTORS, [])
        )


def test_resolves_replicates_and_reports_rejected_rows(spark):
    input_rows = [
        *make_exact_measurements("agree", 1, 10, 10, 1000),
        ("agree", "<", 1.0, "nM", None),
        *make_exact_measurements("conflict", 100, 100_000),
        ("open", ">", 5.0, "nM", None),
        ("comment", None, None, None, "inactive"),
        ("dropped", "=", 5.0, " % ", None),
        ("dropped", "=", 6.0, "%", None),
        (None, "=", 5.0, None, "active"),
    ]
    result_df = create_standardised_measurements(spark, input_rows)
    assert rows(
        measurements.resolve_consensus_with_potency(result_df).drop("assay_id")
    ) == [
        ("agree", 1, False, 5, 8.0),
        ("comment", -1, False, 1, None),
        ("conflict", None, True, 2, 5.5),
        ("open", None, False, 1, None),
    ]
    summary_df = measurements.summarise_rejects(
        measurements.rejected_measurements(result_df)
    )
    assert rows(summary_df) == [("no_compound", "", 1, 1, 11), ("unit", "%", 2, 1, 9)]


def test_replicate_stats_and_outliers(spark):
    input_rows = [
        *make_exact_measurements("slip", 10, 10, 10_000),
        *make_exact_measurements("wide", 1, 100, 100),
        *make_exact_measurements("two", 1, 1_000_000),
        *make_exact_measurements("equal", 3, 3, 3),
        *make_exact_measurements("single", 5),
    ]
    result_df = create_standardised_measurements(spark, input_rows)
    stats = collect_by_key(measurements.replicate_stats(result_df))
    assert set(stats) == {"slip", "wide", "two", "equal"}
    assert stats["slip"][2:] == pytest.approx((3, 5, 8, 8, 3**0.5))
    assert stats["equal"].p_stddev == 0
    outliers_df = measurements.find_replicate_outliers(result_df)
    actual = rows(outliers_df, "activity_id", "gap", "unit_slip")
    assert actual == [(2, -3.0, True), (3, 2.0, False)]
