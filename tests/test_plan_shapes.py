"""Physical plan checks that guard against performance regressions on a cluster."""

import re

import pytest

from assaymill.operators import cleaning, features, label_matrix, measurements, paths
from assaymill.operators.skew import repartition_by_keys
from assaymill.queries import ingest, labels, structures
from assaymill.queries.tables import Tables
from assaymill.schemas import KEY_PATTERNS
from assaymill.scratch import materialise
from tests import builders
from tests.builders import chain, table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_origins(df) -> list[str]:
    """Return the origin (e.g. REPARTITION_BY_NUM) of each shuffle in the plan."""
    return re.findall(r"- Exchange .*, ([A-Z_]+), \[plan_id", get_executed_plan(df))


def test_all_features_use_one_traversal_one_join_and_no_python_udfs(spark):
    molecules_df = repartition_by_keys(
        builders.molecules(spark, {"a": chain("CO")}), "compound_id"
    )
    pattern_rows = [(name, 0, "C-O", 1) for name in features.KEYED_FEATURES]
    patterns_df = materialise(table(spark, KEY_PATTERNS, pattern_rows))
    features_df = features.add_features(
        molecules_df, sorted(features.FEATURES), patterns_df
    )
    # One shuffle for the graph traversal and one for the table its result is joined to.
    assert get_shuffle_origins(features_df) == ["REPARTITION_BY_NUM"] * 2
    assert get_executed_plan(features_df).count("SortMergeJoin") == 1
    assert (
        len(re.findall(r"Generate inline\(moves", get_executed_plan(features_df)))
        == paths.MAX_BONDS
    )
    assert not re.search("Python|InArrow|InPandas", get_executed_plan(features_df))


def test_map_features_are_encoded_with_one_sort_merge_join(spark):
    map_exprs = [f"map('k', id) AS {name}" for name in "abc"]
    features_df = spark.range(9).selectExpr("string(id) AS compound_id", *map_exprs)
    schema = "feature string, feature_key string, idx bigint, support bigint"
    vocabulary_df = table(spark, schema, [(name, "k", 0, 9) for name in "abc"])
    encoded_df = cleaning.encode(features_df, vocabulary_df, ["a", "b", "c"])
    assert len(get_shuffle_origins(encoded_df)) == 2
    assert get_executed_plan(encoded_df).count("SortMergeJoin") == 1


def test_array_features_are_encoded_without_shuffle(spark):
    features_df = spark.range(9).selectExpr(
        "string(id) AS compound_id", "array(id) AS a"
    )
    schema = "feature string, feature_key string, idx bigint"
    vocabulary_df = table(spark, schema, [("a", "0000", 0)])
    assert get_shuffle_origins(cleaning.encode(features_df, vocabulary_df, ["a"])) == []


def test_flatten_release_avoids_shuffle(spark, data_dir):
    tables = map(Tables(spark, data_dir).read, ["activities", "assays", "targets"])
    assert get_shuffle_origins(measurements.flatten_release(*tables)) == []


def test_filter_by_compounds_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in ("skewJoin.skewedPartitionThreshold", "advisoryPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{setting}InBytes", "10k")
    compound_id_expr = "if(id % 2 = 0, 'hot', string(id)) AS compound_id"
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        compound_id_expr, "md5(string(id)) AS assay_id", "1 AS label"
    )
    joined_df = label_matrix.filter_by_compounds(skewed_df, skewed_df)
    assert len(joined_df.toArrow()) == 100_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_records_are_parsed_once_and_partially_aggregated(spark, data_dir):
    plan = get_executed_plan(structures.path_counts(spark, data_dir))
    assert plan.count("FileScan") == plan.count("V2000") == 1
    assert "partial_max(" in plan


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (labels.assay_label_stats, ["activity_id", "measured_at", "standard_type"]),
        (ingest.sdf_record_status, ["registered_at"]),
        (ingest.source_integrity, ["assay_text", "organism"]),
    ],
)
def test_unused_columns_are_pruned(spark, data_dir, query, unread):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, data_dir))
    )
    assert scans
    assert not [name for name in unread if name in ",".join(scans)]


def test_adjacent_entries_are_pre_aggregated(spark):
    schema = """compound_id string, feature_no long, idx long, amount double,
        seen boolean"""
    entries = [
        ("a", 1, 7, 1.0, True),
        ("a", 1, None, 2.0, None),
        ("a", 1, 3, 3.0, True),
        ("a", 2, None, 4.0, True),
        ("b", 2, 0, 5.0, True),
    ]
    (batch,) = cleaning._collapse_adjacent_entries(
        builders.arrow_table(schema, entries).to_batches()
    )
    assert [tuple(row.values()) for row in batch.to_pylist()] == [
        ("a", 1, 1, [7, 3], [1.0, 3.0]),
        ("a", 2, 0, [], []),
        ("b", 2, 0, [0], [5.0]),
    ]
