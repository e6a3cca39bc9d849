"""End-to-end tests for pooling, splits and updates on a small synthetic release."""

import pyarrow.parquet as pq
import pytest

from assaymill.operators import examples, splits
from assaymill.plans import jobs
from assaymill.plans.release import run_stages
from assaymill.queries import pooling, updates
from assaymill.queries.tables import RUN_INPUTS, Tables
from assaymill.schemas import SOURCE_TABLES
from assaymill.sources.artefacts import read_completion_marker
from assaymill.sources.keyed_table import KeyedTable
from tests.builders import arrow_table, chain, ring, rows, table

ETHANOL = chain("CCO")
PYRIDINE = ring("CCCCCN", 4)
# The release ID "SUB2" collides with an ID in the screening collection.
MOLECULES = {"a": ETHANOL, "b": ETHANOL.redrawn(1), "SUB2": PYRIDINE}
MEASUREMENT_COUNTS = [
    ("a", "X", "active", 24),
    ("a", "X", "inactive", 25),
    ("a", "Y", "active", 25),
    ("b", "Y", "inactive", 24),
    ("SUB2", "X", "active", 24),
    ("SUB2", "X", "active", 25),
]


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    fields = "activity_id", "compound_id", "assay_id", "activity_comment", "release_no"
    revised_record = chain("CCS").record("b", revision=2).encode()
    blocks = [ETHANOL.redrawn(2).block(), chain("CN").block(), "broken on purpose"]
    sources = {
        "sdf_records": enumerate(
            [d.record(name) for name, d in MOLECULES.items()] + ["?"]
        ),
        "sdf_files": [(1, 26, "revised.sdf", revised_record)],
        "activities": [
            dict(zip(fields, (n, *row))) for n, row in enumerate(MEASUREMENT_COUNTS)
        ],
        "screen_compounds": [(n, "shelf", 99.0, b) for n, b in enumerate(blocks, 1)],
        "screen_results": [(1, 1, 5, None, "Active"), (2, 2, 5, None, "Inactive")],
    }
    release_dir = tmp_path_factory.mktemp("small")
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(schema, sources.get(name, [])), release_dir / f"{name}.parquet"
        )
    return str(release_dir)


def test_either_source_can_be_disabled_but_not_both(spark, release):
    def collect_union(**flags):
        return rows(
            pooling.union_sources(spark, release, **flags), "dataset", "compound_id"
        )

    assert collect_union(screen=False) == [
        ("ChEMBL", name) for name in sorted(MOLECULES)
    ]
    assert collect_union(release=False) == [("screen", "SUB1"), ("screen", "SUB2")]
    with pytest.raises(ValueError, match="at least one source"):
        collect_union(release=False, screen=False)


def test_labels_of_duplicate_structures_are_pooled_as_replicates(spark, release):
    assert rows(pooling.merge_sources(spark, release)) == [
        ("ChEMBL", "SUB2", "X", 1, False, 1),
        ("ChEMBL", "a", "SCR5", 1, False, 1),
        ("ChEMBL", "a", "Y", None, True, 2),
        ("screen", "SUB2", "SCR5", -1, False, 1),
    ]


@pytest.mark.parametrize(
    ("merge_release", "expected"),
    [
        (True, {"ChEMBL:SUB2": {"X": 1}, "ChEMBL:a": {"SCR5": 1}}),
        (False, {"screen:SUB1": {"SCR5": 1}}),
    ],
)
def test_run_merges_screening_data_with_or_without_release(
    spark, release, merge_release, expected
):
    inputs = (*RUN_INPUTS, "screen_compounds", "screen_results")
    flags = {"merge_release": merge_release, "merge_screen": True}
    config = Tables(spark, release).run_config(None, *inputs, **flags)
    run_stages(spark, config, ["merge_assays"])
    merged_df = spark.read.parquet(config.output_path("merge_assays"))
    screen_only = {"screen:SUB2": {"SCR5": -1}}
    assert dict(rows(merged_df, "compound_id", "labels")) == expected | screen_only
    metadata = read_completion_marker(spark, config.output_path("screen_to_compounds"))
    assert metadata["n_quarantined"] == 1


def test_leakage_across_folds_raises_error(spark):
    split_df = table(
        spark, "scaffold_key string, fold int", [("a", 0), (None, 0), (None, 1)]
    )
    with pytest.raises(splits.LeakageError, match="None"):
        splits.require_no_leakage(split_df, ["scaffold_key"], "fold")


def test_release_label_upsert_is_idempotent(spark, release, tmp_path):
    columns = "compound_id", "assay_id", "old_label", "label", "change"
    for _ in range(2):
        changes_df = updates.upsert_release_labels(spark, release, str(tmp_path))
        assert rows(changes_df, *columns) == [
            ("SUB2", "X", 1, 1, "remeasured"),
            ("a", "X", 1, None, "relabelled"),
            ("a", "Y", None, 1, "new"),
            ("b", "Y", -1, -1, "same"),
        ]


def test_upserted_compounds_can_be_merged_with_labels(spark, release, tmp_path):
    changes_df = updates.upsert_compounds(spark, release, str(tmp_path))
    assert rows(changes_df.filter("change != 'kept'"), "compound_id") == [("b",)]
    rejected_df = spark.read.parquet(f"{tmp_path}/first_quarantine/records")
    assert rows(rejected_df, "record_text") == [("?",)]
    stored_df = KeyedTable(spark, f"{tmp_path}/compounds", ["compound_id"]).read()
    jobs.write_merged(stored_df, Tables(spark, release).labels(), f"{tmp_path}/merged")
    merged_df = spark.read.parquet(f"{tmp_path}/merged").filter("compound_id = 'b'")
    assert rows(merged_df, "graph.element", "labels") == [([*"CCS"], {"Y": -1})]


def test_training_record_diff_compares_labels_and_fingerprint_bits(spark):
    schema = """compound_id string, fold int, label_ids array<string>,
        label_values array<int>, fp_ids array<bigint>"""
    same = ("same", 0, ["X"], [1], [3])
    old = [same, ("gone", 1, ["X"], [1], [3, 4]), ("moved", 2, [*"XY"], [1, 1], [3, 4])]
    new = [same, ("new", 1, ["X"], [1], []), ("moved", 2, [*"XYZ"], [1, -1, 1], [4, 5])]
    diff_df = examples.diff_training_records(
        *(table(spark, schema, r) for r in (old, new)), ["fp"]
    )
    assert rows(diff_df) == [
        ("gone", 1, "dropped", [], ["X"], 2),
        ("moved", 2, "changed", ["Y", "Z"], ["Y"], 2),
        ("new", 1, "added", ["X"], [], 0),
        ("same", 0, "same", [], [], 0),
    ]
