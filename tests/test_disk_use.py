"""Tests for disk usage and shuffle volume during a run."""

import time
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assaymill import schemas
from assaymill.functions.arrays import shuffle_with_serialized_columns
from assaymill.operators import cleaning, compounds, features, folds, label_matrix
from assaymill.plans import jobs
from assaymill.plans.release import run_stages
from assaymill.queries.tables import Tables
from assaymill.scratch import materialise
from assaymill.session import (
    INITIAL_PARTITIONS,
    PARTITION_SIZE,
    SHUFFLE_CLEANUP,
    shuffle_cleanup,
)
from assaymill.sources import files
from assaymill.sources.artefacts import write_table
from assaymill.sources.partitioning import sized_shuffles
from tests.builders import chain, molecules, random_drawing, records, rows, table

MOLECULES = {f"C{n}": random_drawing(n, 30) for n in range(200)}


def list_shuffle_files(spark) -> set[str]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for path in disk_manager.getAllFiles().mkString("|").split("|")
        if "shuffle_" in path
    }


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the number of shuffle bytes it writes."""
    context = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@pytest.fixture(scope="module")
def graphs(spark):
    molecules_df = molecules(
        spark, MOLECULES | {"empty": chain("H"), "atom": chain(["Cl"])}
    )
    return materialise(molecules_df.select("compound_id", "graph").coalesce(1))


@pytest.fixture(scope="module")
def graph_bytes(spark, graphs) -> int:
    """Baseline shuffle size in bytes, without serializing the graph column first."""
    return measure_shuffle_bytes(spark, graphs.repartition(8, "compound_id").collect)


def test_write_table_uses_zstd_and_cleans_up_shuffle_files(spark, tmp_path):
    session = spark.newSession()
    files_before = list_shuffle_files(spark)
    with shuffle_cleanup(session):
        write_table(session.range(99).repartition(3, "id"), f"{tmp_path}/ids")
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert session.conf.get(SHUFFLE_CLEANUP, None) is None
    metadata = pq.read_metadata(next(tmp_path.glob("ids/*.parquet")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_precomputed_paths_are_hashed_without_aggregation(spark):
    molecules_df = molecules(spark, {s: chain(s) for s in ("CNOCCSCCOC", "C", "H")})
    features_df = materialise(features.add_features(molecules_df, ["DFS8", "rdkit_fp"]))
    hashed_df = features.add_features(molecules_df, ["rdkit_fp"], counted=features_df)
    assert "Aggregate" not in hashed_df._jdf.queryExecution().executedPlan().toString()
    columns = "compound_id", "rdkit_fp"
    assert rows(hashed_df, *columns) == rows(features_df, *columns)


def test_large_table_is_cleaned_in_batches(spark, tmp_path, monkeypatch):
    codes_expr = "map('a' || id % 5, 1, 'b' || id % 7, 2, 'c' || id, 3) AS codes"
    ids_df = spark.range(90, numPartitions=18)
    write_table(
        ids_df.selectExpr("string(id) AS compound_id", codes_expr), f"{tmp_path}/given"
    )
    job_kwargs = {"table_path": f"{tmp_path}/given", "feature_names": ["codes"]}

    def run_cleaning(name):
        metrics = jobs.clean_features(spark, f"{tmp_path}/{name}", **job_kwargs)
        return metrics, rows(
            spark.read.parquet(f"{tmp_path}/{name}/{jobs.CLEAN_TABLE}")
        )

    def encode_spy(batch_df, *args):
        batch_sizes.append(batch_df.count())
        return original_encode(batch_df, *args)

    unbatched = run_cleaning("whole")
    batch_sizes = []
    original_encode = cleaning.encode
    monkeypatch.setattr(cleaning, "encode", encode_spy)
    monkeypatch.setattr(jobs.files, "size", lambda spark, path: 150 << 20)
    assert run_cleaning("portions") == unbatched
    assert len(batch_sizes) == 3
    assert max(batch_sizes) < sum(batch_sizes) == 90


def test_assign_folds_broadcasts_small_fold_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    mapping_df = session.range(9).selectExpr("string(id) compound_id", "id cluster_id")
    assigned_df = folds.assign_folds(mapping_df.select("compound_id"), mapping_df)
    assert (
        "BroadcastHashJoin"
        in assigned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_serialized_graphs_reduce_shuffle_size_and_round_trip(
    spark, graphs, graph_bytes
):
    input_df = graphs.union(spark.sql("SELECT 'missing', NULL"))
    shuffled_df = shuffle_with_serialized_columns(
        input_df, lambda df: df.repartition(8, "compound_id"), "graph"
    )
    assert 0 < measure_shuffle_bytes(spark, shuffled_df.collect) < graph_bytes / 2
    assert shuffled_df.dtypes == input_df.dtypes
    assert rows(shuffled_df) == rows(input_df)


@pytest.fixture
def feature_job(spark, graphs, tmp_path):
    labels_df = table(spark, schemas.LABELS, [(name, "A", 1) for name in MOLECULES])
    write_table(label_matrix.merge(graphs, labels_df).coalesce(1), f"{tmp_path}/merged")
    job_kwargs = {"table_path": f"{tmp_path}/merged", "num_partitions": "auto"}
    return partial(jobs.compute_features, spark, f"{tmp_path}/features", **job_kwargs)


def test_feature_job_shuffles_serialized_graphs(spark, feature_job, graph_bytes):
    assert (
        measure_shuffle_bytes(spark, partial(feature_job, group="sparse")) < graph_bytes
    )


def test_merge_shuffles_serialized_atoms_and_bonds(spark, tmp_path):
    texts = [molecule.record(name) for name, molecule in MOLECULES.items()]
    parsed_df = compounds.with_structure(compounds.parse_records(records(spark, texts)))
    structures_df = materialise(parsed_df.select(*schemas.STRUCTURES).coalesce(1))
    labels_df = table(spark, schemas.LABELS, [("C0", "A", 1)])
    merge = partial(
        jobs.write_merged, structures_df, labels_df, f"{tmp_path}/merged", True
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, structures_df.repartition(8, "compound_id").collect
    )
    assert measure_shuffle_bytes(spark, merge) < 0.75 * baseline_bytes


def test_small_pattern_table_avoids_shuffle(spark, feature_job, tmp_path):
    patterns_df = table(spark, schemas.KEY_PATTERNS, [("tox_fp", 0, "C-O", 1)])
    write_table(patterns_df, f"{tmp_path}/patterns")
    job = partial(feature_job, group="tox", patterns_path=f"{tmp_path}/patterns")
    assert measure_shuffle_bytes(spark, job) == 0


@pytest.mark.parametrize("group", ["semisparse_partial", "semisparse"])
def test_semisparse_jobs_avoid_shuffle(spark, feature_job, tmp_path, group):
    pattern_rows = [("PubChem", bit, "C-O", bit % 5) for bit in range(881)]
    patterns_df = table(spark, schemas.KEY_PATTERNS, pattern_rows)
    write_table(patterns_df, f"{tmp_path}/patterns")
    job = partial(feature_job, group=group, patterns_path=f"{tmp_path}/patterns")
    assert measure_shuffle_bytes(spark, job) == 0


def test_labelled_features_computes_fingerprints_without_shuffle(spark, tmp_path):
    class StubTables(Tables):
        def labels(self):
            return table(spark, schemas.LABELS, [("C0", "A", 1)])

    tables = StubTables(spark, str(tmp_path))
    source_rows = {
        "sdf_records": {"record_text": chain("CCO").record("C0")},
        "key_patterns": dict(zip(schemas.KEY_PATTERNS, ("PubChem", 7, "O-C", 1))),
    }
    for name, row in source_rows.items():
        write_table(table(spark, schemas.SOURCE_TABLES[name], [row]), tables.path(name))
    features_df = tables.labelled_features(features.FEATURE_GROUPS["semisparse"])
    assert measure_shuffle_bytes(spark, features_df.collect) == 0
    assert rows(features_df, "compound_id", "PubChem", "maccs_fp") == [("C0", [7], [])]


@pytest.fixture(scope="module")
def release_dir(spark, tmp_path_factory) -> str:
    """Directory of release source tables with every molecule active in one assay."""
    tables = Tables(spark, str(tmp_path_factory.mktemp("release")))
    source_rows = {
        "sdf_records": [
            {"record_text": mol.record(name)} for name, mol in MOLECULES.items()
        ],
        "activities": [
            {"compound_id": name, "assay_id": "A", "activity_comment": "active"}
            for name in MOLECULES
        ],
        "unit_factors": [{"unit": "nM", "to_nm": 1.0}],
    }
    for name, values in source_rows.items():
        source_df = table(spark, schemas.SOURCE_TABLES[name], values)
        write_table(source_df, tables.path(name))
    return tables.data_dir


def test_merge_does_not_reshuffle_current_records(spark, release_dir):
    tables = Tables(spark, release_dir)
    config = tables.run_config(None)
    current_df = compounds.current_records(tables.records())
    dedup_bytes = measure_shuffle_bytes(spark, current_df.collect)
    assert (
        measure_shuffle_bytes(spark, partial(tables.build_merged, config))
        < 1.2 * dedup_bytes
    )
    merged_df = spark.read.parquet(config.output_path("merge_assays"))
    labels = {row.compound_id: row.labels for row in merged_df.collect()}
    assert labels == dict.fromkeys(MOLECULES, {"A": 1})
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    assert spark.conf.get(PARTITION_SIZE, None) is None


def test_overlapping_jobs_retain_required_partition_counts(spark, monkeypatch):
    monkeypatch.setattr(files, "matching_size", lambda _, gb: int(gb) << 30)
    session = spark.newSession()
    with ExitStack() as first_job:
        first_job.enter_context(sized_shuffles(session, "1", "3"))
        with sized_shuffles(session, "1"):
            assert session.conf.get(INITIAL_PARTITIONS) == "2048"
            first_job.close()
            assert session.conf.get(INITIAL_PARTITIONS) == "512"
    assert session.conf.get(INITIAL_PARTITIONS, None) is None


def test_explicit_initial_partition_count_is_preserved(spark, release_dir):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS, 5)
    with sized_shuffles(session, f"{release_dir}/*.parquet", f"{release_dir}/absent"):
        assert session.conf.get(INITIAL_PARTITIONS) == "5"
    assert session.conf.get(INITIAL_PARTITIONS) == "5"


def test_aggregation_parallelism_scales_with_release_size(
    spark, release_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "matching_size", lambda *_: 16 << 20)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    config = Tables(session, release_dir).run_config(str(tmp_path))
    stages = run_stages(session, config, ["merge_assays"])
    assert set(stages) == {"sdf_to_compounds", "process_assays", "merge_assays"}
    for stage in stages:
        output_files = Path(config.output_path(stage)).glob("*.parquet")
        rows_per_task = [pq.read_metadata(file).num_rows for file in output_files]
        assert sum(rows_per_task) == len(MOLECULES)
        assert max(rows_per_task) < len(MOLECULES) / 2, stage
    assert session.conf.get(INITIAL_PARTITIONS, None) is None


def test_parsing_parallelism_scales_with_update_size(
    spark, release_dir, tmp_path, monkeypatch
):
    updates_path = f"{tmp_path}/updates"
    original_size = files.size
    # These malformed records are synthetic test data.
    malformed_df = spark.range(0, 400, 1, 1).selectExpr(
        "'broken ' || id AS record_text"
    )
    write_table(malformed_df, updates_path)
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    n_bytes = n_tasks * (4 << 20)
    monkeypatch.setattr(
        files,
        "size",
        lambda s, p: n_bytes if p.endswith(updates_path) else original_size(s, p),
    )
    metrics = jobs.sdf_to_compounds(
        spark,
        f"{tmp_path}/compounds",
        records_path=f"{release_dir}/sdf_records.parquet",
        updates_path=updates_path,
        num_partitions="auto",
    )
    assert (metrics["n_rows"], metrics["n_quarantined"]) == (len(MOLECULES), 400)
    output_files = tmp_path.glob("compounds/_reports/quarantined/*.parquet")
    assert (
        max(pq.read_metadata(file).num_rows for file in output_files)
        <= 400 / n_tasks + 1
    )
