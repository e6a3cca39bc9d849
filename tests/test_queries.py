"""Tests for every built-in query on the sample tables.

Each query is compared with its reference SQL. Queries that SQL can't express are checked
against a brute-force implementation, their error bounds or accuracy on held-out folds.
"""

from collections import Counter
from math import ceil, floor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from assaymill.operators import compounds
from assaymill.queries import sql
from assaymill.queries.catalogue import discover_queries
from assaymill.queries.tables import Tables
from assaymill.schemas import SDF_RECORDS, SOURCE_TABLES
from tests import brute_force
from tests.brute_force import Graph
from tests.builders import Drawing, arrow_table
from tests.stated_results import SqlReferenceResults, assert_same_table, started

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & set(sql.names()))
TESTED_QUERIES: set[str] = set()


def parametrize_queries(*names: str):
    """Parametrize a test over the named queries and register them as tested."""
    TESTED_QUERIES.update(names)
    return pytest.mark.parametrize("query", names)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [
        item.callspec.params["query"]
        for item in module_items
        if hasattr(item, "callspec")
    ]
    with started(spark, {name: QUERIES[name] for name in names}, data_dir) as futures:
        yield futures


@pytest.fixture
def result(results, query):
    return results[query].result()


def to_tuples(table, *columns):
    return list(zip(*(table[name].to_pylist() for name in columns)))


def test_all_queries_are_tested():
    assert TESTED_QUERIES == set(QUERIES)


@parametrize_queries(*QUERIES_WITH_SQL)
def test_result_matches_reference_sql(query, result, stated):
    assert len(result) > 0
    assert_same_table(result, stated[query])


# File ingestion (SQL can't unpack the input files)


@pytest.fixture(scope="module")
def files(stated):
    """Each input file with its status, uncompressed size and records."""
    return [
        (file, *brute_force.unpack(file["file_path"], file["file_bytes"]))
        for file in stated["sdf_files"].to_pylist()
    ]


@pytest.fixture(scope="module")
def delivered(spark, files, data_dir, tmp_path_factory):
    """Reference SQL results for the unpacked records, and each record's file path."""
    unpacked = [
        (file["file_path"], text) for file, *_, texts in files for text in texts
    ]
    paths, texts = zip(*unpacked)
    source_dir = tmp_path_factory.mktemp("delivered")
    for name in SOURCE_TABLES.keys() - {"sdf_records"}:
        (source_dir / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    records = arrow_table(SDF_RECORDS, enumerate(texts))
    pq.write_table(records, source_dir / "sdf_records.parquet")
    return SqlReferenceResults(str(source_dir)), paths


def versions(results, *columns):
    compound_table = results["sdf_to_compounds"]
    version_rows = to_tuples(
        compound_table, "compound_id", "revision", "mol_block", *columns
    )
    return {row[0]: row[1:] for row in version_rows}


@parametrize_queries("unpack_release")
def test_unpack_release_reports_every_file(result, files):
    assert sorted(to_tuples(result, *result.column_names)) == sorted(
        (f["file_id"], f["file_path"], status, size, size and len(texts))
        for f, status, size, texts in files
        if f["release_no"] == 25
    )


@parametrize_queries("shard_sdf")
def test_shards_are_complete_and_balanced(result, files):
    texts = [
        text for f, *_, records in files if f["release_no"] == 25 for text in records
    ]
    assert Counter(result["record_text"].to_pylist()) == Counter(texts)
    shard_sizes = Counter(result["shard_no"].to_pylist())
    assert set(shard_sizes) <= set(range(100))
    assert max(shard_sizes.values()) <= 2 * len(texts) / 100 + 10


@parametrize_queries("stream_sdf_files")
def test_streaming_returns_latest_record_per_compound(result, delivered):
    results, paths = delivered
    statuses = to_tuples(
        results["sdf_record_status"], "record_id", "status", "compound_id"
    )
    compound_files = {
        (name, paths[n]) for n, status, name in statuses if status == "ok"
    }
    n_files = Counter(name for name, _ in compound_files)
    assert sorted(to_tuples(result, *result.column_names)) == sorted(
        (name, *version, n_files[name])
        for name, version in versions(results, "n_atoms", "n_bonds").items()
    )


@parametrize_queries("upsert_compounds")
def test_upsert_keeps_latest_version(result, stated, delivered):
    old = versions(stated, "n_atoms")
    new = versions(delivered[0], "n_atoms")
    expected = []
    for name in sorted(old | new):
        latest = max(old.get(name, ()), new.get(name, ()))
        change_type = "kept" if latest == old.get(name) else "updated"
        expected.append((name, *latest, change_type if name in old else "inserted"))
    assert sorted(to_tuples(result, *result.column_names)) == expected


@parametrize_queries("refresh_features")
def test_incremental_refresh_matches_full_rebuild(result, stated, delivered):
    def get_versions_with_bits(results):
        by_id = {name: (*version, set()) for name, version in versions(results).items()}
        for name, code in to_tuples(results["fingerprints"], "compound_id", "code"):
            if name in by_id:
                by_id[name][2].update(brute_force.fold_codes([code]))
        return by_id

    old = get_versions_with_bits(stated)
    new = get_versions_with_bits(delivered[0])
    default = (-1, "", set())
    expected = []
    for name in sorted(old | new):
        _, old_block, old_bits = old_version = old.get(name, default)
        _, block, bits = max(old_version, new.get(name, default))
        expected.append((name, block != old_block, sorted(bits), len(bits ^ old_bits)))
    assert sorted(to_tuples(result, *result.column_names)) == expected


# Molecular graph searches


@pytest.fixture(scope="module")
def graphs(spark, data_dir):
    """Compound graphs and screening substance graphs, each keyed by ID."""

    def collect_graphs_by_id(df):
        structures = df.select("compound_id", "atoms", "bonds").collect()
        return {name: Graph(Drawing(atoms, bonds)) for name, atoms, bonds in structures}

    tables = Tables(spark, data_dir)
    substances_df = compounds.parse_substances(tables.read("screen_compounds"))
    return collect_graphs_by_id(tables.compounds()), collect_graphs_by_id(
        compounds.substance_table(substances_df)
    )


# Approximate queries and queries with multiple valid results


@parametrize_queries("scaffold_folds")
def test_scaffold_folds_are_balanced_and_do_not_split_scaffolds(result, stated):
    columns = ["compound_id", "scaffold_key"]
    assert_same_table(
        result.select(columns), stated["compound_scaffolds"].select(columns)
    )
    groups = Counter(
        to_tuples(result, "scaffold_key", "group_size", "cluster_id", "fold")
    )
    assert len(groups) == len({g[0] for g in groups}) == len({g[2] for g in groups})
    assert all(n == g[1] and g[3] == g[2] % 3 for g, n in groups.items())
    fold_sizes = np.bincount(result["fold"], minlength=3)
    assert np.ptp(fold_sizes) <= max(groups.values())


@parametrize_queries("approx_potency_quantiles")
def test_quantile_rank_error_is_within_one_percent(result, stated):
    exact = stated.select("""-- Uses: standardise_measurements
        SELECT target_id, list(potency ORDER BY potency) AS potencies
        FROM standardise_measurements JOIN assays USING (assay_id)
        WHERE relation IN ('=', '~') AND target_id IS NOT NULL GROUP BY target_id""")
    potencies = dict(to_tuples(exact, "target_id", "potencies"))
    assert dict(to_tuples(result, "target_id", "n")) == {
        t: len(potencies[t]) for t in potencies
    }
    for target, n, *estimates in to_tuples(result, *result.column_names):
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            lower_bound = potencies[target][max(1, floor((q - 0.01) * n)) - 1]
            upper_bound = potencies[target][min(n, ceil((q + 0.01) * n) + 1) - 1]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


@parametrize_queries("balanced_folds")
def test_balanced_folds_have_similar_label_counts(result, stated):
    clusters = stated.select("""-- Uses: merge_assays, assign_folds
        SELECT cluster_id, count(*) AS n_compounds,
            sum(n_active + n_inactive)::BIGINT AS n_labels
        FROM merge_assays JOIN assign_folds USING (compound_id)
        WHERE cluster_id IS NOT NULL GROUP BY cluster_id""")
    assert_same_table(result.drop_columns("fold"), clusters)
    fold_sizes = result.to_pandas().groupby("fold").n_labels.sum()
    assert list(fold_sizes.index) == [0, 1, 2]
    assert fold_sizes.max() - fold_sizes.min() <= max(clusters["n_labels"].to_pylist())


# Models


def get_labels_with_folds(stated, labels):
    return stated.select(f"""-- Uses: {labels}, assign_folds
        SELECT compound_id, assay_id, fold, label
        FROM {labels} JOIN assign_folds USING (compound_id) WHERE fold IS NOT NULL""")
