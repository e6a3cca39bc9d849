"""Test molecule tables and features against brute force on edge-case and random graphs."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from assaymill.functions import path_tally
from assaymill.operators import features, paths, plugins, pooling
from assaymill.operators.shape_features import branching, path_sum
from assaymill.schemas import KEY_PATTERNS
from assaymill.scratch import materialise
from tests import builders
from tests.brute_force import Graph, digest, fold_codes
from tests.builders import (
    Drawing,
    collect_by_key,
    chain,
    random_drawing,
    ring,
    rows,
    table,
)

ORIGINAL_MOLECULES = {
    "atom": chain(["Cl"]),
    "hydrogen": chain("HH"),
    "bridged by hydrogen": chain("BHB"),
    "triangle": ring("CCO"),
    "benzene": ring("CCCCCC", 4),
    "salt": chain("CCO").beside(Drawing([("Na", 1)])).beside(chain("NCN")),
    "star": Drawing([("P", 0)] + [("F", 0)] * 5, [(1, k, 1) for k in range(2, 7)]),
    "cage": Drawing([("C", 0)] * 7, [(*p, 1) for p in combinations(range(1, 8), 2)]),
    "large ring": ring("CCO" * 45),
    "long chain": chain("CCN" * 100),
    # Graph searches run in batches of 64, so cover sizes around the batch boundaries.
    **{
        f"random {n}": random_drawing(n, n)
        for n in (2, 5, 9, 14, 22, 35, 63, 64, 65, 70, 129, 140)
    },
}
PERMUTED_MOLECULES = {
    f"{name}, redrawn": molecule.redrawn(1)
    for name, molecule in ORIGINAL_MOLECULES.items()
}
MOLECULES = ORIGINAL_MOLECULES | PERMUTED_MOLECULES
GRAPHS = {name: Graph(molecule) for name, molecule in MOLECULES.items()}

# Each pattern is (key set, bit, input code, minimum count, canonical path code).
PATTERNS = [
    ("PubChem", 0, "C", 8, "C"),
    ("PubChem", 1, "Cl", 0, "Cl"),
    ("PubChem", 2, "O-C-C", 1, "C-C-O"),
    ("PubChem", 2, "C-C-O", 2, "C-C-O"),
    ("maccs_fp", 2, "Cl-C", 1, "C-Cl"),
    ("maccs_fp", 5, "C:C:C", 6, "C:C:C"),
    ("tox_fp", 3, "N-C-C-N-C-C-N-C-C", 1, "C-C-N-C-C-N-C-C-N"),
    ("tox_fp", 4, "N-C-C-N-C-C-N-C-C-N", 1, "too long"),
    ("tox_fp", 5, "lC-C", 1, "malformed"),
    ("tox_fp", 6, "C-", 1, "malformed"),
    ("tox_fp", 7, "", 1, "malformed"),
]


def count_pattern_matches(name):
    counts = GRAPHS[name].path_counts()
    return Counter(
        (key_set, bit)
        for key_set, bit, _, min_count, code in PATTERNS
        if counts[code] >= max(1, min_count)
    )


@pytest.fixture(scope="module")
def molecules(spark):
    return builders.molecules(spark, MOLECULES)


@pytest.fixture(scope="module")
def patterns(spark):
    return table(spark, KEY_PATTERNS, PATTERNS)


@pytest.fixture(scope="module")
def featured(molecules, patterns):
    return collect_by_key(
        features.add_features(molecules, sorted(features.FEATURES), patterns)
    )


def test_path_counts_match_brute_force(molecules):
    assert rows(paths.path_counts(molecules)) == sorted(
        (name, code, sum(map(code.count, "-=#:")), n)
        for name, graph in GRAPHS.items()
        for code, n in graph.path_counts().items()
    )


def test_patterns_match_in_both_directions(molecules, patterns):
    assert rows(paths.aggregate_pattern_matches(molecules, patterns)) == sorted(
        (name, *key, n)
        for name in GRAPHS
        for key, n in count_pattern_matches(name).items()
    )


EXPECTED_FEATURES = {
    "ECFC4": lambda graph: graph.code_counts(2),
    "ECFC6": lambda graph: graph.code_counts(3),
    "DFS8": Graph.path_counts,
    "CATS2D": Graph.pair_histogram,
    "SHED": Graph.pair_entropies,
    "morgan_fp": lambda graph: fold_codes(graph.code_counts(2)),
    "rdkit_fp": lambda graph: fold_codes(map(digest, graph.path_counts(1, 7))),
}


@pytest.mark.parametrize("feature", EXPECTED_FEATURES)
def test_feature_matches_brute_force(featured, feature):
    expected = {name: EXPECTED_FEATURES[feature](g) for name, g in GRAPHS.items()}
    assert {name: row[feature] for name, row in featured.items()} == expected


def test_keyed_features_match_brute_force(featured):
    for name, row in featured.items():
        actual = [
            (key_set, bit)
            for key_set in features.KEYED_FEATURES
            for bit in row[key_set]
        ]
        assert actual == sorted(count_pattern_matches(name))


def test_features_are_invariant_to_atom_order_and_explicit_hydrogens(featured):
    for name in ORIGINAL_MOLECULES:
        for feature in features.FEATURES:
            assert featured[name][feature] == featured[f"{name}, redrawn"][feature]


def test_features_support_max_atoms_per_record(spark):
    molecule = ring("CNO" * 333)
    molecule_df = builders.molecules(spark, {"largest": molecule})
    actual = features.add_features(molecule_df, ["ECFC6", "CATS2D", "DFS8"]).first()
    for feature in ("ECFC6", "CATS2D", "DFS8"):
        assert actual[feature] == EXPECTED_FEATURES[feature](Graph(molecule))


def test_dedupe_structures_prefers_release_compounds(molecules):
    dataset_expr = "if(compound_id LIKE '%redrawn', 'ChEMBL', 'screen') AS dataset"
    combined_df = molecules.selectExpr("compound_id", "graph", dataset_expr)
    actual = rows(
        pooling.dedupe_structures(combined_df), "compound_id", "kept_id", "n_same"
    )
    duplicate_pairs = zip(ORIGINAL_MOLECULES, PERMUTED_MOLECULES)
    assert actual == sorted(
        (name, pair[1], 2) for pair in duplicate_pairs for name in pair
    )


def test_rejects_unknown_features_and_missing_patterns(molecules):
    with pytest.raises(ValueError, match="unknown feature group"):
        features.get_group_features("dense")
    with pytest.raises(ValueError, match="unknown feature"):
        features.add_features(molecules, ["ECFC5"])
    with pytest.raises(ValueError, match="key patterns"):
        features.add_features(molecules, ["tox_fp"])


def test_plugin_errors_are_recorded_and_isolated(molecules):
    registry = plugins.PluginRegistry()
    registry.register("path_sum", path_sum)
    registry.register("size", lambda molecule: len(molecule.elements))
    results_df = registry.compute(molecules, ["path_sum", "size"])
    result_rows = results_df.collect()
    actual = {row[:2]: row[2:] for row in result_rows}
    assert len(result_rows) == 2 * len(MOLECULES)
    assert actual["benzene", "path_sum"] == (27.0, False, None)
    assert actual["atom", "path_sum"] == (0.0, False, None)
    error = "ValueError: the molecule is in several pieces"
    assert actual["salt", "path_sum"] == (None, True, error)
    assert actual["salt", "size"] == (7.0, False, None)
    enriched = collect_by_key(plugins.with_plugin_values(molecules, results_df, "own"))
    assert enriched["salt"].own == {"size": 7.0}
    with pytest.raises(ValueError, match="already is a feature"):
        registry.register("ECFC4", branching)
    with pytest.raises(ValueError, match="unknown feature"):
        registry.compute(molecules, ["branching"])


@pytest.mark.parametrize("max_inline", [paths.MAX_INLINE_PATTERNS, 0])
def test_keyed_features_match_with_and_without_pattern_inlining(
    molecules, patterns, monkeypatch, max_inline
):
    monkeypatch.setattr(paths, "MAX_INLINE_PATTERNS", max_inline)
    key_sets = features.KEYED_FEATURES
    features_df = features.add_features(molecules, key_sets, patterns)
    assert rows(features_df, "compound_id", *key_sets) == sorted(
        (
            name,
            *(
                sorted(bit for s, bit in count_pattern_matches(name) if s == k)
                for k in key_sets
            ),
        )
        for name in GRAPHS
    )


@pytest.fixture(scope="module")
def stored(spark, molecules):
    null_graph_df = spark.sql("SELECT 'missing', NULL")
    return materialise(molecules.select("compound_id", "graph").union(null_graph_df))


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_path_fingerprints_avoid_aggregation(stored, patterns, featured):
    feature_names = [*features.KEYED_FEATURES, "rdkit_fp"]
    features_df = features.add_features(stored, feature_names, patterns)
    assert "Aggregate" not in get_optimized_plan(features_df)
    expected = [
        (name, *(row[n] for n in feature_names)) for name, row in featured.items()
    ]
    expected.append(("missing", [], [], [], []))
    assert rows(features_df, "compound_id", *feature_names) == sorted(expected)


def test_path_counts_are_unchanged_by_small_batches(stored, monkeypatch):
    monkeypatch.setattr(path_tally, "_GRAPHS", 3)
    monkeypatch.setattr(path_tally, "_MOVES", 2_000)
    input_table = stored.toArrow()
    actual = []
    for batch in path_tally.iter_path_counts(
        input_table["graph"].combine_chunks(), paths.MAX_BONDS
    ):
        codes = batch.lists(batch.graph, batch.codes.take(batch.code)).to_pylist()
        counts = batch.lists(batch.graph, pa.array(batch.n_paths)).to_pylist()
        actual.extend(map(dict, map(zip, codes, counts)))
    expected = {name: g.path_counts() for name, g in GRAPHS.items()} | {"missing": {}}
    assert actual == [expected[name] for name in input_table["compound_id"].to_pylist()]


@pytest.mark.parametrize("max_bonds", [0, 3])
def test_path_counts_avoid_aggregation(stored, max_bonds):
    counts_df = paths.path_counts(stored, max_bonds)
    assert "Aggregate" not in get_optimized_plan(counts_df)
    expected_df = (
        paths.enumerate_paths(stored, max_bonds)
        .groupBy("compound_id", "path_code")
        .count()
    )
    assert rows(counts_df.drop("n_bonds")) == rows(expected_df)


def test_path_sets_avoid_aggregation(stored):
    path_sets_df = paths.collect_path_sets(stored, 4, 2)
    assert "Aggregate" not in get_optimized_plan(path_sets_df)
    expected = {name: sorted(g.path_counts(2, 4)) for name, g in GRAPHS.items()}
    actual = {name: sorted(codes) for name, codes in path_sets_df.collect()}
    assert actual == {name: codes for name, codes in expected.items() if codes}


def test_inline_pattern_matching_avoids_aggregation_and_joins(
    stored, patterns, monkeypatch
):
    duplicated_df = patterns.union(patterns)
    matches_df = paths.aggregate_pattern_matches(stored, duplicated_df)
    assert "Aggregate" not in get_optimized_plan(matches_df)
    assert "Join" not in get_optimized_plan(matches_df)
    assert rows(paths.aggregate_pattern_matches(stored, patterns.limit(0))) == []
    monkeypatch.setattr(paths, "MAX_INLINE_PATTERNS", 0)
    assert rows(matches_df) == rows(
        paths.aggregate_pattern_matches(stored, duplicated_df)
    )
