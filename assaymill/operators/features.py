"""The ten built-in features, added as columns to a table of molecules.

=================================================  ==================================
``ECFC4``, ``ECFC6``, ``DFS8``                     map from code to count
``CATS2D``, ``SHED``                               dense array of values
``PubChem``, ``maccs_fp``, ``tox_fp``              sorted bits of matched patterns
``rdkit_fp``, ``morgan_fp``                        sorted bits of folded hashes
=================================================  ==================================
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from assaymill.functions import circular, graph, key_patterns, pharmacophores
from assaymill.functions.arrays import with_columns_evaluated_once
from assaymill.functions.path_tally import BOND_SYMBOLS
from assaymill.operators import paths
from assaymill.operators.skew import with_join_hint
from assaymill.schemas import BITS, MOLECULES, conform, require_known

FINGERPRINT_BITS = 2048

FEATURE_GROUPS = {
    "semisparse_partial": ("CATS2D", "SHED", "PubChem"),
    "semisparse": ("CATS2D", "SHED", "PubChem", "maccs_fp", "rdkit_fp"),
    "sparse": ("ECFC4", "ECFC6", "DFS8"),
    "tox": ("tox_fp",),
    "morgan": ("morgan_fp",),
}
FEATURES = {name for group in FEATURE_GROUPS.values() for name in group}
KEYED_FEATURES = ("PubChem", "maccs_fp", "tox_fp")
BIT_FEATURES = (*KEYED_FEATURES, "rdkit_fp", "morgan_fp")
# These may require grouping paths by molecule; all other features are computed per row.
PATH_FEATURES = (*KEYED_FEATURES, "rdkit_fp", "DFS8")

_RADII = {"ECFC4": 2, "ECFC6": 3, "morgan_fp": 2}
_HASHED_PATH_BONDS = 7


def get_group_features(group: str) -> tuple[str, ...]:
    """Return the feature names in the given group."""
    require_known([group], FEATURE_GROUPS, "feature group")
    return FEATURE_GROUPS[group]


def _with_circular(molecules: DataFrame, names: list[str], n_bits: int) -> DataFrame:
    codes = circular.atom_environments("graph", max(_RADII[name] for name in names))
    columns = {
        name: (
            circular.folded_bits("_codes", _RADII[name], n_bits)
            if name in BIT_FEATURES
            else circular.code_counts("_codes", _RADII[name])
        )
        for name in names
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(molecules, _codes=codes), **columns
    )


def _with_pharmacophores(molecules: DataFrame) -> DataFrame:
    if "CATS2D" not in molecules.columns:
        with_types = with_columns_evaluated_once(
            molecules, _types=graph.atom_types("graph")
        )
        histogram = pharmacophores.pair_histogram("graph", "_types")
        molecules = with_columns_evaluated_once(with_types, CATS2D=histogram)
    if "SHED" in molecules.columns:
        return molecules
    return with_columns_evaluated_once(
        molecules, SHED=pharmacophores.pair_entropies("CATS2D")
    )


def _inline_patterns(names: list[str], patterns: DataFrame | None) -> list[Row] | None:
    """Collect patterns to inline, or return None unless all are bit features with few patterns."""
    if names == ["rdkit_fp"]:
        return []
    if patterns is None or not set(names) <= set(BIT_FEATURES):
        return None
    return paths.collect_patterns_if_small(patterns.filter(col("key_set").isin(names)))


def requires_path_grouping(names: Sequence[str], patterns: DataFrame | None) -> bool:
    """Return whether the features group paths, which needs molecules partitioned by id."""
    path_features = [name for name in names if name in PATH_FEATURES]
    return bool(path_features) and _inline_patterns(path_features, patterns) is None


def _with_path_fingerprints(
    molecules: DataFrame, names: list[str], pattern_rows: list[Row], n_bits: int
) -> DataFrame:
    rules = {
        name: (
            key_patterns.make_keyed_bit_rule(
                [row for row in pattern_rows if row.key_set == name]
            )
            if name in KEYED_FEATURES
            else key_patterns.make_hashed_bit_rule(_HASHED_PATH_BONDS, n_bits)
        )
        for name in names
    }
    depths = [sum(map(row.path_code.count, BOND_SYMBOLS)) for row in pattern_rows]
    depths.append(_HASHED_PATH_BONDS if "rdkit_fp" in names else 0)
    bits = key_patterns.path_bits("graph", rules, max(depths))
    return with_columns_evaluated_once(molecules, _bits=bits).select("*", "_bits.*")


def _compute_path_features(
    molecules: DataFrame,
    names: list[str],
    patterns: DataFrame | None,
    n_bits: int,
    counted: DataFrame | None,
) -> DataFrame:
    """Compute path features in one graph traversal, or reuse the counts in ``counted``."""
    depths = {"DFS8": paths.MAX_BONDS, "rdkit_fp": _HASHED_PATH_BONDS}
    keyed_features = [name for name in names if name in KEYED_FEATURES]
    if keyed_features:
        if patterns is None:
            raise ValueError(f"{keyed_features} need a table of key patterns")
        patterns = with_join_hint(
            paths.normalise_patterns(
                patterns.filter(col("key_set").isin(keyed_features))
            )
        )
    if counted is None:
        depths |= dict.fromkeys(
            keyed_features, paths.max_pattern_bonds(patterns) if keyed_features else 0
        )
        molecule_paths = paths.enumerate_paths(
            molecules, max(depths[name] for name in names)
        )
        if keyed_features == names:
            molecule_paths = molecule_paths.join(patterns, "path_code", "left_semi")
        path_counts = molecule_paths.groupBy("compound_id", "path_code").count()
    else:
        path_counts = counted.selectExpr(
            "compound_id", "explode(DFS8) AS (path_code, count)"
        )
    if keyed_features:
        path_counts = path_counts.join(
            patterns, "path_code", "inner" if keyed_features == names else "left"
        )

    # The pattern join repeats a path once per match, so the counts need deduplicating too.
    collect_fn = "collect_set" if keyed_features else "collect_list"
    entries = f"sort_array({collect_fn}(struct(path_code, int(count))))"
    is_hashed = paths.has_bonds_sql("path_code", _HASHED_PATH_BONDS)
    bit_rules = {
        "rdkit_fp": (is_hashed, circular.fingerprint_bit_sql("md5(path_code)", n_bits))
    }
    bit_rules |= {
        n: (f"key_set = '{n}' AND count >= min_count", "key_bit")
        for n in keyed_features
    }
    agg_exprs = {"DFS8": f"map_from_entries({entries})"} | {
        name: f"sort_array(collect_set(if({is_set}, {bit}, NULL)))"
        for name, (is_set, bit) in bit_rules.items()
    }
    return path_counts.groupBy("compound_id").agg(
        *[expr(agg_exprs[n]).alias(n) for n in names]
    )


def _hash_path_counts(counted: DataFrame, n_bits: int) -> DataFrame:
    """Derive ``rdkit_fp`` from ``DFS8`` per row, which avoids sorting the paths."""
    is_hashed = paths.has_bonds_sql("code", _HASHED_PATH_BONDS)
    bits = f"""transform(filter(map_keys(DFS8), code -> {is_hashed}),
        code -> {circular.fingerprint_bit_sql("md5(code)", n_bits)})"""
    distinct_bits = f"sort_array(array_distinct({bits})) AS rdkit_fp"
    return counted.selectExpr("compound_id", distinct_bits)


def _join_features(molecules: DataFrame, features: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner estimates a generator's output to be as small
    # as its input and would otherwise broadcast it.
    joined = molecules.join(features.hint("merge"), "compound_id", "left")
    defaults = {
        n: "array()" if n in BIT_FEATURES else "map()" for n in features.columns[1:]
    }
    return joined.withColumns(
        {n: expr(f"coalesce({n}, {defaults[n]})") for n in defaults}
    )


def add_features(
    molecules: DataFrame,
    names: Sequence[str],
    patterns: DataFrame | None = None,
    n_bits: int = FINGERPRINT_BITS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add the requested feature columns that are not already present.

    All rows are preserved and features are never null. If ``requires_path_grouping`` is
    true, partition the molecules by their unique id with ``skew.repartition_by_keys``
    first to avoid shuffles here. Pass ``counted``, a table with ``DFS8`` for the same
    compounds, to skip path enumeration.
    """
    require_known(names, FEATURES, "feature")
    df = conform(molecules, MOLECULES, "molecules")
    missing = [name for name in dict.fromkeys(names) if name not in molecules.columns]
    path_features = [name for name in missing if name in PATH_FEATURES]
    if counted is not None and "rdkit_fp" in path_features:
        path_features.remove("rdkit_fp")
        df = _join_features(df, _hash_path_counts(counted, n_bits))
    pattern_rows = (
        _inline_patterns(path_features, patterns)
        if path_features and counted is None
        else None
    )
    if pattern_rows is not None:
        df = _with_path_fingerprints(df, path_features, pattern_rows, n_bits)
    elif path_features:
        df = _join_features(
            df, _compute_path_features(df, path_features, patterns, n_bits, counted)
        )
    if circular_features := [name for name in missing if name in _RADII]:
        df = _with_circular(df, circular_features, n_bits)
    if "CATS2D" in missing or "SHED" in missing:
        df = _with_pharmacophores(df)
    new_columns = [
        col(n).alias(n, metadata=BITS) if n in BIT_FEATURES else n for n in missing
    ]
    return df.select(*molecules.columns, *new_columns)


def fingerprints(molecules: DataFrame, radius: int = 2) -> DataFrame:
    """Return each compound's distinct, unfolded circular ``codes`` in ascending order."""
    with_codes = with_columns_evaluated_once(
        molecules, codes=circular.distinct_environment_codes("graph", radius)
    )
    return with_codes.select("compound_id", "codes")
