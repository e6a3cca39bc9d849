"""Enumerate simple paths in molecular graphs and match them to substructure keys.

``molecules`` inputs have a unique ``compound_id`` and a ``graph`` column. If they are
partitioned by id, the aggregations in this module do not shuffle any paths.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from assaymill.functions.arrays import with_columns_evaluated_once
from assaymill.functions.key_patterns import ELEMENT, matched_keys
from assaymill.functions.path_tally import BOND_SYMBOLS, count_paths
from assaymill.operators.skew import with_join_hint

MAX_BONDS = 8
# Maximum number of patterns sent to every task. Larger tables are joined to the paths.
MAX_INLINE_PATTERNS = 20_000


def _bond_count_sql(code: str) -> str:
    return f"length({code}) - length(translate({code}, '{BOND_SYMBOLS}', ''))"


def has_bonds_sql(code: str, max_bonds: int) -> str:
    """Build a SQL predicate that checks if a path code has 1 to ``max_bonds`` bonds.

    A length check usually suffices and is much cheaper than counting bond symbols.
    """
    return f"""CASE
        WHEN octet_length({code}) BETWEEN 4 AND {2 * max_bonds + 2} THEN true
        WHEN upper({code}) = {code} THEN octet_length({code}) = 3
        ELSE {_bond_count_sql(code)} BETWEEN 1 AND {max_bonds} END"""


def _transitions_sql() -> str:
    """Build SQL for each atom's transitions and their path code fragments.

    Atoms are indexed from 1. Each also has a transition to the terminal state 0, which
    appends nothing and leads only to itself, so a fixed-depth traversal can end early.
    """
    terminal = "named_struct('atom', 0, 'forward', '', 'backward', '')"
    bond_symbol = f"split('{BOND_SYMBOLS}', '')[o - 1]"
    transitions = f"""zip_with(atom.neighbours, atom.orders, (n, o) -> named_struct(
        'atom', n + 1,
        'forward', {bond_symbol} || graph[n].element,
        'backward', graph[n].element || {bond_symbol}))"""
    per_atom = f"transform(graph, atom -> array_append({transitions}, {terminal}))"
    return f"array_prepend({per_atom}, array({terminal}))"


def enumerate_paths(
    molecules: DataFrame, max_bonds: int = MAX_BONDS, min_bonds: int = 0
) -> DataFrame:
    """Return a ``path_code`` row per simple path of ``min_bonds`` to ``max_bonds`` bonds.

    Each bond adds a generator over the last atom's transitions. Spark compiles the
    chain into nested loops: a depth-first search that holds one path in memory at a
    time, even for cage molecules with very many paths. Each path is kept only in the
    direction that starts at the lower atom index, and is encoded as the lexicographic
    minimum of its forward and reverse codes.
    """
    start_atoms = with_columns_evaluated_once(
        molecules, moves=expr(_transitions_sql())
    ).selectExpr("compound_id", "moves", "posexplode(graph.element) AS (k, symbol)")
    paths = start_atoms.selectExpr(
        "compound_id", "moves", "k + 1 AS at0", "symbol AS there", "symbol AS back"
    )
    for depth in range(1, max_bonds + 1):
        visited = [f"at{k}" for k in range(depth)]
        last_atom = visited[-1]
        step_conditions = [f"atom != {atom_col}" for atom_col in reversed(visited)]
        if depth == max_bonds:
            step_conditions.insert(0, "atom > at0")
        stop_condition = f"{last_atom} = 0 OR {last_atom} >= at0"
        paths = (
            paths.selectExpr("*", f"inline(moves[{last_atom}])")
            .filter(f"if(atom = 0, {stop_condition}, {' AND '.join(step_conditions)})")
            .selectExpr(
                "compound_id",
                "moves",
                *visited,
                f"atom AS at{depth}",
                "if(atom = 0, there, there || forward) AS there",
                "if(atom = 0, back, backward || back) AS back",
            )
        )
    paths = paths.filter(f"at{min_bonds} != 0")
    return paths.selectExpr("compound_id", "least(there, back) AS path_code")


def path_counts(molecules: DataFrame, max_bonds: int = MAX_BONDS) -> DataFrame:
    """Count paths per compound and ``path_code``."""
    counts = with_columns_evaluated_once(
        molecules, _paths=count_paths("graph", max_bonds)
    )
    return counts.selectExpr("compound_id", "inline(_paths)")


def collect_path_sets(
    molecules: DataFrame, max_bonds: int = MAX_BONDS, min_bonds: int = 0
) -> DataFrame:
    """Return each compound's distinct, unordered ``path_codes``, omitting empty sets."""
    counts = with_columns_evaluated_once(
        molecules, _paths=count_paths("graph", max_bonds)
    )
    codes = expr(f"filter(_paths, p -> p.n_bonds >= {int(min_bonds)}).path_code")
    path_sets = with_columns_evaluated_once(counts, path_codes=codes).select(
        "compound_id", "path_codes"
    )
    return path_sets.filter("size(path_codes) > 0")


def normalise_patterns(patterns: DataFrame) -> DataFrame:
    """Drop malformed patterns and canonicalise the remaining path codes.

    The canonical form is the lexicographic minimum of the forward and reverse codes.
    """
    path_regex = rf"\A{ELEMENT}([{BOND_SYMBOLS}]{ELEMENT}){{0,{MAX_BONDS}}}\z"
    tokens = f"regexp_extract_all(path_code, '{ELEMENT}|.', 0)"
    canonical = expr(f"least(path_code, concat_ws('', reverse({tokens})))")
    valid_patterns = patterns.filter(col("path_code").rlike(path_regex))
    return valid_patterns.select(
        "key_set", "key_bit", "min_count", canonical.alias("path_code")
    )


def collect_patterns_if_small(patterns: DataFrame) -> list[Row] | None:
    """Collect the valid patterns, or return None if there are too many to inline."""
    valid_patterns = normalise_patterns(patterns).filter("min_count IS NOT NULL")
    rows = valid_patterns.take(MAX_INLINE_PATTERNS + 1)
    return rows if len(rows) <= MAX_INLINE_PATTERNS else None


def max_pattern_bonds(patterns: DataFrame) -> int:
    """Return the maximum bond count among patterns from ``normalise_patterns``."""
    return patterns.selectExpr(f"max({_bond_count_sql('path_code')})").first()[0] or 0


def match_patterns(molecules: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the ``key_set`` and ``key_bit`` of every pattern each compound matches.

    A pattern matches if at least ``min_count`` paths have its code in either direction.
    Traversal depth is limited to the longest pattern, and unmatched paths are filtered
    out before counting.
    """
    patterns = with_join_hint(normalise_patterns(patterns))
    paths = enumerate_paths(molecules, max_pattern_bonds(patterns)).join(
        patterns, "path_code", "left_semi"
    )
    return (
        paths.groupBy("compound_id", "path_code")
        .count()
        .join(patterns, "path_code")
        .filter("count >= min_count")
        .select("compound_id", "key_set", "key_bit")
    )


def aggregate_pattern_matches(molecules: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count matching patterns per compound, ``key_set`` and ``key_bit``."""
    if (inline_patterns := collect_patterns_if_small(patterns)) is not None:
        matched = with_columns_evaluated_once(
            molecules, _keys=matched_keys("graph", inline_patterns)
        )
        return matched.selectExpr("compound_id", "inline(_keys)")
    matches = match_patterns(molecules, patterns)
    return matches.groupBy(matches.columns).agg(expr("int(count(*)) AS n_patterns"))
