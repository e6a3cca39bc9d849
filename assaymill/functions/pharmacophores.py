"""Descriptors based on topological distances between pharmacophore types."""

from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import expr

from assaymill.functions.arrays import let_sql
from assaymill.functions.graph import ATOM_TYPES
from assaymill.functions.search import (
    batch_indices_sql,
    reachability_sql,
    initial_bitmasks_sql,
)

MAX_DISTANCE = 10
TYPE_PAIRS = list(combinations_with_replacement(range(len(ATOM_TYPES)), 2))


def pair_histogram(graph: str, atom_types: str) -> Column:
    """Compute CATS2D: atom pair counts at distances 1 to 10 for each type pair."""
    type_pairs = ", ".join(f"array({first}, {second})" for first, second in TYPE_PAIRS)
    type_letters = ", ".join(f"'{letter}'" for letter in ATOM_TYPES)
    pair_count = """aggregate(holders[pair[0]], 0, (total, atom) ->
        total + bit_count((reach[d][atom] ^ reach[d - 1][atom]) & typed[pair[1]]))"""
    batch_counts = let_sql(
        f"""flatten(transform(array({type_pairs}), pair -> if(
            typed[pair[1]] = 0, array_repeat(0, {MAX_DISTANCE}),
            transform(sequence(1, {MAX_DISTANCE}), d -> {pair_count}))))""",
        reach=reachability_sql("links", "batch", MAX_DISTANCE),
        bits=initial_bitmasks_sql("links", "batch"),
        typed="transform(holders, h -> aggregate(h, 0L, (word, k) -> word | bits[k]))",
    )
    # Same-type pairs are counted twice, once from each atom.
    divisors = ", ".join("2" if a == b else "1" for a, b in TYPE_PAIRS)
    histogram = f"""aggregate(
        {batch_indices_sql("links")},
        array_repeat(0, {len(TYPE_PAIRS) * MAX_DISTANCE}),
        (totals, batch) -> zip_with(totals, {batch_counts}, (x, y) -> x + y),
        totals -> transform(totals, (total, slot) ->
            int(total div array({divisors})[int(slot div {MAX_DISTANCE})])))"""
    atoms_by_type = f"""transform(array({type_letters}), letter -> filter(
        transform({atom_types}, (given, k) -> if(contains(given, letter), k, -1)),
        k -> k >= 0))"""
    return expr(let_sql(histogram, links=f"{graph}.neighbours", holders=atoms_by_type))


def pair_entropies(histogram: str) -> Column:
    """Compute SHED: exp(entropy) of the distance distribution for each type pair."""
    exp_entropy = let_sql(
        """if(total = 0, 0D, round(exp(
            aggregate(counts, 0D, (h, n) -> h - n / total * ln(n / total))), 6))""",
        counts=f"filter(slice({histogram}, start, {MAX_DISTANCE}), n -> n > 0)",
        total="aggregate(counts, 0, (so_far, n) -> so_far + n)",
    )
    starts = f"sequence(1, {len(TYPE_PAIRS) * MAX_DISTANCE}, {MAX_DISTANCE})"
    return expr(f"transform({starts}, start -> {exp_entropy})")
