"""Matched molecular pairs: compounds that differ by a single substituent.

Each compound is cut at every acyclic single bond and the cuts are joined on their cores
(Hussain and Rea, 2010), which avoids comparing molecules pairwise.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from assaymill.functions import circular
from assaymill.operators.skew import tiled_join
from assaymill.operators.structures import main_pieces
from assaymill.scratch import materialise

# Minimum ratio of core atoms to substituent atoms.
MIN_CORE_RATIO = 2

_PAIR_KEYS = ["compound_a", "compound_b"]
_CUTS_SCHEMA = pa.schema(
    {
        "compound_id": pa.string(),
        "core": pa.binary(),
        "substituent": pa.int64(),
        "n_core": pa.int32(),
    }
)
_MOLECULES_PER_BATCH = 500

AdjacencyLists = list[list[int]]


def _find_bridges(
    neighbours: AdjacencyLists, bond_orders: AdjacencyLists
) -> tuple[list[int], list[tuple]]:
    """Return each atom's DFS preorder index and the acyclic single bonds (bridges).

    Each bridge is ``(parent, child, start, end)``, where ``[start, end)`` is the range
    of preorder indices in the child's subtree.
    """
    preorder = [-1] * len(neighbours)
    tree_edges = []
    stack = [(0, 0)]
    while stack:
        parent, child = stack.pop()
        if preorder[child] < 0:
            preorder[child] = len(tree_edges)
            tree_edges.append((parent, child))
            stack += [(child, n) for n in neighbours[child] if preorder[n] < 0]
    low_link = preorder.copy()
    subtree_size = [1] * len(preorder)
    bridges = []
    for parent, child in reversed(tree_edges[1:]):
        for n in neighbours[child]:
            if n != parent and low_link[n] < low_link[child]:
                low_link[child] = low_link[n]
        subtree_size[parent] += subtree_size[child]
        if (
            low_link[child] == preorder[child]
            and bond_orders[child][neighbours[child].index(parent)] == 1
        ):
            bridges.append(
                (parent, child, preorder[child], preorder[child] + subtree_size[child])
            )
    return preorder, bridges


def _mix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser. Summing the results gives a multiset hash."""
    words = (words ^ words >> 30) * 0xBF58476D1CE4E5B9
    words = (words ^ words >> 27) * 0x94D049BB133111EB
    return words ^ words >> 31


def _enumerate_molecule_cuts(
    atom_codes: list[int], neighbours: AdjacencyLists, bond_orders: AdjacencyLists
) -> set[tuple]:
    """Enumerate and hash a connected molecule's cuts, using one matrix row per cut.

    ``atom_codes`` holds the radius-0 codes of its atoms, followed by those of the two
    ``*`` dummy atoms.
    """
    n_atoms = len(neighbours)
    preorder, bridges = _find_bridges(neighbours, bond_orders)
    if not bridges:
        return set()
    parent, child, subtree_start, subtree_end = np.array(bridges).T[:, :, None]
    src = np.repeat(np.arange(n_atoms + 2), [*map(len, neighbours), 1, 1])
    dst = np.array([*chain(*neighbours), -1, -1])
    dst = np.where((src == parent) & (dst == child), n_atoms, dst)
    dst[(src == child) & (dst == parent)] = n_atoms + 1
    dst[:, -2:] = np.hstack([parent, child])
    dst += np.arange(len(bridges))[:, None] * (n_atoms + 2)
    edge_orders = np.array([*chain(*bond_orders), 1, 1], np.uint64)
    edge_offsets = np.searchsorted(src, np.arange(n_atoms + 2))
    codes = np.array([atom_codes], np.int64).view(np.uint64).repeat(len(bridges), 0)
    for _ in range(circular.STRUCTURE_RADIUS):
        neighbour_hashes = np.add.reduceat(
            _mix64(codes.take(dst) + edge_orders), edge_offsets, axis=1
        )
        codes = _mix64(_mix64(codes) + neighbour_hashes)

    padded_preorder = np.array([*preorder, -1, -1])
    in_subtree = (subtree_start <= padded_preorder) & (padded_preorder < subtree_end)
    in_subtree[:, -1] = True
    in_core = in_subtree == (2 * (subtree_end - subtree_start) > n_atoms)
    cores = np.stack([(c * in_core).sum(1) for c in (codes, _mix64(codes))], 1)
    substituents = (codes * ~in_core).sum(1).view(np.int64).tolist()
    return {
        (core.tobytes(), substituent, n_core)
        for core, substituent, n_core in zip(
            cores, substituents, (in_core.sum(1) - 1).tolist()
        )
        if n_core >= MIN_CORE_RATIO * (n_atoms - n_core)
    }


def enumerate_cuts(molecules: DataFrame) -> DataFrame:
    """Return each compound's distinct cuts as ``core``, ``substituent`` and ``n_core``.

    Two fragments share a key if their atoms have the same multiset of circular codes.
    """

    def fragment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MOLECULES_PER_BATCH):
                records = zip(
                    *batch.slice(start, _MOLECULES_PER_BATCH).to_pydict().values()
                )
                cuts = [
                    (compound_id, *c)
                    for compound_id, *graph in records
                    for c in _enumerate_molecule_cuts(*graph)
                ]
                rows = pa.array(cuts, pa.struct(_CUTS_SCHEMA))
                yield pa.RecordBatch.from_struct_array(rows)

    atom_codes = """concat(
        transform(graph, a -> xxhash64(a.element, a.charge, size(a.neighbours))),
        array_repeat(xxhash64('*', 0, 1), 2)) AS kinds"""
    return (
        main_pieces(molecules)
        .where(f"size(graph) > {MIN_CORE_RATIO}")
        .selectExpr("compound_id", atom_codes, "graph.neighbours", "graph.orders")
        .mapInArrow(fragment_batches, from_arrow_schema(_CUTS_SCHEMA))
    )


def find_matched_pairs(molecules: DataFrame) -> DataFrame:
    """Return matched pairs (``compound_a`` < ``compound_b``) with their largest ``n_core``.

    Distinct substituents are paired first and then joined to their compounds, so the
    join never pairs up identical cuts from duplicate structures, which are not matches.
    """
    cuts = materialise(enumerate_cuts(molecules))
    distinct_cuts = materialise(cuts.drop("compound_id").distinct())
    other_cuts = distinct_cuts.selectExpr("core", "substituent AS other")
    pairs = tiled_join(distinct_cuts, other_cuts, ["core"]).where("substituent < other")
    for side in ("substituent", "other"):
        side_compounds = cuts.selectExpr(
            "core", f"substituent AS {side}", f"compound_id AS {side}_id"
        )
        pairs = tiled_join(materialise(pairs), side_compounds, ["core", side])
    return (
        pairs.where("substituent_id != other_id")
        .groupBy(
            expr("least(substituent_id, other_id) AS compound_a"),
            expr("greatest(substituent_id, other_id) AS compound_b"),
        )
        .agg(expr("max(n_core) AS n_core"))
    )


def with_potency_shift(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``n_assays`` and ``mean_shift`` over assays with a ``p_median`` for both compounds.

    Each pair is joined on its compound with fewer assays first, which limits the join
    fan-out from heavily tested control compounds.
    """
    potencies = materialise(
        labels.select("compound_id", "assay_id", "p_median").dropna()
    )
    assay_counts = materialise(potencies.groupBy("compound_id").count())
    pairs = materialise(pairs)
    ordered_pairs = materialise(
        pairs.join(assay_counts.toDF("compound_a", "n_a"), "compound_a")
        .join(assay_counts.toDF("compound_b", "n_b"), "compound_b")
        .selectExpr(
            *_PAIR_KEYS,
            "if(n_a <= n_b, compound_a, compound_b) AS compound_id",
            "if(n_a <= n_b, compound_b, compound_a) AS partner",
        )
    )
    shift_expr = "avg(if(partner = compound_b, 1, -1) * (partners_potency - p_median))"
    shifts = (
        tiled_join(ordered_pairs, potencies, ["compound_id"])
        .join(
            potencies.toDF("partner", "assay_id", "partners_potency"),
            ["partner", "assay_id"],
        )
        .groupBy(_PAIR_KEYS)
        .agg(expr("count(*) AS n_assays"), expr(f"{shift_expr} AS shift"))
    )
    return pairs.join(shifts, _PAIR_KEYS, "left").selectExpr(
        *pairs.columns,
        "coalesce(n_assays, 0) AS n_assays",
        "if(abs(shift) <= 1e-9, 0D, shift) AS mean_shift",
    )
