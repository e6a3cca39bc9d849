"""Tests for matched molecular pairs against a brute-force comparison of all cuts."""

from assaymill.operators import matched_pairs
from tests import brute_force
from tests.builders import Drawing, chain, molecules, random_drawing, ring, rows


def test_finds_all_pairs_and_enumerates_cuts_without_shuffle(spark):
    cores = [random_drawing(seed, 14) for seed in range(4)]
    structures = {"lone": chain("C"), "hydrogen": chain("H"), "ring": ring("CCC")}
    for n, core in enumerate([*cores, ring("CCNCCO"), chain("CC"), chain("C" * 12)]):
        for k, element in enumerate("NOF"):
            bond = (1 + k // 2, len(core.atoms) + 1, 1)
            substituted = Drawing([*core.atoms, (element, 0)], [*core.bonds, bond])
            structures[f"C{n}{element}"] = substituted.redrawn(k)
    molecules_df = molecules(spark, structures)
    graphs = {
        name: brute_force.Graph(structure) for name, structure in structures.items()
    }
    expected = [(*pair, n) for pair, n in brute_force.matched_pairs(graphs).items()]
    assert (
        rows(matched_pairs.find_matched_pairs(molecules_df)) == sorted(expected) != []
    )
    plan = (
        matched_pairs.enumerate_cuts(molecules_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "md5" not in plan and "Exchange" not in plan
