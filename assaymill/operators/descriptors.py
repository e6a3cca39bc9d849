"""Molecular descriptors, both built-in and computed by an external tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, expr, size

from assaymill.functions import graph, search
from assaymill.functions.arrays import with_columns_evaluated_once
from assaymill.operators.skew import top_k

DESCRIPTOR_FEATURES = ("dense", "sparse")

# Standard atomic weights, ordered by atomic number. Elements without a standard weight
# use the mass number of a long-lived isotope.
_PERIODIC_TABLE = """
    H 1.008, He 4.0026, Li 6.94, Be 9.0122, B 10.81, C 12.011, N 14.007,
    O 15.999, F 18.998, Ne 20.180, Na 22.990, Mg 24.305, Al 26.982, Si 28.085,
    P 30.974, S 32.06, Cl 35.45, Ar 39.95, K 39.098, Ca 40.078, Sc 44.956,
    Ti 47.867, V 50.942, Cr 51.996, Mn 54.938, Fe 55.845, Co 58.933, Ni 58.693,
    Cu 63.546, Zn 65.38, Ga 69.723, Ge 72.630, As 74.922, Se 78.971, Br 79.904,
    Kr 83.798, Rb 85.468, Sr 87.62, Y 88.906, Zr 91.224, Nb 92.906, Mo 95.95,
    Tc 97, Ru 101.07, Rh 102.91, Pd 106.42, Ag 107.87, Cd 112.41, In 114.82,
    Sn 118.71, Sb 121.76, Te 127.60, I 126.90, Xe 131.29, Cs 132.91, Ba 137.33,
    La 138.91, Ce 140.12, Pr 140.91, Nd 144.24, Pm 145, Sm 150.36, Eu 151.96,
    Gd 157.25, Tb 158.93, Dy 162.50, Ho 164.93, Er 167.26, Tm 168.93, Yb 173.05,
    Lu 174.97, Hf 178.49, Ta 180.95, W 183.84, Re 186.21, Os 190.23, Ir 192.22,
    Pt 195.08, Au 196.97, Hg 200.59, Tl 204.38, Pb 207.2, Bi 208.98, Po 209,
    At 210, Rn 222, Fr 223, Ra 226, Ac 227, Th 232.04, Pa 231.04,
    U 238.03, Np 237, Pu 244, Am 243, Cm 247, Bk 247, Cf 251,
    Es 252, Fm 257, Md 258, No 259, Lr 262, Rf 267, Db 268,
    Sg 269, Bh 270, Hs 269, Mt 277, Ds 281, Rg 282, Cn 285,
    Nh 286, Fl 290, Mc 290, Lv 293, Ts 294, Og 294
"""
ATOMIC_WEIGHTS = {
    symbol: float(mass) for symbol, mass in map(str.split, _PERIODIC_TABLE.split(","))
}


def latest_descriptors(descriptors: DataFrame) -> DataFrame:
    """Return each compound's latest row, breaking ties by highest ``descriptor_id``."""
    newest_first = [desc("computed_at"), desc("descriptor_id")]
    return top_k(descriptors, ["compound_id"], newest_first, 1).drop("rank_no")


def _count_where_sql(items: str, condition: str) -> str:
    return f"size(filter({items}, (x, k) -> {condition}))"


def _total(items: str, term: str) -> str:
    return f"aggregate({items}, 0D, (total, x) -> total + {term})"


def molecular_descriptors(molecules: DataFrame) -> DataFrame:
    """Compute counts and topological indices from each compound's heavy-atom graph.

    A bond is rotatable if it is single, acyclic and non-terminal. The mass excludes
    hydrogens and is null if any element symbol is unknown. The Zagreb indices follow
    Gutman and Trinajstic (1972), and the Randic index follows Randic (1975).
    """
    topology = with_columns_evaluated_once(
        molecules,
        edges=search.edges("graph"),
        degrees=expr("transform(graph, atom -> size(atom.neighbours))"),
        types=graph.atom_types("graph"),
        n_pieces=size(array_distinct(search.component_labels("graph.neighbours"))),
    )
    topology = with_columns_evaluated_once(
        topology, rings=search.ring_sizes("graph.neighbours", "edges")
    )
    weights_sql = ", ".join(
        f"'{symbol}', {mass}D" for symbol, mass in ATOMIC_WEIGHTS.items()
    )
    degree_product = "degrees[x.a] * degrees[x.b]"
    is_rotatable = """x.bond_order = 1 AND rings[k] IS NULL
        AND degrees[x.a] > 1 AND degrees[x.b] > 1"""
    descriptors = {
        "n_heavy_atoms": "size(graph)",
        "n_heteroatoms": _count_where_sql("graph", "x.element != 'C'"),
        "heavy_atom_mass": _total("graph", f"map({weights_sql})[x.element]"),
        "n_donors": _count_where_sql("types", "contains(x, 'D')"),
        "n_acceptors": _count_where_sql("types", "contains(x, 'A')"),
        "n_pieces": "n_pieces",
        "n_rings": "size(edges) - size(graph) + n_pieces",
        "largest_ring": "array_max(rings)",
        "n_aromatic_bonds": _count_where_sql("edges", "x.bond_order = 4"),
        "n_rotatable_bonds": _count_where_sql("edges", is_rotatable),
        "zagreb_1": f"bigint({_total('degrees', 'x * x')})",
        "zagreb_2": f"bigint({_total('edges', degree_product)})",
        "randic": _total("edges", f"1 / sqrt({degree_product})"),
    }
    columns = [f"{sql} AS {name}" for name, sql in descriptors.items()]
    return topology.selectExpr("compound_id", *columns)
