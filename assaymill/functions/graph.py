"""Column expressions for molecular graphs.

A graph is an array with one struct per atom: ``atom_no`` (1-based position in the
record), ``element``, ``charge``, ``neighbours`` (0-based indices into this array) and
``orders`` (the bond order for each neighbour). The file format limits a molecule to 999
atoms, so a graph always fits in one row and can be traversed without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from assaymill.functions.arrays import let_sql

# Pharmacophore types: acceptor, donor, lipophilic, negative and positive.
ATOM_TYPES = "ADLNP"


def _induced_subgraph(atoms: str, bonds: str, atom_nos: str) -> Column:
    """Build the subgraph induced by ``atom_nos``, which must be in ascending order."""
    # Most atoms keep their original position, so check it first to avoid a linear scan.
    index_of = f"""transform(sequence(0, size({atoms})), no -> -1 + if(
        get(members, no - 1) <=> no, no, int(array_position(members, no))))"""
    induced_bonds = f"""filter({bonds},
        bond -> index_of[bond.atom_a] >= 0 AND index_of[bond.atom_b] >= 0)"""

    # Encode each bond as two directed arcs with the decimal digits TTTHHHO (tail, head,
    # order). With a sentinel TTT0000 per atom, a single integer sort groups each atom's
    # arcs between its own sentinel and the next.
    def encode_arcs(tail: str, head: str) -> str:
        return f"""transform(inside, bond -> index_of[bond.{tail}] * 10000
            + index_of[bond.{head}] * 10 + bond.bond_order)"""

    sorted_arcs = f"""sort_array(concat(
        sequence(0, size(members) * 10000, 10000),
        {encode_arcs("atom_a", "atom_b")},
        {encode_arcs("atom_b", "atom_a")}))"""
    offsets = "array_repeat(markers[i] + 1, markers[i + 1] - markers[i] - 1)"
    nodes = f"""transform(members, (no, i) -> named_struct(
        'atom_no', no,
        'element', {atoms}[no - 1].element,
        'charge', {atoms}[no - 1].charge,
        'neighbours', transform({offsets}, (at, k) -> int(arcs[at + k] % 10000 div 10)),
        'orders', transform({offsets}, (at, k) -> arcs[at + k] % 10)))"""
    return expr(
        let_sql(
            nodes,
            members=atom_nos,
            index_of=index_of,
            inside=induced_bonds,
            arcs=sorted_arcs,
            markers="filter(sequence(0, size(arcs) - 1), k -> arcs[k] % 10 = 0)",
        )
    )


def heavy_atom_graph(atoms: str, bonds: str) -> Column:
    """Build the graph of non-hydrogen atoms and the bonds between them."""
    atom_nos = f"transform({atoms}, (atom, k) -> if(atom.element = 'H', 0, k + 1))"
    return _induced_subgraph(atoms, bonds, f"filter({atom_nos}, k -> k > 0)")


def scaffold_graph(graph: str) -> Column:
    """Extract the scaffold by repeatedly pruning atoms with fewer than two bonds."""
    prune_step = let_sql(
        "named_struct('alive', still, 'settled', still = state.alive)",
        still=f"""transform({graph}, (atom, k) -> state.alive[k]
            AND size(filter(atom.neighbours, n -> state.alive[n])) > 1)""",
    )
    scaffold_mask = f"""aggregate(
        {graph}.atom_no,
        named_struct('alive', array_repeat(true, size({graph})), 'settled', false),
        (state, unused) -> if(state.settled, state, {prune_step}),
        state -> state.alive)"""
    return subgraph(graph, scaffold_mask)


def subgraph(graph: str, atom_mask: str) -> Column:
    """Return the subgraph of atoms selected by the boolean array ``atom_mask``."""
    nodes = f"""transform(filter({graph}, (atom, k) -> alive[k]), atom -> named_struct(
        'atom_no', atom.atom_no,
        'element', atom.element,
        'charge', atom.charge,
        'neighbours', transform(
            filter(atom.neighbours, n -> alive[n]),
            n -> int(array_position(members, n)) - 1),
        'orders', filter(atom.orders, (o, k) -> alive[atom.neighbours[k]])))"""
    atom_indices = "filter(transform(alive, (unused, k) -> k), k -> alive[k])"
    return expr(let_sql(nodes, alive=atom_mask, members=atom_indices))


def _bond_order_sum_sql(atom: str) -> str:
    return f"aggregate({atom}.orders, 0D, (total, o) -> total + if(o = 4, 1.5D, o))"


def bond_sum(atom: str) -> Column:
    """Sum an atom's bond orders, counting each aromatic bond as 1.5."""
    return expr(_bond_order_sum_sql(atom))


def atom_types(graph: str) -> Column:
    """Return each atom's pharmacophore type letters, in ``ATOM_TYPES`` order."""
    return expr(f"""transform({graph}, atom -> concat(
            CASE
                WHEN atom.element = 'C' THEN
                    if(forall(atom.neighbours, n -> {graph}[n].element = 'C'), 'L', '')
                WHEN atom.element = 'O' THEN
                    if(atom.charge = 0 AND {_bond_order_sum_sql("atom")} < 2, 'AD', 'A')
                WHEN atom.element = 'N' AND atom.charge <= 0 THEN
                    if(atom.charge = 0 AND {_bond_order_sum_sql("atom")} < 3, 'D', 'A')
                WHEN atom.element IN ('Cl', 'Br', 'I') THEN 'L'
                ELSE ''
            END,
            CASE WHEN atom.charge < 0 THEN 'N' WHEN atom.charge > 0 THEN 'P' ELSE '' END
        ))""")
