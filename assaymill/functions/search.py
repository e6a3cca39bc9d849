"""Per-molecule breadth-first search for distances, rings and connected components.

``adjacency`` is always a graph's ``neighbours`` field. Searches run in batches of 64:
each atom has a bitmask of the searches that have reached it, and each step ORs in its
neighbours' bitmasks. Search ``k`` uses bit ``k % 64`` of batch ``k // 64``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from assaymill.functions.arrays import let_sql


def batch_indices_sql(items: str) -> str:
    """Return SQL for the batch indices needed to run a search from every item."""
    return f"sequence(0, int((size({items}) - 1) div 64))"


def initial_bitmasks_sql(items: str, batch: str) -> str:
    """Return SQL for each item's single-bit mask, or 0 for items outside ``batch``."""
    bitmask = f"if(k div 64 = {batch}, shiftleft(1L, k % 64), 0L)"
    return f"transform({items}, (unused, k) -> {bitmask})"


def _bfs_step_sql(adjacency: str, bitmasks: str) -> str:
    return f"""zip_with({adjacency}, {bitmasks},
        (around, own) -> aggregate(around, own, (word, n) -> word | {bitmasks}[n]))"""


def reachability_sql(adjacency: str, batch: str, max_distance: int) -> str:
    """Return SQL for the reachability bitmasks at distances 0 to ``max_distance``.

    ``reach[d][atom]`` marks the batch's atoms within ``d`` bonds of ``atom``.
    """
    next_level = let_sql(
        _bfs_step_sql(adjacency, "inner"), inner="levels[distance - 1]"
    )
    return f"""aggregate(
        sequence(1, {int(max_distance)}),
        array({initial_bitmasks_sql(adjacency, batch)}),
        (levels, distance) -> array_append(levels, {next_level}))"""


def edges(graph: str) -> Column:
    """Return one edge per bond, with endpoint indices ``a < b`` and the bond order."""
    return expr(f"""flatten(transform({graph}, (atom, k) -> filter(
            zip_with(atom.neighbours, atom.orders,
                (n, o) -> named_struct('a', k, 'b', n, 'bond_order', o)),
            edge -> edge.a < edge.b)))""")


def ring_sizes(adjacency: str, edges: str) -> Column:
    """Return the length of the shortest cycle through each edge, or null if none.

    Each edge's search starts from the neighbours of ``a`` other than ``b`` and never
    visits ``a``. The smallest ring is found when the search first reaches ``b``.
    """
    blocked_mask = """aggregate(around, 0L, (word, n) ->
        word | coalesce(try_element_at(bit_of, k * 1000 + n), 0L))"""
    initial_mask = """aggregate(around, 0L, (word, n) ->
        word | (barred[n] & ~coalesce(try_element_at(bit_of, n * 1000 + k), 0L)))"""
    next_state = let_sql(
        """named_struct(
            'words', further,
            'sizes', transform(state.sizes, (known, e) -> coalesce(
                known, if(getbit(state.words[goals[e]], e) = 1, length, NULL))),
            'settled', further = state.words)""",
        further=f"zip_with({_bfs_step_sql('links', 'state.words')}, barred, (w, b) -> w & ~b)",
    )
    batch_ring_sizes = let_sql(
        f"""aggregate(
            sequence(2, size(links) + 1),
            named_struct(
                'words', transform(links, (around, k) -> {initial_mask}),
                'sizes', array_repeat(int(NULL), size(goals)),
                'settled', false),
            (state, length) -> if(state.settled, state, {next_state}),
            state -> state.sizes)""",
        chosen=f"slice({edges}, batch * 64 + 1, 64)",
        goals="chosen.b",
        bit_of="""map_from_entries(transform(chosen,
            (edge, e) -> struct(edge.a * 1000 + edge.b, shiftleft(1L, e))))""",
        barred=f"transform(links, (around, k) -> {blocked_mask})",
    )
    all_ring_sizes = (
        f"flatten(transform({batch_indices_sql(edges)}, batch -> {batch_ring_sizes}))"
    )
    return expr(let_sql(all_ring_sizes, links=adjacency))


def component_labels(adjacency: str) -> Column:
    """Label each atom with the smallest atom index in its connected component."""
    propagation_step = let_sql(
        "named_struct('labels', lower, 'settled', lower = state.labels)",
        lower="""zip_with(links, state.labels, (around, own) -> aggregate(
            around, state.labels[own], (low, n) -> least(low, state.labels[n])))""",
    )
    converged_labels = f"""aggregate(
        links,
        named_struct('labels', transform(links, (unused, k) -> k), 'settled', false),
        (state, unused) -> if(state.settled, state, {propagation_step}),
        state -> state.labels)"""
    return expr(let_sql(converged_labels, links=adjacency))
