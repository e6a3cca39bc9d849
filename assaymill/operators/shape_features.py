"""Example plugins and their registry, with three of them in the ``shape`` group."""

from collections import Counter
from math import sqrt

from assaymill.operators.plugins import Molecule, PluginRegistry


def _distances(molecule: Molecule, source: int, without: int | None = None) -> dict:
    """Return BFS distances from ``source``, excluding its bond to atom ``without``."""
    distances, queue = {source: 0}, [source]
    for atom in queue:
        for neighbour in molecule.neighbours[atom]:
            if neighbour not in distances and (atom, neighbour) != (source, without):
                distances[neighbour] = distances[atom] + 1
                queue.append(neighbour)
    return distances


def _bonds(molecule: Molecule) -> list[tuple[int, int]]:
    adjacency = enumerate(molecule.neighbours)
    return [(a, b) for a, neighbours in adjacency for b in neighbours if a < b]


def path_sum(molecule: Molecule) -> float:
    """Compute the Wiener index: the sum of distances between all atom pairs."""
    n_atoms, total = len(molecule.elements), 0
    if not n_atoms:
        raise ValueError("the molecule has no heavy atoms")
    for source in range(n_atoms):
        distances = _distances(molecule, source)
        if len(distances) < n_atoms:
            raise ValueError("the molecule is in several pieces")
        total += sum(distances.values())
    return total / 2


def branching(molecule: Molecule) -> float:
    """Compute the Randic index: the sum of 1 / sqrt(deg(a) * deg(b)) over all bonds."""
    adjacency = molecule.neighbours
    return sum(
        1 / sqrt(len(adjacency[a]) * len(adjacency[b])) for a, b in _bonds(molecule)
    )


def rings(molecule: Molecule) -> set[int]:
    """Return the distinct sizes of the smallest ring containing each bond."""
    path_lengths = (
        _distances(molecule, a, without=b).get(b) for a, b in _bonds(molecule)
    )
    return {length + 1 for length in path_lengths if length}


def elements(molecule: Molecule) -> Counter:
    """Count the atoms of each element."""
    return Counter(molecule.elements)


REGISTRY = PluginRegistry()
REGISTRY.register("rings", rings, kind="bits", group="shape")
REGISTRY.register("elements", elements, kind="counts", group="shape")
REGISTRY.register("path_sum", path_sum, group="shape")
REGISTRY.register("branching", branching)
