"""Brute-force reference implementations for checking job results."""

import gzip
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from hashlib import md5
from itertools import combinations, product
from math import exp, log

from tests.builders import Drawing

TYPE_PAIRS = "AA AD AL AN AP DD DL DN DP LL LN LP NN NP PP".split()


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()[:16]


def fold_codes(codes: Iterable[str], width: int = 2048) -> list[int]:
    return sorted({int(code[:8], 16) % width for code in codes})


class Graph:
    """A molecule's heavy-atom graph, optionally restricted to given atom indices."""

    def __init__(self, drawing: Drawing, atom_indices: set[int] | None = None):
        self.drawing = drawing
        self.atoms = {
            index: atom
            for index, atom in enumerate(drawing.atoms, 1)
            if atom[0] != "H" and (atom_indices is None or index in atom_indices)
        }
        self.bonds = {
            (min(a, b), max(a, b)): order
            for a, b, order in drawing.bonds
            if a in self.atoms and b in self.atoms
        }
        self.around: dict[int, dict[int, int]] = {index: {} for index in self.atoms}
        for (a, b), order in self.bonds.items():
            self.around[a][b] = self.around[b][a] = order

    def distances(self, source: int, without: tuple = ()) -> dict[int, int]:
        distances, queue = {source: 0}, [source]
        for atom in queue:
            for neighbour in self.around[atom]:
                if neighbour not in distances and (atom, neighbour) != without:
                    distances[neighbour] = distances[atom] + 1
                    queue.append(neighbour)
        return distances

    def close_pairs(self) -> dict[tuple[int, int], int]:
        return {
            (a, b): distance
            for a in self.atoms
            for b, distance in self.distances(a).items()
            if a < b and distance <= 10
        }

    def ring_size(self, a: int, b: int) -> int | None:
        alt_path_length = self.distances(a, without=(a, b)).get(b)
        return alt_path_length and alt_path_length + 1

    def pieces(self) -> list[tuple[int, ...]]:
        return sorted({tuple(sorted(self.distances(atom))) for atom in self.atoms})

    def main_piece(self) -> "Graph":
        return Graph(self.drawing, set(max(self.pieces(), key=len, default=())))

    def side(self, atom: int, neighbour: int) -> tuple[str, ...]:
        """Cut the bond and return the sorted codes of ``atom``'s ``*``-capped fragment."""
        atoms = list(self.drawing.atoms)
        atoms[neighbour - 1] = ("*", 0)
        fragment_atoms = {neighbour, *self.distances(atom, without=(atom, neighbour))}
        fragment = Graph(Drawing(atoms, self.drawing.bonds), fragment_atoms)
        return tuple(sorted(fragment.codes(3).values()))

    def contains(self, query: "Graph") -> bool:
        search_order = list(query.distances(min(query.atoms)))

        def can_extend(mapping: dict[int, int]) -> bool:
            if len(mapping) == len(search_order):
                return True
            atom = search_order[len(mapping)]
            bonds = {
                mapping[n]: o for n, o in query.around[atom].items() if n in mapping
            }
            return any(
                can_extend(mapping | {atom: candidate})
                for candidate in self.atoms.keys() - mapping.values()
                if self.atoms[candidate][0] == query.atoms[atom][0]
                and bonds.items() <= self.around[candidate].items()
            )

        return can_extend({})

    def scaffold(self) -> "Graph":
        non_terminal = {
            atom for atom, neighbours in self.around.items() if len(neighbours) > 1
        }
        if non_terminal == set(self.atoms):
            return self
        return Graph(self.drawing, non_terminal).scaffold()

    def bond_sum(self, atom: int) -> float:
        return sum(1.5 if order == 4 else order for order in self.around[atom].values())

    def types(self, atom: int) -> str:
        element, charge = self.atoms[atom]
        is_donor = charge == 0 and self.bond_sum(atom) < {"O": 2, "N": 3}.get(
            element, 0
        )
        local_elements = {self.atoms[index][0] for index in (atom, *self.around[atom])}
        type_flags = {
            "A": element == "O" or element == "N" and not is_donor and charge <= 0,
            "D": is_donor,
            "L": element in ("Cl", "Br", "I") or local_elements == {"C"},
            "N": charge < 0,
            "P": charge > 0,
        }
        return "".join(atom_type for atom_type in type_flags if type_flags[atom_type])

    def codes(self, radius: int) -> dict[int, str]:
        if radius == 0:
            return {
                index: digest(f"{element},{charge},{len(self.around[index])}")
                for index, (element, charge) in self.atoms.items()
            }
        prev_codes, codes = self.codes(radius - 1), {}
        for atom, neighbours in self.around.items():
            parts = sorted(
                f"|{order}{prev_codes[n]}" for n, order in neighbours.items()
            )
            codes[atom] = digest(prev_codes[atom] + "".join(parts))
        return codes

    def code_counts(self, radius: int) -> Counter:
        return Counter(c for r in range(radius + 1) for c in self.codes(r).values())

    def _spelling(self, path: list[int]) -> str:
        bond_symbols = ["-=#:"[self.around[a][b] - 1] for a, b in zip(path, path[1:])]
        return "".join(self.atoms[a][0] + s for a, s in zip(path, [*bond_symbols, ""]))

    def path_counts(self, min_bonds: int = 0, max_bonds: int = 8) -> Counter:
        paths = [[atom] for atom in self.atoms]
        for path in paths:
            if len(path) <= max_bonds:
                paths += [[*path, n] for n in self.around[path[-1]] if n not in path]
        return Counter(
            min(self._spelling(path), self._spelling(path[::-1]))
            for path in paths
            if path[0] <= path[-1] and len(path) > min_bonds
        )

    def pair_histogram(self) -> list[int]:
        histogram = [0] * 150
        for (a, b), distance in self.close_pairs().items():
            for type_pair in product(self.types(a), self.types(b)):
                pair_index = TYPE_PAIRS.index("".join(sorted(type_pair)))
                histogram[10 * pair_index + distance - 1] += 1
        return histogram

    def pair_entropies(self) -> list[float]:
        def perplexity(counts: list[int]) -> float:
            probs = [n / sum(counts) for n in counts if n]
            return round(exp(-sum(p * log(p) for p in probs)), 6) if probs else 0.0

        histogram = self.pair_histogram()
        return [
            perplexity(histogram[start : start + 10]) for start in range(0, 150, 10)
        ]


def matched_pairs(graphs: Mapping[str, Graph]) -> dict[tuple[str, str], int]:
    """Map each molecule pair that differs by one substituent to its largest core size."""
    by_core: dict[tuple, set] = {}
    for name, graph in graphs.items():
        fragment = graph.main_piece()
        for (a, b), order in fragment.bonds.items():
            if order == 1 and not fragment.ring_size(a, b):
                substituent, core = sorted(
                    [fragment.side(a, b), fragment.side(b, a)], key=len
                )
                if len(core) - 1 >= 2 * (len(substituent) - 1):
                    by_core.setdefault(core, set()).add((name, substituent))
    return {
        (a, b): len(core) - 1
        for core in sorted(by_core, key=len)
        for (a, substituent_a), (b, substituent_b) in product(by_core[core], repeat=2)
        if a < b and substituent_a != substituent_b
    }


def tanimoto_similarity(a: set, b: set) -> Fraction:
    return Fraction(len(a & b), len(a | b) or 1)


def similar_pairs(sets: Mapping[str, set], threshold: Fraction) -> dict[tuple, float]:
    pairs = combinations(sorted(sets), 2)
    scores = {(a, b): tanimoto_similarity(sets[a], sets[b]) for a, b in pairs}
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def roc_auc(predictions: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC from the mean rank of the actives among (label, score) pairs."""
    counts = Counter((score, label) for label, score in predictions)
    u_statistic = n_active = n_inactive = 0
    for score in sorted({score for score, _ in counts}):
        u_statistic += counts[score, 1] * (n_inactive + counts[score, -1] / 2)
        n_active += counts[score, 1]
        n_inactive += counts[score, -1]
    return u_statistic / n_active / n_inactive


def unpack(path: str, data: bytes) -> tuple[str, int | None, list[str]]:
    """Return a delivered file's status, uncompressed size and records."""
    if not path.endswith((".sdf", ".sdf.gz")):
        return "skipped", None, []
    try:
        if path.endswith(".gz"):
            data = gzip.decompress(data or b"no member")
        lines = data.decode().replace("\r\n", "\n").removesuffix("\n").split("\n")
    except (EOFError, OSError, UnicodeDecodeError, zlib.error):
        return "unreadable", None, []
    records = [""]
    for line in lines:
        if line == "$$$$":
            records.append("")
        else:
            records[-1] += line + "\n"
    return "ok", len(data), [record for record in records if record.strip(" \t\r\n")]
