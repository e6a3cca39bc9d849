"""Count simple paths in a batch of graphs, vectorized over paths of equal length."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Symbols for bond orders 1 to 4.
BOND_SYMBOLS = "-=#:"

# Maximum number of graphs per batch and of candidate path extensions per chunk.
_GRAPHS = 512
_MOVES = 1 << 20


class PathCounts(NamedTuple):
    """Path counts by ``graph`` (ascending) and ``code`` (an index into ``codes``)."""

    n_graphs: int
    codes: pa.Array
    graph: np.ndarray
    code: np.ndarray
    n_paths: np.ndarray

    def n_bonds(self) -> np.ndarray:
        """Return each entry's path length in bonds."""
        bond_counts = [
            pc.count_substring(self.codes, symbol).to_numpy() for symbol in BOND_SYMBOLS
        ]
        return sum(bond_counts)[self.code]

    def lists(self, graph: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per graph; ``graph`` must be ascending."""
        offsets = np.searchsorted(graph, np.arange(self.n_graphs + 1))
        return pa.ListArray.from_arrays(offsets, values)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + sizes - np.cumsum(sizes))[range_idx],
    )


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _enumerate_paths(graphs: pa.Array, max_bonds: int) -> Iterator[tuple]:
    """Yield chunks of paths as (graph indices, code indices, code dictionary).

    Paths are dictionary-encoded, so strings are only built for a chunk's distinct
    sequences of elements and bonds.
    """
    n_atoms = graphs.value_lengths().fill_null(0).to_numpy()
    graph_idx = np.repeat(np.arange(len(graphs)), n_atoms)
    elements, neighbours, orders = map(
        graphs.flatten().field, ("element", "neighbours", "orders")
    )
    element_idx, symbols = _dictionary_encode(elements.cast(pa.string()))
    degree = neighbours.value_lengths().to_numpy()
    arc_offsets = np.cumsum(degree) - degree
    atom_offsets = np.cumsum(n_atoms) - n_atoms
    arc_heads = neighbours.flatten().to_numpy() + np.repeat(
        atom_offsets[graph_idx], degree
    )
    arc_labels = (
        element_idx[arc_heads] * len(BOND_SYMBOLS) + orders.flatten().to_numpy() - 1
    )
    n_labels = len(symbols) * len(BOND_SYMBOLS)
    chunk_size = _MOVES // degree.max(initial=1) + 1

    def extend_paths(
        path_atoms: list,
        code_idx: np.ndarray,
        forward_codes: pa.Array,
        reverse_codes: pa.Array,
    ):
        is_canonical = path_atoms[0] <= path_atoms[-1]
        yield graph_idx[path_atoms[0][is_canonical]], code_idx[
            is_canonical
        ], pc.min_element_wise(forward_codes, reverse_codes)
        if len(path_atoms) > max_bonds:
            return
        for start in range(0, len(code_idx), chunk_size):
            last_atom = path_atoms[-1][start : start + chunk_size]
            path_idx, arc_idx = expand_ranges(arc_offsets[last_atom], degree[last_atom])
            path_idx, next_atom = path_idx + start, arc_heads[arc_idx]
            first_atom = path_atoms[0][path_idx]
            is_valid = (
                next_atom > first_atom
                if len(path_atoms) == max_bonds
                else next_atom != first_atom
            )
            for visited in path_atoms[1:]:
                is_valid &= next_atom != visited[path_idx]
            path_idx, arc_idx = path_idx[is_valid], arc_idx[is_valid]
            next_code_idx, unique_keys = _dictionary_encode(
                pa.array(code_idx[path_idx] * n_labels + arc_labels[arc_idx])
            )
            prefix_idx, label = np.divmod(unique_keys.to_numpy(), n_labels)
            bond_symbol = pa.array(list(BOND_SYMBOLS)).take(label % len(BOND_SYMBOLS))
            atom_symbol = symbols.take(label // len(BOND_SYMBOLS))
            yield from extend_paths(
                [*(visited[path_idx] for visited in path_atoms), arc_heads[arc_idx]],
                next_code_idx,
                pc.binary_join_element_wise(
                    forward_codes.take(prefix_idx), bond_symbol, atom_symbol, ""
                ),
                pc.binary_join_element_wise(
                    atom_symbol, bond_symbol, reverse_codes.take(prefix_idx), ""
                ),
            )

    return extend_paths([np.arange(len(graph_idx))], element_idx, symbols, symbols)


def iter_path_counts(graphs: pa.Array, max_bonds: int) -> Iterator[PathCounts]:
    """Yield counts of paths with up to ``max_bonds`` bonds for each batch of graphs."""
    for start in range(0, max(len(graphs), 1), _GRAPHS):
        batch = graphs.slice(start, _GRAPHS)
        code_chunks = []
        partial_counts = []
        code_offset = 0
        for graph_idx, code_idx, codes in _enumerate_paths(batch, max_bonds):
            keys = (graph_idx << 32) + code_offset + code_idx
            partial_counts.append(np.unique(keys, return_counts=True))
            code_chunks.append(codes)
            code_offset += len(codes)
        keys, counts = np.concatenate(partial_counts, axis=1)
        code_remap, codes = _dictionary_encode(pa.concat_arrays(code_chunks))
        graph_idx, code_idx = np.divmod(keys, 1 << 32)
        keys, entry_idx = np.unique(
            (graph_idx << 32) + code_remap[code_idx], return_inverse=True
        )
        n_paths = np.bincount(entry_idx, counts).astype(np.int64)
        yield PathCounts(len(batch), codes, *np.divmod(keys, 1 << 32), n_paths)


def count_paths(graph: str, max_bonds: int) -> Column:
    """Return each distinct ``path_code`` with its ``n_bonds`` and ``n_paths``."""

    def build_entries(counts: PathCounts) -> pa.Array:
        fields = [counts.codes.take(counts.code), counts.n_bonds(), counts.n_paths]
        rows = pa.StructArray.from_arrays(fields, ["path_code", "n_bonds", "n_paths"])
        return counts.lists(counts.graph, rows)

    def count_batch(graphs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [build_entries(c) for c in iter_path_counts(graphs, max_bonds)]
        )

    return_type = "array<struct<path_code: string, n_bonds: int, n_paths: bigint>>"
    return arrow_udf(count_batch, return_type)(graph)
