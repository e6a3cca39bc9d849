"""Compute path fingerprint bits per row, using key patterns or hashing."""

from collections.abc import Callable, Mapping, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, Row
from pyspark.sql.functions import arrow_udf

from assaymill.functions.path_tally import (
    BOND_SYMBOLS,
    PathCounts,
    expand_ranges,
    iter_path_counts,
)

# Regex for an element symbol.
ELEMENT = "[A-Z][a-z]{0,2}"

# Maps path counts to parallel arrays of graph indices and set bits, in any order.
BitRule = Callable[[PathCounts], tuple[np.ndarray, np.ndarray]]


def make_keyed_bit_rule(patterns: Sequence[Row]) -> BitRule:
    """Build a rule setting each pattern's ``key_bit`` at ``min_count`` or more matches."""
    rows = [pattern for pattern in patterns if pattern.key_bit is not None]
    rows.sort(key=lambda pattern: pattern.path_code)
    codes = pa.array([row.path_code for row in rows], pa.string())
    min_counts = np.array([row.min_count for row in rows])
    bits = np.array([row.key_bit for row in rows], np.int64)
    n_patterns = np.bincount(
        pc.index_in(codes, codes).to_numpy(), minlength=len(rows) + 1
    )

    def rule(counts: PathCounts) -> tuple[np.ndarray, np.ndarray]:
        starts = pc.index_in(counts.codes, codes).fill_null(len(codes)).to_numpy()
        entry_idx, pattern_idx = expand_ranges(
            starts[counts.code], n_patterns[starts][counts.code]
        )
        is_match = counts.n_paths[entry_idx] >= min_counts[pattern_idx]
        return counts.graph[entry_idx[is_match]], bits[pattern_idx[is_match]]

    return rule


def make_hashed_bit_rule(max_bonds: int, n_bits: int) -> BitRule:
    """Build a rule that hashes paths of 1 to ``max_bonds`` bonds to bit indices."""

    def rule(counts: PathCounts) -> tuple[np.ndarray, np.ndarray]:
        codes = counts.codes.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(md5(code, usedforsecurity=False).digest() for code in codes)
        bits = np.frombuffer(digests, ">u4")[::4].astype(np.int64) % n_bits
        n_bonds = counts.n_bonds()
        in_range = (n_bonds >= 1) & (n_bonds <= max_bonds)
        return counts.graph[in_range], bits[counts.code[in_range]]

    if n_bits < 1:
        raise ValueError("a fingerprint needs at least one bit")
    return rule


def _build_bit_lists(counts: PathCounts, rule: BitRule) -> pa.Array:
    graph_idx, bits = rule(counts)
    keys = np.sort((graph_idx << 32) + bits + (1 << 31))
    graph_idx, bits = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 1 << 32)
    return counts.lists(graph_idx, pa.array(bits - (1 << 31), pa.int32()))


def path_bits(graph: str, rules: Mapping[str, BitRule], max_bonds: int) -> Column:
    """Return a struct of each rule's sorted, distinct bits, using one traversal."""

    def compute_bits(graphs: pa.Array) -> pa.Array:
        chunks = [
            [_build_bit_lists(counts, rule) for rule in rules.values()]
            for counts in iter_path_counts(graphs, max_bonds)
        ]
        columns = [pa.concat_arrays(bit_lists) for bit_lists in zip(*chunks)]
        return pa.StructArray.from_arrays(columns, list(rules))

    return arrow_udf(compute_bits, ", ".join(f"{name} array<int>" for name in rules))(
        graph
    )


def matched_keys(graph: str, patterns: Sequence[Row]) -> Column:
    """Return each matched ``key_set`` and ``key_bit`` with its ``n_patterns`` count."""
    key_ids, indexed_patterns = {}, []
    for row in patterns:
        key_id = key_ids.setdefault((row.key_set, row.key_bit), len(key_ids))
        indexed_patterns.append(Row(**row.asDict() | {"key_bit": key_id}))
    key_type = pa.struct({"key_set": pa.string(), "key_bit": pa.int32()})
    keys = pa.array(list(key_ids), key_type)
    rule = make_keyed_bit_rule(indexed_patterns)
    max_bonds = max(
        (sum(map(row.path_code.count, BOND_SYMBOLS)) for row in patterns), default=0
    )

    def build_entries(counts: PathCounts) -> pa.Array:
        graph_idx, key_idx = rule(counts)
        packed_keys, n_patterns = np.unique(
            (graph_idx << 32) + key_idx, return_counts=True
        )
        graph_idx, key_idx = np.divmod(packed_keys, 1 << 32)
        fields = [*keys.take(key_idx).flatten(), n_patterns.astype(np.int32)]
        rows = pa.StructArray.from_arrays(fields, ["key_set", "key_bit", "n_patterns"])
        return counts.lists(graph_idx, rows)

    def match_keys(graphs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [build_entries(counts) for counts in iter_path_counts(graphs, max_bonds)]
        )

    return_type = "array<struct<key_set: string, key_bit: int, n_patterns: int>>"
    return arrow_udf(match_keys, return_type)(graph)
