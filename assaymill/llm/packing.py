"""Pack token pieces into training sequences using best-two-fit bin packing.

The algorithm (Friesen and Langston, 1991) fills one sequence at a time with the longest
pieces that fit, then swaps its shortest piece for the two unpacked pieces that best fill
the resulting gap. It needs only a histogram of piece lengths, which has at most
``capacity`` entries for any corpus. A single global plan therefore covers all the data,
with no waste at partition boundaries, and pieces are assigned to slots by their rank
within each length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from assaymill.operators.skew import with_join_hint, with_running_total
from assaymill.scratch import materialise

_PLACEMENT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset"
)


def _fill_greedily(remaining: np.ndarray, capacity: int) -> Counter:
    lengths = np.flatnonzero(remaining)
    selected = Counter()
    gap = capacity
    while len(lengths := lengths[: np.searchsorted(lengths, gap, "right")]):
        longest, lengths = int(lengths[-1]), lengths[:-1]
        selected[longest] = min(int(remaining[longest]), gap // longest)
        gap -= longest * selected[longest]
    return selected


def _find_best_pair(remaining: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two lengths that best fill the gap, preferring balanced pairs on ties."""
    lengths = np.flatnonzero(remaining[:gap])
    shorter = lengths[2 * lengths <= gap][::-1]
    longer = lengths[np.searchsorted(lengths, gap - shorter, "right") - 1]
    totals = np.where(
        (shorter < longer) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return ()
    return int(shorter[totals.argmax()]), int(longer[totals.argmax()])


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern of piece lengths and how many consecutive sequences use it."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pattern = greedy = _fill_greedily(remaining, capacity)
        gap = capacity - sum(greedy.elements())
        shortest = min(greedy)
        unpacked = remaining.copy()
        unpacked[list(greedy)] -= list(greedy.values())
        pair = _find_best_pair(unpacked, gap + shortest)
        if sum(pair) > shortest:
            pattern = greedy - Counter([shortest]) + Counter(pair)
        # The pattern repeats while enough pieces remain for the greedy fill and the swap.
        required = greedy | pattern
        repeats = 1 + min(
            int(remaining[n] - required[n]) // pattern[n] for n in pattern
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map the rank ranges of each piece length to sequences and offsets."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + n * repeats,
            )
            placements.append(
                (length, first_rank, next_rank[length], n, sequence_id, offset)
            )
            offset += length * n
        sequence_id += repeats
    names = _PLACEMENT_COLUMNS.split()
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(names)).T), names
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing pieces contiguously.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Raises ``ValueError`` if
    a length is null or outside 1 to ``capacity``. Pieces of equal length are placed in
    order of ``doc_id`` and ``piece``, and each duplicate row gets its own slot.
    """
    sort_keys = ["doc_id", "piece"]
    rows = materialise(pieces.select(struct("*").alias("row"), "length", *sort_keys))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"{length_counts[None]} lengths are not from 1 to {capacity}")

    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(length_counts, capacity)
    )
    sequence_expr = "first_sequence + (rank - first_rank) div per_sequence"
    offset_expr = "first_offset + (rank - first_rank) % per_sequence * length"
    passthrough_cols = [
        c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")
    ]
    return (
        with_running_total(rows, "rank", sort_keys, ["length"])
        .join(with_join_hint(placements), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            expr(sequence_expr).alias("sequence_id"),
            expr(offset_expr).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` and collect ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(expr(parts_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
