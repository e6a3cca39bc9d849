"""Approximate nearest neighbour search by inner product, using LSH forests.

Implements the LSH forest of Bawa, Condie and Ganesan (2005). Each tree is a sorted array
of all vectors' sign hashes, so a prefix maps to a contiguous range. A query descends
each tree to its longest matching prefix, then ascends all trees synchronously, scoring
new candidates. It stops once a vector nearer than its k-th best would have been found
with the target probability (Aumüller et al., 2019), so the recall guarantee holds
regardless of the data distribution.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, so
duplicate vectors are spread evenly. Every query block searches every shard in two
passes. The first pass probes only the longest prefixes. Its k-th best score across all
shards becomes the score floor for the second pass, so a shard with no close matches
stops as early as any other, instead of searching for its own local top k.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, inf, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, size
from pyspark.sql.pandas.types import from_arrow_schema

from assaymill.llm.ragged import concat_ranges
from assaymill.operators.skew import top_k
from assaymill.scratch import materialise
from assaymill.sources.partitioning import MAX_PARTITIONS

N_TREES = 128
HASH_BITS = 48
MIN_RECALL = 0.95
# Memory budget for one shard's vectors and trees. A query block gets the same budget.
SHARD_BYTES = 64 << 20
# All vectors are shuffled once per block, so blocks are smaller only to use idle cores.
BLOCK_QUERIES = 32_768
MIN_BLOCK_QUERIES = 1024
# In each shard, the first pass stops after scoring this many rows per requested neighbour.
INITIAL_CANDIDATES_PER_NEIGHBOUR = 2

# Ranges in a tree's top levels come from a lookup table instead of a binary search.
_TOP_LEVEL_BITS = 12
# Offsets added to a prefix to get the lower and upper bounds of its range.
_ENDS = np.array([[0], [1]])
_QUERY_BATCH_SIZE = 1024
_ROW_BATCH_SIZE = 384
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm, rescaling to avoid overflow and underflow."""
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


class QueryCursor(NamedTuple):
    """A query vector with its hash key and insertion position in each tree."""

    query: np.ndarray
    length: float
    direction: np.ndarray
    keys: np.ndarray
    places: np.ndarray


class LSHForest:
    """One shard's trees in a single array, keyed by tree index followed by hash."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self._vectors = vectors
        self._radius = _l2_norms(vectors).max()
        # An extra coordinate maps all vectors onto the unit sphere, where the largest
        # inner product is the smallest angle (Neyshabur and Srebro, 2015).
        scaled = vectors / self._radius
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        augmented = np.column_stack([scaled, extra_coord]).astype(np.float32)
        self._rough = np.ascontiguousarray(augmented[:, :-1])
        shape = n_trees, augmented.shape[1], HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        keys = self._keys_of(augmented)
        self._rows = keys.argsort(axis=1).astype(np.int32).ravel()
        keys.sort(axis=1)
        self._keys = keys.ravel()
        top_level_keys = np.arange((n_trees << _TOP_LEVEL_BITS) + 1) << (
            HASH_BITS - _TOP_LEVEL_BITS
        )
        self._crown_starts = self._keys.searchsorted(top_level_keys).astype(np.int32)

    def _keys_of(self, augmented: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per tree and one column per vector."""
        keys = np.empty((len(self._planes), len(augmented)), np.int64)
        signs = np.zeros((len(augmented), 64), bool)
        for tree, planes in enumerate(self._planes):
            signs[:, -HASH_BITS:] = augmented @ planes > 0
            keys[tree] = np.packbits(signs).view(">i8") | (tree << HASH_BITS)
        return keys

    def descend(self, queries: np.ndarray) -> Iterator[QueryCursor]:
        """Locate the queries in every tree, in batches, and yield a cursor for each."""
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE]
            norms = _l2_norms(batch)
            directions = (batch / norms[:, None]).astype(np.float32)
            keys = self._keys_of(np.pad(directions, [(0, 0), (0, 1)]))
            positions = self._keys.searchsorted(keys)
            yield from map(
                QueryCursor, batch, norms, directions, keys.T.copy(), positions.T
            )

    def _step_up(
        self, keys: np.ndarray, bounds: np.ndarray, depth: int, safe_depth: int
    ) -> tuple[np.ndarray, int]:
        """Return the per-tree range bounds and the length of the next shorter prefix.

        Levels with no new rows are skipped. Better candidates found while ascending
        increase the safe depth, so each step covers only part of the distance to it.
        """
        diff_bits = self._keys.take(bounds - 1 + _ENDS, mode="clip") ^ keys
        longest_prefix = HASH_BITS - int(diff_bits.min()).bit_length()
        depth = max(min(depth - 1, longest_prefix), safe_depth)
        depth -= (depth - safe_depth) // 4
        suffix_bits = HASH_BITS - depth
        prefixes = (keys >> suffix_bits) + _ENDS
        if depth <= _TOP_LEVEL_BITS:
            return self._crown_starts.take(prefixes << (_TOP_LEVEL_BITS - depth)), depth
        new_bounds = bounds.copy()
        needs_update = (diff_bits >> suffix_bits) == 0
        new_bounds[needs_update] = self._keys.searchsorted(
            prefixes[needs_update] << suffix_bits
        )
        return new_bounds, depth

    def _safe_depth(self, cosine: float, min_recall: float) -> int:
        """Return the maximum prefix length that meets ``min_recall`` at this cosine."""
        bit_collision_prob = 1 - acos(min(max(cosine, -1), 1)) / pi
        min_tree_recall = 1 - (1 - min_recall) ** (1 / len(self._planes))
        return sum(
            bit_collision_prob**depth >= min_tree_recall
            for depth in range(1, HASH_BITS + 1)
        )

    def _contenders(
        self, rows: np.ndarray, direction: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the rows whose float32 score is in the top k, within rounding error."""
        if len(rows) <= k:
            return rows
        # Small batches fit in the CPU cache.
        batches = (
            rows[offset : offset + _ROW_BATCH_SIZE]
            for offset in range(0, len(rows), _ROW_BATCH_SIZE)
        )
        approx_scores = np.concatenate(
            [self._rough.take(batch, 0) @ direction for batch in batches]
        )
        error_bound = (len(direction) + 2) * np.finfo(np.float32).eps
        return rows[
            approx_scores >= np.partition(approx_scores, -k)[-k] - 2 * error_bound
        ]

    def ascend(
        self,
        cursor: QueryCursor,
        k: int,
        min_recall: float,
        excluded: np.ndarray,
        floor: float = -inf,
        enough: float = inf,
    ) -> tuple[np.ndarray, int]:
        """Return the top ``k`` non-excluded rows found and the number of rows scored.

        Rows that score below ``floor`` may be missed. The search stops early once it
        has scored ``enough`` rows, in which case recall is not guaranteed.
        """
        query, norm, direction, keys, positions = cursor
        bounds = np.stack([positions, positions])
        unseen = ~excluded
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        n_scored = 0
        depth = HASH_BITS + 1
        safe_depth = self._safe_depth(floor / norm / self._radius, min_recall)
        while depth > safe_depth and n_scored < enough:
            new_bounds, depth = self._step_up(keys, bounds, depth, safe_depth)
            starts = np.concatenate([new_bounds[0], bounds[1]])
            matched_rows = self._rows.take(
                concat_ranges(starts, abs(new_bounds - bounds).ravel())
            )
            match_mask = np.zeros(len(unseen), bool)
            match_mask[matched_rows.astype(np.intp)] = True
            candidates = np.flatnonzero(match_mask & unseen)
            bounds = new_bounds
            unseen[candidates], n_scored = False, n_scored + len(candidates)

            candidates = self._contenders(candidates, direction, k)
            top_rows = np.concatenate([top_rows, candidates])
            candidate_scores = np.einsum("ij,j->i", self._vectors[candidates], query)
            scores = np.concatenate([scores, candidate_scores])
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            if len(top_rows) == k:
                cosine = max(scores[-1], floor) / norm / self._radius
                safe_depth = self._safe_depth(cosine, min_recall)
        return top_rows, n_scored


def _search_shard(
    cell: pa.Table, k: int, enough: float, n_trees: int, min_recall: float, seed: int
) -> pa.Table:
    def extract_arrays(is_query: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = cell.filter(pc.field("is_query") == is_query).sort_by("vec_id")
        values = pc.list_flatten(rows["embedding"]).cast(pa.float64()).to_numpy()
        matrix = values.reshape(-1, cell["width"][0].as_py())
        return rows["vec_id"].to_numpy(), matrix, rows["floor"].to_numpy()

    (ids, vectors, _), (query_ids, queries, floors) = extract_arrays(
        False
    ), extract_arrays(True)
    if not len(ids) or not len(query_ids):
        return _RESULT_SCHEMA.empty_table()
    forest = LSHForest(vectors, n_trees, seed)
    results = []
    for query_id, cursor, floor in zip(query_ids, forest.descend(queries), floors):
        rows, _ = forest.ascend(cursor, k, min_recall, ids == query_id, floor, enough)
        # Sum sequentially so that scores don't depend on the CPU or the shard.
        scores = np.cumsum(vectors[rows] * cursor.query, axis=1)[:, -1]
        rows, scores = rows[scores >= floor], scores[scores >= floor]
        results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(list(map(np.concatenate, zip(*results))), _RESULT_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a valid vector. Float32 is upcast only after the shuffle."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>)"
    # Evaluates to null if the vector contains a null, so those rows are filtered out too.
    has_no_nan = "NOT array_contains(embedding, float('nan'))"
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    return (
        vectors.selectExpr("bigint(vec_id)", embedding)
        .where(f"vec_id IS NOT NULL AND {has_no_nan}")
        .where(f"{max_abs} > 0 AND {max_abs} < double('inf')")
        .withColumns({"width": size("embedding"), "floor": lit(-inf)})
    )


def _group_by_shard_and_block(
    vectors: DataFrame, queries: DataFrame, n_shards: int, n_blocks: int
) -> GroupedData:
    """Group by shard and query block, deduplicating vectors and queries by id."""
    vector_rows = vectors.selectExpr(
        "*",
        "false AS is_query",
        f"pmod(xxhash64(vec_id), {n_shards}) AS shard",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
    )
    query_rows = queries.selectExpr(
        "*",
        "true AS is_query",
        f"explode(sequence(0L, {n_shards - 1})) AS shard",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
    )
    # Give each (shard, block) pair its own partition; hash collisions would cause skew.
    partition_id = expr(f"int((shard * {n_blocks} + block) % {MAX_PARTITIONS})")
    group_keys = ["task", "shard", "block", "width"]
    return (
        vector_rows.unionByName(query_rows)
        .withColumn("task", partition_id)
        .repartitionById(min(n_shards * n_blocks, MAX_PARTITIONS), "task")
        .groupBy(*group_keys, "is_query", "vec_id")
        .agg(expr("min(embedding) AS embedding"), expr("min(floor) AS floor"))
        .groupBy(group_keys)
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    min_recall: float = MIN_RECALL,
    n_trees: int = N_TREES,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product,
    ranks start at 1, ties go to the smaller id, and a query never matches its own id.
    Each true neighbour is found with a probability of at least ``min_recall``. If there
    are fewer than ``k`` candidates, all are returned.

    Rows with a null id are ignored, as are vectors that are null, all zero or contain
    null or non-finite values. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _filter_valid_vectors(vectors)
    unique_queries = (
        _filter_valid_vectors(queries).groupBy("vec_id").agg(F.min("embedding"))
    )
    queries = materialise(
        _filter_valid_vectors(unique_queries.toDF("vec_id", "embedding"))
    )

    row_bytes = f"8 * width + {12 * n_trees}"
    (n_bytes,) = vectors.selectExpr(f"coalesce(sum({row_bytes}), 1)").first()
    n_shards = ceil(n_bytes / shard_bytes)
    query_stats = queries.selectExpr(
        "count(*)", f"coalesce(sum(8 * width + {24 * k}), 1)"
    )
    n_queries, query_bytes = query_stats.first()
    n_blocks = max(ceil(n_queries / block_queries), ceil(query_bytes / shard_bytes))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_parallel_blocks = min(
        ceil(n_cores / n_shards), ceil(n_queries / MIN_BLOCK_QUERIES)
    )
    search_shard = partial(
        _search_shard, n_trees=n_trees, min_recall=min_recall, seed=seed
    )

    def run_pass(
        pass_queries: DataFrame, pass_blocks: int, shard_k: int, enough: float
    ) -> DataFrame:
        def search(cell: pa.Table) -> pa.Table:
            return search_shard(cell, shard_k, enough)

        groups = _group_by_shard_and_block(vectors, pass_queries, n_shards, pass_blocks)
        return groups.applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))

    # Any k rows give a valid floor, so each shard returns little more than its share of k.
    initial_k = min(k, 2 * k // n_shards + 3)
    initial_candidates = run_pass(
        queries, n_blocks, initial_k, INITIAL_CANDIDATES_PER_NEIGHBOUR * k
    )
    initial_top_k = materialise(_select_top_k(initial_candidates, k))
    floors = initial_top_k.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score"
    )
    queries_with_floor = (
        queries.join(floors, "vec_id", "left")
        .withColumn("floor", coalesce("score", "floor"))
        .drop("score")
    )
    candidates = run_pass(queries_with_floor, max(n_blocks, n_parallel_blocks), k, inf)
    return _select_top_k(
        candidates.unionByName(initial_top_k.drop("rank")).distinct(), k
    )
