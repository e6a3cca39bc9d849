"""Generate candidate pairs of similar sets using an inverted index of segment subsets.

Input sets have ``shingles`` and a 64-bit ``family``. Sets in the same family are known
to belong to the same cluster, so only matches across families are considered.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    floor,
    greatest,
    log2,
    when,
)

from assaymill.llm.blocks import Batches
from assaymill.llm.ragged import (
    Ragged,
    coalesce_batches,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from assaymill.llm.segments import (
    SKETCH_WORDS,
    PartitionScheme,
    BandMemberships,
    Subsets,
    compute_sketches,
)
from assaymill.operators.skew import tiled_join
from assaymill.scratch import materialise

# Number of signatures a task sorts at a time, on either side of the shuffle.
BUCKET_SIGNATURES = 1_000_000
# Number of posting lists searched for a hub, per set and band.
HUB_LISTS = 4

ToSets = Callable[[Batches], Batches]

_CHUNK_SHINGLES = 50_000
_NO_OWNER = 0
_PACKED_SCHEMA = """bucket long, owners array<long>, numbers array<int>,
    are_counts boolean"""


def _split_into_segments(
    batches: Batches, partition: PartitionScheme
) -> Iterator[tuple[pa.RecordBatch, BandMemberships, Subsets]]:
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        for row_slice in slice_by_weight(sizes, _CHUNK_SHINGLES):
            sets = Ragged.from_arrow(batch["shingles"][row_slice])
            yield batch[row_slice].drop_columns("shingles"), *partition.split(sets)


def _find_shared_signatures(
    signature: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return posting indices for the distinct signatures and for the shared ones.

    The first array has one index per signature. The second has one index per owner of
    each signature that has multiple owners.
    """
    order = np.argsort(signature)
    runs = run_offsets(signature[order])
    lengths = np.diff(runs)
    repeated = order[concat_ranges(runs[:-1][lengths > 1], lengths[lengths > 1])]
    repeated = repeated[np.lexsort((owner[repeated], signature[repeated]))]
    distinct = repeated[run_offsets(signature[repeated], owner[repeated])[:-1]]
    n_owners = np.diff(run_offsets(signature[distinct]))
    return np.sort(order[runs[:-1]]), distinct[np.repeat(n_owners > 1, n_owners)]


def _pack_buckets(
    bucket: np.ndarray, owner: np.ndarray, values: np.ndarray, are_counts: bool
) -> pa.RecordBatch:
    """Pack owners and their signatures or counts into one row per bucket."""
    order = np.sort(bucket << 32 | np.arange(len(bucket))).astype(np.int32)
    runs = run_offsets(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[runs[:-1]]],
            "owners": Ragged(owner[order], runs).to_arrow(),
            "numbers": Ragged(values[order].astype(np.int32), runs).to_arrow(),
            "are_counts": np.full(len(runs) - 1, are_counts),
        }
    )


def _bucket_by_signature(
    batches: Batches, partition: PartitionScheme, n_buckets: int
) -> Batches:
    """Hash-partition signatures and their owners, each a (family, band) key.

    A signature with multiple owners in this task is counted map-side and emitted only
    once, so frequent subsets do not skew the bucket sizes.
    """

    def iter_postings() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch, memberships, subsets in _split_into_segments(batches, partition):
            owners = batch["family"].to_numpy()[memberships.row] ^ memberships.band
            non_empty = subsets.filled
            yield subsets.signature[non_empty], owners[subsets.seat[non_empty]]

    for signature, owner in coalesce_batches(iter_postings(), BUCKET_SIGNATURES):
        distinct, shared = _find_shared_signatures(signature, owner)
        owner_ids, counts = np.unique(owner[shared], return_counts=True)
        yield _pack_buckets(owner_ids % n_buckets, owner_ids, counts, are_counts=True)
        owner[shared], emitted = _NO_OWNER, signature[distinct]
        yield _pack_buckets(
            (emitted >> 32) % n_buckets, owner[distinct], emitted, are_counts=False
        )


def _count_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Sum each owner's partial counts and its shared signatures in this bucket."""
    batch = bucket.combine_chunks().to_batches()[0]
    owners, numbers = (Ragged.from_arrow(batch[name]) for name in ("owners", "numbers"))
    is_count = np.repeat(
        batch["are_counts"].to_numpy(zero_copy_only=False), owners.sizes
    )
    signature_owners = owners.values[~is_count]
    _, shared = _find_shared_signatures(numbers.values[~is_count], signature_owners)
    counts = {
        "owner": np.append(owners.values[is_count], signature_owners[shared]),
        "n": np.append(numbers.values[is_count], np.ones(len(shared), np.int64)),
    }
    by_owner = pa.table(counts).group_by("owner", use_threads=False)
    return by_owner.aggregate([("n", "sum")]).rename_columns({"n_sum": "n_shared"})


def _count_shared_subsets(
    df: DataFrame, to_sets: ToSets, partition: PartitionScheme, n_buckets: int
) -> DataFrame:
    """Return an upper bound on the number of subsets each ``owner`` shares."""

    def bucket_signatures(batches: Batches) -> Batches:
        return _bucket_by_signature(to_sets(batches), partition, n_buckets)

    def bucket_counts_by_owner(bucket: pa.Table) -> pa.Table:
        totals = _count_shared_signatures(bucket)
        owner = totals["owner"].to_numpy()
        counts = totals["n_shared"].to_numpy()
        return pa.table(
            _pack_buckets(owner % n_buckets, owner, counts, are_counts=True)
        )

    return (
        df.mapInArrow(bucket_signatures, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(bucket_counts_by_owner, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_shared_signatures, "owner long, n_shared long")
    )


def find_candidate_sets(
    profiles: DataFrame,
    df: DataFrame,
    partition: PartitionScheme,
    to_sets: ToSets = iter,
) -> DataFrame:
    """Return the ``set_id`` of each set that has no zero-cost probe allocation.

    A set cannot match outside its family if, in each of its bands, more than
    ``max_distance`` of its subsets are unique to that family. This prunes most of a
    corpus before any deletion neighbours are indexed. ``profiles`` has each set's
    ``family``, ``n_shingles`` and ``seats`` (band memberships). ``to_sets`` builds the
    sets within the task that reads ``df``, so the corpus's shingles are never stored or
    shuffled. ``typicality`` is the fraction of a set's subsets that are shared.

    Signatures are truncated to 32 bits within a bucket; a hash collision can only cause
    a false positive.
    """
    (n_shingles,) = profiles.selectExpr("coalesce(sum(n_shingles), 0)").first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, ceil(n_shingles / 2 / BUCKET_SIGNATURES))
    shared_counts = _count_shared_subsets(df, to_sets, partition, n_buckets).hint(
        "merge"
    )
    return (
        profiles.selectExpr("set_id", "family", "inline(seats)")
        .withColumn("owner", expr("family ^ band"))
        .join(shared_counts, "owner", "left")
        .fillna(0, "n_shared")
        .filter("n_filled - n_shared <= max_distance")
        .groupBy("set_id")
        .agg(expr("max(n_shared / n_filled) AS typicality"))
    )


def _first_postings(batches: Batches, partition: PartitionScheme) -> Batches:
    for batch, memberships, subsets in _split_into_segments(batches, partition):
        non_empty = subsets.filled
        runs = run_offsets(subsets.seat[non_empty])
        selected = non_empty[
            concat_ranges(runs[:-1], np.minimum(np.diff(runs), HUB_LISTS))
        ]
        postings = batch.take(memberships.row[subsets.seat[selected]])
        yield postings.append_column("signature", pa.array(subsets.signature[selected]))


def hub_pairs(sets: DataFrame, partition: PartitionScheme) -> DataFrame:
    """Pair each ``set_id`` with the most frequent hub of its lists, as ``other_id``.

    A posting list's hub is its set with the highest ``typicality``. This links a
    cluster of near-duplicates with a linear number of comparisons.
    """
    postings = materialise(
        sets.select("set_id", "typicality", "shingles").mapInArrow(
            partial(_first_postings, partition=partition),
            "set_id long, typicality double, signature long",
        )
    )
    list_stats = postings.groupBy("signature").agg(
        expr("max(struct(typicality, set_id)) AS hub"), expr("count(*) AS n")
    )
    hubs = materialise(list_stats.filter("n > 1").drop("n"))
    votes = "transform(hubs, h -> struct(size(filter(hubs, x -> x = h)), h AS hub))"
    return (
        postings.join(hubs, "signature")
        .filter("hub.set_id != set_id")
        .groupBy("set_id")
        .agg(expr("collect_list(hub) AS hubs"))
        .selectExpr("set_id", f"array_max({votes}).hub.set_id AS other_id")
    )


_ENTRY_SCHEMA = """set_id long, family long, band long, at_home boolean, n_spare long,
    segment long, signature long, deleted boolean"""


def _build_index_entries(batches: Batches, partition: PartitionScheme) -> Batches:
    for batch, memberships, subsets in _split_into_segments(batches, partition):
        deletion_idx, deletion_signatures = subsets.deletions()
        subset_idx = np.append(np.arange(len(subsets.seat)), deletion_idx)
        membership_idx = subsets.seat[subset_idx]
        yield pa.record_batch(
            {
                "set_id": batch["set_id"].take(memberships.row[membership_idx]),
                "family": batch["family"].take(memberships.row[membership_idx]),
                "band": memberships.band[membership_idx],
                "at_home": memberships.at_home[membership_idx],
                "n_spare": (2 * memberships.n_segments - memberships.max_distance - 1)[
                    membership_idx
                ],
                "segment": subsets.segment[subset_idx],
                "signature": np.append(subsets.signature, deletion_signatures),
                "deleted": np.arange(len(subset_idx)) >= len(subsets.seat),
            }
        )


def _build_index(sets: DataFrame, partition: PartitionScheme) -> DataFrame:
    """Index subsets and one-deletion neighbours, keeping lists that span families."""
    postings = sets.select("set_id", "family", "shingles").mapInArrow(
        partial(_build_index_entries, partition=partition), _ENTRY_SCHEMA
    )
    list_stats = postings.groupBy("signature").agg(
        expr("count_if(NOT deleted) AS n_subsets"),
        expr("count_if(deleted) AS n_deleted"),
        expr("min(family) AS first_family"),
        expr("max(family) AS last_family"),
    )
    shared_lists = list_stats.filter("n_subsets > 0 AND first_family < last_family")
    shared_lists = materialise(shared_lists.drop("first_family"))
    return materialise(postings.join(shared_lists.hint("merge"), "signature"))


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Select the cheapest posting lists each set can probe without missing a match.

    Each segment has two probe steps. The first finds equal subsets, and the second
    finds those that differ by one shingle. Each step that misses a set implies one more
    difference, so any ``max_distance + 1`` steps suffice, and the ``n_spare`` most
    expensive are skipped. A set probes only for higher family ids, so a list without
    any has zero cost.
    """
    membership_keys = ["set_id", "band"]
    probes = index.filter("family < last_family").selectExpr(
        "*",
        """inline(if(deleted,
            array(named_struct('step', 2, 'wanted', false, 'length', n_subsets)),
            array(named_struct('step', 1, 'wanted', false, 'length', n_subsets - 1),
                  named_struct('step', 2, 'wanted', true, 'length', n_deleted))))""",
    )
    segment_window = Window.partitionBy(*membership_keys, "segment")
    step1_cost, step2_cost = (
        expr(f"sum(if(step = {step}, length, 0))").over(segment_window)
        for step in (1, 2)
    )
    # Step 2 requires step 1, so it must never rank as cheaper.
    cost = when(col("step") == 1, step1_cost).otherwise(
        greatest(step1_cost, step2_cost)
    )
    # Break ties in cost magnitude by segment, so a set that has to probe a long list
    # also takes that segment's second step rather than another long list.
    magnitude = floor(log2(col("cost") + 1)).desc()
    cost_window = Window.partitionBy(*membership_keys).orderBy(
        magnitude, "segment", desc("step")
    )
    return (
        probes.repartition(*membership_keys)
        .withColumn("cost", cost)
        .withColumn("dearness", dense_rank().over(cost_window))
        .filter("dearness > n_spare AND length > 0")
        .selectExpr("set_id", "family", "at_home", "signature", "wanted AS deleted")
    )


def _compute_sketches(batches: Batches) -> Batches:
    for batch in batches:
        sets = Ragged.from_arrow(batch["shingles"])
        columns = [batch["set_id"], sets.sizes, compute_sketches(sets).to_arrow()]
        yield pa.record_batch(columns, ["set_id", "size", "sketch"])


def candidate_pairs(sets: DataFrame, partition: PartitionScheme) -> DataFrame:
    """Return ``set_id`` and ``other_id`` for all cross-family candidate pairs.

    Sets that share a posting list must also pass the size and sketch filters.
    """
    index = _build_index(sets, partition)
    join_keys = ["signature", "deleted"]
    sketches = materialise(
        sets.select("set_id", "shingles").mapInArrow(
            _compute_sketches, "set_id long, size long, sketch array<long>"
        )
    )
    probes = materialise(_allocate_probes(index).join(sketches, "set_id"))
    set_columns = ["family", "at_home", "size", "sketch"]
    postings = materialise(
        index.join(probes.select(join_keys), join_keys, "left_semi")
        .join(sketches, "set_id")
        .selectExpr(
            *join_keys,
            "set_id AS other_id",
            *(f"{c} AS other_{c}" for c in set_columns),
        )
    )
    hamming_terms = (
        f"bit_count(sketch[{n}] ^ other_sketch[{n}])" for n in range(SKETCH_WORDS)
    )
    min_distance = f"greatest(abs(size - other_size), {' + '.join(hamming_terms)})"
    within_threshold = f"""{100 + partition.percent} * {min_distance}
        <= {100 - partition.percent} * (size + other_size)"""
    return (
        tiled_join(probes, postings, join_keys)
        .filter(
            f"family < other_family AND (at_home OR other_at_home) AND {within_threshold}"
        )
        .select("set_id", "other_id")
        .distinct()
    )
