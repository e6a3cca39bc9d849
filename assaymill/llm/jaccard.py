"""Group documents whose sets of word shingles have a high Jaccard similarity.

The similarity join is exact: no edge that could change a group is missed, and every
edge is verified on the two full sets, whose shingles are 64-bit hashes. It avoids
enumerating all pairs within a group of duplicates:

1. Deduplicate identical sets.
2. Prune the sets that a cheap pigeonhole filter rules out.
3. Compare each remaining set with one hub to cluster near-duplicates into families.
4. Where families may be connected, index subsets and their one-deletion neighbours,
   probe each set's cheapest sufficient posting lists, and verify the candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from assaymill import scratch
from assaymill.llm.blocks import Batches
from assaymill.llm.ragged import Ragged
from assaymill.llm.segment_index import candidate_pairs, find_candidate_sets, hub_pairs
from assaymill.llm.segments import PartitionScheme, compute_digests, shingle_sets
from assaymill.llm.texts import chunks, select_texts_with_id
from assaymill.operators.components import connected_components
from assaymill.operators.skew import with_join_hint
from assaymill.scratch import WIDE_ROW_OPTIONS, materialise

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

_PROFILE_SCHEMA = """doc_id long, n_shingles long, family long, digest_rest long,
    seats array<struct<band: long, n_filled: long, max_distance: long>>"""
_SET_SCHEMA = "set_id long, family long, shingles array<long>"
_DIGEST_COLUMNS = ["family", "digest_rest"]


def _compute_profiles(
    batches: Batches, width: int, partition: PartitionScheme
) -> Batches:
    for docs in chunks(batches):
        sets = shingle_sets(docs["text"], width)
        band_assignments, subsets = partition.split(sets)
        n_filled = np.bincount(subsets.seat[subsets.filled])
        band_stats = pa.StructArray.from_arrays(
            [band_assignments.band, n_filled, band_assignments.max_distance],
            ["band", "n_filled", "max_distance"],
        )
        stats_by_set = Ragged(
            band_stats, np.searchsorted(band_assignments.row, np.arange(len(docs) + 1))
        )
        yield pa.record_batch(
            [
                docs["doc_id"],
                sets.sizes,
                *compute_digests(sets),
                stats_by_set.to_arrow(),
            ],
            ["doc_id", "n_shingles", *_DIGEST_COLUMNS, "seats"],
        )


def _compute_shingles(batches: Batches, width: int) -> Batches:
    """Compute each text's ``shingles``. Identical sets share an initial ``family``."""
    for docs in chunks(batches):
        sets = shingle_sets(docs["text"], width)
        columns = [docs["doc_id"], sets.sums(), sets.to_arrow()]
        yield pa.record_batch(columns, ["set_id", "family", "shingles"])


def _with_shingles(df: DataFrame, sets: DataFrame) -> DataFrame:
    return sets.join(with_join_hint(df), "set_id")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``set_id``, ``other_id``) pairs that meet the Jaccard threshold."""
    pairs = materialise(pairs)
    other_ids = with_join_hint(pairs.selectExpr("other_id AS set_id"))
    other_sets = sets.join(other_ids, "set_id", "left_semi").toDF("other_id", "others")
    meets_threshold = f"""{100 + percent}L * size(array_intersect(shingles, others))
        >= {percent}L * (size(shingles) + size(others))"""
    paired_sets = _with_shingles(pairs, sets).join(other_sets.hint("merge"), "other_id")
    return paired_sets.filter(meets_threshold).select("set_id", "other_id")


def _assign_families(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Assign one ``family`` id per component, with higher ids for larger components.

    Lower ids probe for higher ones, so a large component never scans its own long
    posting lists.
    """
    sizes = materialise(components.groupBy("root").count())
    log_size = "bigint(log2(coalesce(count, 0) + 1))"
    family = f"shiftleft({log_size}, 57) | shiftrightunsigned(xxhash64(root), 7)"
    return (
        profiles.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
        .join(sizes, "root", "left")
        .selectExpr("set_id", "n_shingles", "seats", f"{family} AS family")
    )


def _find_components(
    texts: DataFrame, profiles: DataFrame, width: int, partition: PartitionScheme
) -> DataFrame:
    """Return the ``root`` of each distinct set connected to a set with a smaller id."""
    shingle_fn = partial(_compute_shingles, width=width)
    candidates = materialise(
        find_candidate_sets(profiles, texts, partition, shingle_fn)
    )
    candidate_ids = with_join_hint(candidates.select("set_id"))
    candidate_texts = texts.join(
        candidate_ids, texts.doc_id == candidate_ids.set_id, "left_semi"
    )
    sets = candidate_texts.mapInArrow(shingle_fn, _SET_SCHEMA)
    sets = materialise(sets.drop("family"), WIDE_ROW_OPTIONS)

    hub_candidates = hub_pairs(_with_shingles(candidates, sets), partition)
    hub_components = connected_components(
        _verified(hub_candidates, sets, partition.percent)
    )
    members = materialise(
        _assign_families(profiles.join(candidate_ids, "set_id"), hub_components)
    )

    member_sets = _with_shingles(members.drop("seats"), sets)
    cross_family_ids = materialise(
        find_candidate_sets(members, member_sets, partition).select("set_id")
    )
    pairs = candidate_pairs(
        member_sets.join(with_join_hint(cross_family_ids), "set_id"), partition
    )
    edges = _verified(pairs, sets, partition.percent)
    return connected_components(hub_components.union(edges)).toDF("set_id", "root")


def find_near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the group's smallest id.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are
    its distinct ``width``-word n-grams, or its whole text if that is shorter. Two
    documents match if their Jaccard similarity is at least ``percent``, and groups are
    the connected components of those matches.

    Null and blank texts never match. Rows with a null id are dropped, duplicate input
    rows produce duplicate output rows, and other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    spark = docs.sparkSession
    partition = PartitionScheme(percent)
    texts = select_texts_with_id(docs)
    path = scratch.new_path(spark, "groups")
    with scratch.temporary(spark):
        profile_fn = partial(_compute_profiles, width=width, partition=partition)
        profiles = materialise(texts.mapInArrow(profile_fn, _PROFILE_SCHEMA))
        distinct_profiles = materialise(
            profiles.filter("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS, "n_shingles", "seats")
            .agg(expr("min(doc_id) AS set_id"))
        )
        groups = (
            profiles.join(
                distinct_profiles.select(*_DIGEST_COLUMNS, "set_id"),
                _DIGEST_COLUMNS,
                "left",
            )
            .withColumn("set_id", coalesce("set_id", "doc_id"))
            .join(
                _find_components(texts, distinct_profiles, width, partition),
                "set_id",
                "left",
            )
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(root, set_id) AS component_id"
            )
        )
        groups.write.parquet(path)
    return spark.read.schema(groups.schema).parquet(path)


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep one copy of each group's lowest-id document, with all its columns.

    Null and blank texts form singleton groups, and rows with a null id are dropped.
    If an id has several texts and is the smallest id in any group, all of its distinct
    texts are kept.
    """
    by_id = find_near_duplicate_groups(docs, **settings).groupBy("doc_id")
    id_stats = by_id.agg(
        expr("any(doc_id = component_id) AS is_head"), expr("count(*) AS n_rows")
    )
    duplicate_ids = materialise(id_stats.filter("NOT is_head OR n_rows > 1"))
    docs = docs.filter("doc_id IS NOT NULL")

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = with_join_hint(ids.select("doc_id"))
        return docs.join(ids, docs.doc_id == ids.doc_id, how)

    unique_docs = filter_docs(duplicate_ids, "left_anti")
    repeated_root_ids = duplicate_ids.filter("is_head")
    if repeated_root_ids.isEmpty():
        return unique_docs
    deduplicated_docs = filter_docs(repeated_root_ids, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated_docs)
