"""Pool multiple sources and deduplicate their compounds by structure."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, expr, lit, struct

from assaymill.functions import circular
from assaymill.functions.arrays import with_columns_evaluated_once
from assaymill.operators import label_matrix
from assaymill.operators.compounds import RELEASE_DATASET, SCREEN_DATASET
from assaymill.operators.measurements import consensus_aggregates
from assaymill.operators.skew import with_group_aggregates
from assaymill.scratch import materialise

_COMPOUND_KEYS = ["dataset", "compound_id"]
_CANONICAL_KEYS = ["kept_dataset", "kept_id"]


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    if not tables:
        raise ValueError("at least one source must be switched on")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def with_structure_key(molecules: DataFrame) -> DataFrame:
    """Replace ``graph`` with ``structure``, a key independent of atom numbering."""
    key = circular.structure_key("graph")
    return with_columns_evaluated_once(molecules, structure=key).drop("graph")


def dedupe_structures(
    molecules: DataFrame, precedence: Sequence[str] = (RELEASE_DATASET, SCREEN_DATASET)
) -> DataFrame:
    """Map each compound to the canonical compound for its structure.

    The canonical compound has the smallest id in the first dataset in ``precedence``
    that contains the structure. ``n_same`` counts all compounds with that structure.
    """
    priority = array_position(lit(list(precedence)[::-1]), col("dataset"))
    structures = materialise(
        with_structure_key(molecules).select(*_COMPOUND_KEYS, "structure")
    )
    return with_group_aggregates(
        structures,
        ["structure"],
        F.min(struct((-priority).alias("rank"), *_COMPOUND_KEYS)).alias("kept"),
        expr("count(*) AS n_same"),
    ).selectExpr(
        *_COMPOUND_KEYS,
        "kept.dataset AS kept_dataset",
        "kept.compound_id AS kept_id",
        "n_same",
    )


def pool_labels(labels: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Compute consensus labels across datasets per canonical compound and assay."""
    mapped_labels = labels.filter("label IS NOT NULL").join(id_mapping, _COMPOUND_KEYS)
    return mapped_labels.groupBy(*_CANONICAL_KEYS, "assay_id").agg(
        *consensus_aggregates()
    )


def _pooled_id(dataset_col: str, id_col: str) -> Column:
    return concat_ws(":", dataset_col, id_col)


def merge_pooled(
    molecules: DataFrame, labels: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Build a merged table of the canonical molecules that have a pooled label.

    Ids can collide across sources, so ``compound_id`` is prefixed with the ``dataset``
    and ``kept_id`` holds the original.
    """
    pooled_labels = pool_labels(labels, id_mapping).withColumn(
        "compound_id", _pooled_id(*_CANONICAL_KEYS)
    )
    id_cols = {
        "kept_id": col("compound_id"),
        "compound_id": _pooled_id(*_COMPOUND_KEYS),
    }
    return label_matrix.merge(molecules.withColumns(id_cols), pooled_labels)


def pool_clusters(cluster_mapping: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap clusters to ``merge_pooled`` ids, so identical structures share clusters."""
    release_ids = id_mapping.filter(col("dataset") == RELEASE_DATASET).select(
        "compound_id", *_CANONICAL_KEYS
    )
    joined = cluster_mapping.join(release_ids, "compound_id")
    return joined.withColumn("compound_id", _pooled_id(*_CANONICAL_KEYS)).drop(
        *_CANONICAL_KEYS
    )


def source_agreement(target_labels: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Compare screen and release labels per target, for structures tested in both.

    A structure is active in a source if any of its labels from that source is 1.
    """
    is_screen = f"dataset = '{SCREEN_DATASET}'"
    source_labels = (
        target_labels.filter("label IS NOT NULL AND target_id IS NOT NULL")
        .join(id_mapping, _COMPOUND_KEYS)
        .groupBy(*_CANONICAL_KEYS, "target_id")
        .agg(
            expr(f"max(if({is_screen}, label, NULL)) AS screen"),
            expr(f"max(if({is_screen}, NULL, label)) AS release"),
        )
    )
    return (
        source_labels.filter("screen IS NOT NULL AND release IS NOT NULL")
        .groupBy("target_id")
        .agg(
            expr("count_if(screen + release = 2) AS n_both_active"),
            expr("count_if(screen + release = -2) AS n_both_inactive"),
            expr("count_if(screen > release) AS n_screen_only_active"),
            expr("count_if(screen < release) AS n_screen_only_inactive"),
            expr("count_if(screen = release) / count(*) AS agreement"),
        )
    )
