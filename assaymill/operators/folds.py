"""Cross-validation folds that keep clusters of related compounds together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from assaymill.operators.skew import (
    with_join_hint,
    reset_partitioning,
    with_running_total,
)
from assaymill.schemas import CLUSTER_MAPPING, LABELS, conform
from assaymill.scratch import materialise

N_FOLDS = 3


def _assign_cluster_folds(mapping: DataFrame, n_folds: int) -> DataFrame:
    default_fold = f"pmod(cluster_id, {int(n_folds)})"
    fold_expr = "fold" if "fold" in mapping.columns else default_fold
    validated = conform(mapping, CLUSTER_MAPPING, "cluster mapping")
    return validated.selectExpr(*CLUSTER_MAPPING, f"int({fold_expr}) AS fold").dropna()


def fold_table(mapping: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the ``cluster_id`` and ``fold`` of each mapped compound.

    A compound is assigned the lowest cluster id among its ``n_clusters`` clusters. The
    fold is that id modulo ``n_folds``, unless the mapping has a ``fold`` column, which
    must hold one value per cluster.
    """
    return (
        _assign_cluster_folds(mapping, n_folds)
        .groupBy("compound_id")
        .agg(
            expr("int(count(DISTINCT cluster_id)) AS n_clusters"),
            expr("min(cluster_id) AS cluster_id"),
            expr("min_by(fold, cluster_id) AS fold"),
        )
    )


def assign_folds(
    compounds: DataFrame, mapping: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add the ``fold_table`` columns; cluster and fold are null for unmapped compounds."""
    joined = compounds.join(
        with_join_hint(fold_table(mapping, n_folds)), "compound_id", "left"
    )
    return joined.fillna(0, ["n_clusters"])


def find_leakage(
    structures: DataFrame, mapping: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Find compounds and structures that span multiple folds, tagged by ``kind``.

    ``mapping`` leaks are compounds whose clusters are in different folds. ``structure``
    leaks are duplicate structures split across folds, reported under their lowest id.
    ``structures`` must have ``compound_id`` and a ``structure`` key.
    """
    by_compound = _assign_cluster_folds(mapping, n_folds).groupBy("compound_id")
    compound_folds = by_compound.agg(
        expr("sort_array(collect_set(fold)) AS folds"),
        expr("min_by(fold, cluster_id) AS fold"),
    )
    mapped = materialise(
        structures.select("compound_id", "structure").join(
            compound_folds, "compound_id"
        )
    )
    by_mapping = mapped.selectExpr(
        "'mapping' AS kind", "compound_id", "1L AS n_compounds", "folds"
    )
    by_structure = mapped.groupBy("structure").agg(
        expr("'structure' AS kind"),
        expr("min(compound_id) AS compound_id"),
        expr("count(*) AS n_compounds"),
        expr("sort_array(collect_set(fold)) AS folds"),
    )
    candidates = by_mapping.unionByName(by_structure.drop("structure"))
    return candidates.filter("size(folds) > 1")


def summarise_folds(
    labels: DataFrame, mapping: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Count compounds, clusters, labels and assays per fold; fold -1 means unmapped."""
    non_null_labels = labels.filter("label IS NOT NULL")
    compound_folds = reset_partitioning(fold_table(mapping, n_folds), "compound_id")
    joined = non_null_labels.join(compound_folds, "compound_id", "left").fillna(
        -1, ["fold"]
    )
    fold_labels = materialise(joined.select("fold", "cluster_id", *LABELS))
    cluster_stats = (
        fold_labels.groupBy("fold", "cluster_id")
        .agg(expr("count(DISTINCT compound_id) AS n"))
        .groupBy("fold")
        .agg(
            expr("sum(n) AS n_compounds"),
            expr("count(cluster_id) AS n_clusters"),
            expr("max(if(cluster_id IS NULL, 0, n)) AS largest_cluster"),
        )
    )
    assay_stats = (
        fold_labels.groupBy("fold", "assay_id")
        .agg(expr("count_if(label = 1) AS a"), expr("count_if(label = -1) AS i"))
        .groupBy("fold")
        .agg(
            expr("sum(a) AS n_active"),
            expr("sum(i) AS n_inactive"),
            expr("count(*) AS n_assays"),
            expr("count_if(a > 0 AND i > 0) AS n_testable"),
        )
    )
    return cluster_stats.join(assay_stats, "fold")


def balanced_folds(
    labels: DataFrame, mapping: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign whole clusters to folds so that label counts are nearly equal.

    Clusters are sorted by size and the more balanced of two strategies is used.
    Snake-order assignment bounds the imbalance by the size of the largest cluster.
    Splitting into ranges of equal weight works better when a few clusters are huge.
    To export with these folds, join them to the mapping.
    """
    label_counts = labels.filter("label IS NOT NULL").groupBy("compound_id").count()
    clusters = (
        label_counts.join(fold_table(mapping), "compound_id")
        .groupBy("cluster_id")
        .agg(expr("count(*) AS n_compounds"), expr("sum(count) AS n_labels"))
    )
    largest_first = [desc("n_labels"), "cluster_id"]
    ranked = with_running_total(clusters, "place", largest_first)
    ranked = with_running_total(ranked, "before", largest_first, weight="n_labels")
    ranked = materialise(ranked)
    total_labels = ranked.agg(F.sum("n_labels")).first()[0] or 1

    cycle_position = f"place % {2 * n_folds}"
    fold_exprs = [
        f"int(least({cycle_position}, {2 * n_folds - 1} - {cycle_position}))",
        f"int((2 * before + n_labels) * {n_folds} div {2 * total_labels})",
    ]

    def imbalance_sql(fold_expr: str) -> str:
        fold_sizes = ", ".join(
            f"sum(if({fold_expr} = {k}, n_labels, 0))" for k in range(n_folds)
        )
        return f"coalesce(array_max(array({fold_sizes})) - array_min(array({fold_sizes})), 0)"

    _, best_expr = min(
        zip(ranked.selectExpr(*map(imbalance_sql, fold_exprs)).first(), fold_exprs)
    )
    return ranked.selectExpr(*clusters.columns, f"{best_expr} AS fold")
