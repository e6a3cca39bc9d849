"""Filter the sparse compound-by-assay label matrix and join it to structures.

``labels`` is always a table of ``compound_id``, ``assay_id`` and ``label``, with one
row per compound-assay pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, expr, lit, when

from assaymill.functions.arrays import collect_sorted_map
from assaymill.operators.skew import (
    with_join_hint,
    reset_partitioning,
    with_running_total,
)
from assaymill.schemas import LABELS, conform
from assaymill.scratch import discard, materialise, materialise_and_count

LABEL_LISTS = ["map_keys(labels) AS label_ids", "map_values(labels) AS label_values"]


def _label_count_aggregates() -> list:
    return [
        expr("count_if(label = 1) AS n_active"),
        expr("count_if(label = -1) AS n_inactive"),
    ]


def by_compound(labels: DataFrame) -> DataFrame:
    """Aggregate each compound's ``labels`` into a map sorted by assay, with counts.

    ``n_open`` counts the assays where the compound was tested but has a null label.
    """
    has_label = expr("label IS NOT NULL")
    return (
        conform(labels, LABELS, "labels")
        .groupBy("compound_id")
        .agg(
            collect_sorted_map("assay_id", "label", has_label).alias("labels"),
            *_label_count_aggregates(),
            expr("count_if(label IS NULL) AS n_open"),
        )
    )


def merge(
    compounds: DataFrame, labels: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Join the ``by_compound`` columns to ``compounds``, dropping unmatched labels."""
    compound_labels = by_compound(labels)
    if not keep_unlabelled:
        compound_labels = compound_labels.filter("n_active + n_inactive > 0")
    join_type = "left" if keep_unlabelled else "inner"
    count_columns = ["n_active", "n_inactive", "n_open"]
    return compounds.join(
        compound_labels.hint("merge"), "compound_id", join_type
    ).selectExpr(
        *compounds.columns,
        "coalesce(labels, map()) AS labels",
        *[f"int(coalesce({column}, 0)) AS {column}" for column in count_columns],
    )


def filter_by_compounds(labels: DataFrame, compounds: DataFrame) -> DataFrame:
    """Return the non-null labels of the given compounds."""
    compound_ids = reset_partitioning(
        compounds.select("compound_id").distinct(), "compound_id"
    )
    return labels.filter("label IS NOT NULL").join(
        compound_ids, "compound_id", "left_semi"
    )


def find_unmatched_compounds(parsed_records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the compound ids that ``merge`` drops, with a ``reason`` and label count."""
    from_records = parsed_records.filter("compound_id IS NOT NULL").selectExpr(
        "compound_id", "status = 'ok' AS sound", "0 AS n_labels"
    )
    from_labels = labels.filter("label IS NOT NULL").selectExpr(
        "compound_id", "boolean(NULL) AS sound", "1 AS n_labels"
    )
    reason = """CASE WHEN sound THEN 'no_label' WHEN NOT sound THEN 'rejected_structure'
        ELSE 'no_structure' END AS reason"""
    return (
        from_records.unionByName(from_labels)
        .groupBy("compound_id")
        .agg(expr("bool_or(sound) AS sound"), expr("sum(n_labels) AS n_labels"))
        .filter("(sound IS TRUE) != (n_labels > 0)")
        .selectExpr("compound_id", reason, "n_labels")
    )


def assay_stats(labels: DataFrame) -> DataFrame:
    """Count active, inactive, conflicting and undecided compounds per assay."""
    return labels.groupBy("assay_id").agg(
        expr("count(*) AS n_compounds"),
        *_label_count_aggregates(),
        expr("count_if(conflict) AS n_conflict"),
        expr("count_if(label IS NULL AND NOT conflict) AS n_undecided"),
        expr("try_divide(count_if(label = 1), count(label)) AS active_share"),
    )


def find_frequent_hitters(
    target_labels: DataFrame, min_targets: int = 10, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Find compounds that hit significantly more targets than the hit rates predict.

    Labels are per target because assays of the same target are not independent. The
    probability of an active label is the smoothed hit rate of the target's other
    compounds. ``surprise`` is the negative log of Hoeffding's bound on the probability
    of at least that many hits, and the threshold comes from the Benjamini-Hochberg
    procedure. The labels are scanned twice.
    """
    non_null_labels = target_labels.select("compound_id", "target_id", "label").dropna()
    target_counts = with_join_hint(
        materialise(
            non_null_labels.groupBy("target_id").agg(*_label_count_aggregates())
        )
    )
    hit_probability = (
        "(n_active - int(label = 1) + 1) / (n_active + n_inactive + 1) AS p"
    )
    misses = "(n_targets - n_active)"
    surprise_expr = f"""round(if(n_active <= n_expected, 0,
        n_active * ln(n_active / n_expected)
        + coalesce({misses} * ln({misses} / (n_targets - n_expected)), 0)), 6)"""
    scored, n_tests = materialise_and_count(
        non_null_labels.join(target_counts, "target_id")
        .selectExpr("compound_id", "label", hit_probability)
        .groupBy("compound_id")
        .agg(
            expr("count(*) AS n_targets"),
            expr("count_if(label = 1) AS n_active"),
            expr("sum(p) AS n_expected"),
        )
        .filter(f"n_targets >= {int(min_targets)}")
        .withColumn("surprise", expr(surprise_expr))
    )
    ranked = with_running_total(scored, "place", [desc("surprise"), "compound_id"])
    critical_value = false_discovery_rate * (col("place") + 1) / max(n_tests, 1)
    significant = ranked.filter(exp(-col("surprise")) <= critical_value)
    (threshold,) = significant.agg(F.min("surprise")).first()
    return scored.filter(col("surprise") >= lit(threshold))


def find_supported_assays(labels: DataFrame, min_each: int = 10) -> DataFrame:
    """Return the ids of assays with at least ``min_each`` labels in each class."""
    counts = labels.groupBy("assay_id").agg(*_label_count_aggregates())
    supported = counts.filter(f"least(n_active, n_inactive) >= {int(min_each)}")
    return supported.select("assay_id")


def filter_by_assays(labels: DataFrame, assays: DataFrame) -> DataFrame:
    """Return the non-null labels of the given assays, joined to the assay columns."""
    return labels.filter("label IS NOT NULL").join(materialise(assays), "assay_id")


def with_task_numbers(assays: DataFrame) -> DataFrame:
    """Add ``task_no``, a zero-based index ordered by assay id."""
    return with_running_total(assays, "task_no", ["assay_id"])


def core(labels: DataFrame, min_each: int = 5, min_per_compound: int = 5) -> DataFrame:
    """Return the largest submatrix in which every assay and compound has enough labels.

    An assay needs at least ``min_each`` labels in each class. Dropping an assay can put
    a compound below ``min_per_compound`` and vice versa, so both are pruned until
    convergence. The matrix is materialised once; each iteration only subtracts the
    dropped labels from the remaining counts.
    """
    matrix = materialise(labels.select(*LABELS).dropna())
    node_keys = ["is_assay", "id"]
    edges = matrix.selectExpr(
        """stack(2, true, assay_id, compound_id, false, compound_id, assay_id)
            AS (is_assay, id, crossing)""",
        "label",
    )
    is_below_minimum = expr(
        f"""if(is_assay, least(n_active, n_inactive) < {int(min_each)},
            n_active + n_inactive < {int(min_per_compound)})"""
    )
    counts = materialise(edges.groupBy(node_keys).agg(*_label_count_aggregates()))
    while not (nodes_to_drop := counts.filter(is_below_minimum)).isEmpty():
        dropped_counts = (
            edges.join(nodes_to_drop.select(node_keys), node_keys, "left_semi")
            .groupBy(expr("NOT is_assay"), "crossing")
            .agg(*_label_count_aggregates())
            .toDF(*node_keys, "lost_active", "lost_inactive")
        )
        remaining_exprs = [
            f"n_{x} - coalesce(lost_{x}, 0) AS n_{x}" for x in ("active", "inactive")
        ]
        updated_counts = (
            counts.filter(~is_below_minimum)
            .join(dropped_counts, node_keys, "left")
            .selectExpr(*node_keys, *remaining_exprs)
        )
        counts, previous_counts = materialise(updated_counts), counts
        discard(previous_counts)
    for node_filter, key in (("is_assay", "assay_id"), ("NOT is_assay", "compound_id")):
        matrix = matrix.join(
            counts.filter(node_filter).selectExpr(f"id AS {key}"), key, "left_semi"
        )
    return matrix.select(*LABELS)


def top_assays_by_label_count(labels: DataFrame, n: int) -> list[str]:
    """Return the ``n`` assay ids with the most labels, breaking ties by ascending id."""
    counts = labels.filter("label IS NOT NULL").groupBy("assay_id").count()
    return [row.assay_id for row in counts.orderBy(desc("count"), "assay_id").take(n)]


def pivot_labels(labels: DataFrame, assay_ids: Sequence[str | None]) -> DataFrame:
    """Pivot labels into a wide table with one ``label_<n>`` column per given assay.

    Each column stores its assay under the ``assay_id`` metadata key.
    """
    columns = [
        F.max(when(col("assay_id") == assay_id, col("label"))).alias(
            f"label_{n}", metadata={"assay_id": assay_id} if assay_id else {}
        )
        for n, assay_id in enumerate(assay_ids, 1)
    ]
    selected = labels.filter("label IS NOT NULL").filter(
        col("assay_id").isin(*assay_ids)
    )
    return selected.groupBy("compound_id").agg(*columns)
