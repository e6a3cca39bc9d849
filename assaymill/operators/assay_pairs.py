"""Pairwise label agreement and correlation of assays over their shared compounds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, lit

from assaymill.operators.skew import TILE_ROWS, tiled_join
from assaymill.schemas import LABELS
from assaymill.scratch import materialise

# Cells of an assay pair's 2x2 contingency table, as (active in a, active in b).
_CONTINGENCY_CELLS = {
    "n_both_active": (True, True),
    "n_only_a": (True, False),
    "n_only_b": (False, True),
    "n_both_inactive": (False, False),
}


def _with_control_bits(labels: DataFrame, n_controls: int) -> DataFrame:
    """Add ``control``: a unique bit for each of the most tested compounds, else 0."""
    counts = labels.groupBy("compound_id").count()
    controls = counts.orderBy(desc("count"), "compound_id").take(n_controls)
    control_ids = lit([row.compound_id for row in controls]).cast("array<string>")
    indexed = labels.withColumn(
        "control", array_position(control_ids, col("compound_id"))
    )
    control_bit = expr("if(control = 0, 0L, shiftleft(1L, int(control) - 1))")
    return indexed.withColumn("control", control_bit)


def assay_correlation(
    labels: DataFrame, min_common: int = 10, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute label agreement and the phi coefficient for pairs of assays.

    Only pairs that share at least ``min_common`` compounds are returned.

    A control compound tested in every assay would turn the self-join into a cross join.
    A qualifying pair must also share a compound outside the ``min_common - 1`` most
    tested, so those can be excluded from the join: their labels are stored as per-assay
    bitmasks and added to the counts afterwards. Assays too small to qualify are dropped
    first, and the remaining hot keys are split into tiles to limit skew.
    """
    labels = materialise(labels.select(*LABELS).dropna())
    flagged_labels = _with_control_bits(labels, min(min_common - 1, 64))
    assays = materialise(
        flagged_labels.groupBy("assay_id")
        .agg(
            expr("count(*) AS n"),
            expr("bit_or(if(label = 1, control, 0)) AS active"),
            expr("bit_or(if(label = -1, control, 0)) AS inactive"),
        )
        .filter(f"n >= {int(min_common)}")
    )
    non_control_labels = flagged_labels.filter("control = 0").join(
        assays, "assay_id", "left_semi"
    )

    def select_labels(side: str) -> DataFrame:
        columns = [f"assay_id AS assay_{side}", f"label = 1 AS active_{side}"]
        return non_control_labels.selectExpr("compound_id", *columns)

    def select_masks(side: str) -> DataFrame:
        columns = [f"assay_id AS assay_{side}", f"struct(active, inactive) AS {side}"]
        return assays.selectExpr(*columns)

    mask_fields = {True: "active", False: "inactive"}
    count_exprs = [
        expr(f"count_if(active_a = {a} AND active_b = {b}) AS {cell}")
        for cell, (a, b) in _CONTINGENCY_CELLS.items()
    ]
    counts_with_controls = [
        f"{cell} + bit_count(a.{mask_fields[a]} & b.{mask_fields[b]}) AS {cell}"
        for cell, (a, b) in _CONTINGENCY_CELLS.items()
    ]
    contingency_counts = (
        tiled_join(select_labels("a"), select_labels("b"), ["compound_id"], tile_rows)
        .filter("assay_a < assay_b")
        .groupBy("assay_a", "assay_b")
        .agg(*count_exprs)
        .join(select_masks("a"), "assay_a")
        .join(select_masks("b"), "assay_b")
        .selectExpr("assay_a", "assay_b", *counts_with_controls)
    )
    phi_sql = """try_divide(
        double(n_both_active) * n_both_inactive - double(n_only_a) * n_only_b,
        sqrt(double(n_both_active + n_only_a) * (n_both_inactive + n_only_b)
            * (n_both_active + n_only_b) * (n_both_inactive + n_only_a)))"""
    return contingency_counts.selectExpr(
        "assay_a",
        "assay_b",
        f"{' + '.join(_CONTINGENCY_CELLS)} AS n_common",
        "n_both_active + n_both_inactive AS n_agree",
        "n_both_active",
        f"if(abs({phi_sql}) <= 1e-12, 0D, {phi_sql}) AS phi",
    ).filter(f"n_common >= {int(min_common)}")
