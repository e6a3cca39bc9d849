"""Data integrity checks to run on a relational release before it is used."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.schemas import ACTIVITIES


def _aggregate_checks(
    df: DataFrame, row_count_expr: str, **violation_exprs: str
) -> DataFrame:
    """Sum the violation counts in a single pass and return one row per check."""
    totals = df.selectExpr(
        f"coalesce(sum({row_count_expr}), 0) AS n_checked",
        *[
            f"coalesce(sum({expr}), 0) AS {check}"
            for check, expr in violation_exprs.items()
        ],
    )
    results = totals.unpivot("n_checked", list(violation_exprs), "check_name", "n_bad")
    return results.select("check_name", "n_checked", "n_bad")


def check_release(
    activities: DataFrame, assays: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count null compound ids, dangling foreign keys, duplicates and unreferenced rows."""
    activity_counts = activities.groupBy("assay_id").agg(
        F.expr("count(*) AS n"), F.expr("count(compound_id) AS n_named")
    )
    known_targets = targets.selectExpr("target_id", "true AS target_known")
    known_assays = assays.join(known_targets, "target_id", "left").selectExpr(
        "assay_id", "target_known", "true AS assay_known"
    )
    dedup_keys = [c for c in ACTIVITIES if c not in ("activity_id", "release_no")]
    referenced_targets = assays.selectExpr("target_id", "true AS used").distinct()
    results = [
        _aggregate_checks(
            activity_counts.join(known_assays, "assay_id", "left"),
            "n",
            activity_no_compound="n - n_named",
            activity_unknown_assay="if(assay_known, 0, n)",
        ),
        _aggregate_checks(
            activities.groupBy(dedup_keys).count(),
            "count",
            activity_repeated="count - 1",
        ),
        _aggregate_checks(
            known_assays.join(activity_counts, "assay_id", "left"),
            "1",
            assay_no_target="if(target_known, 0, 1)",
            assay_unused="if(n IS NULL, 1, 0)",
        ),
        _aggregate_checks(
            targets.join(referenced_targets, "target_id", "left"),
            "1",
            target_unused="if(used, 0, 1)",
        ),
    ]
    return reduce(DataFrame.unionByName, results)
