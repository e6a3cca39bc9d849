"""Metrics for how well scores separate actives from inactives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assaymill.operators.skew import with_running_total


def area_under_roc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC ``auc`` of ``score`` for each group.

    Groups without both ``label`` values, 1 and -1, are dropped. The AUC is the fraction
    of active-inactive pairs in which the active scores higher, with ties counting half.
    A running total of the inactives below each score avoids enumerating the pairs.
    """
    counts_by_score = predictions.groupBy(*keys, "score").agg(
        expr("count_if(label = 1) AS actives"),
        expr("count_if(label = -1) AS inactives"),
    )
    return (
        with_running_total(
            counts_by_score, "beaten", ["score"], keys, weight="inactives"
        )
        .groupBy(*keys)
        .agg(
            expr("sum(actives) AS n_active"),
            expr("sum(inactives) AS n_inactive"),
            expr("sum(actives * (beaten + inactives / 2)) AS wins"),
        )
        .filter("n_active > 0 AND n_inactive > 0")
        .selectExpr(*keys, "n_active", "n_inactive", "wins / n_active / n_inactive auc")
    )
