"""Derive labels and hit rates from a screening feed, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_LABEL_SQL = (
    "CASE lower(trim(outcome)) WHEN 'active' THEN 1 WHEN 'inactive' THEN -1 END"
)


def get_latest_outcomes(results: DataFrame) -> DataFrame:
    """Return the label of the latest result for each substance and screen.

    Redelivered rows are deduplicated. Null timestamps sort earliest, and ties are
    broken by the highest ``result_id``.
    """
    keys = ["substance_id", "screen_id"]
    deduped = results.selectExpr(
        *keys, "tested_at", "result_id", "target_id", f"{_LABEL_SQL} AS label"
    ).distinct()
    latest = deduped.groupBy(keys).agg(
        expr("count(*) AS n_results"),
        expr("max(struct(tested_at, result_id, target_id, label)) AS last"),
    )
    return latest.select(
        *keys, "n_results", "last.result_id", "last.target_id", "last.label"
    )


def outcomes_to_labels(outcomes: DataFrame) -> DataFrame:
    """Convert labelled outcomes to the label schema, prefixing substance and screen ids."""
    return outcomes.filter("label IS NOT NULL").selectExpr(
        "concat('SUB', substance_id) AS compound_id",
        "concat('SCR', screen_id) AS assay_id",
        "target_id",
        "label",
    )


def weekly_hit_rates(results: DataFrame) -> DataFrame:
    """Compute hit rate and mean finite response per screen and week (starting Monday)."""
    deduped = (
        results.filter("tested_at IS NOT NULL")
        .selectExpr(
            "result_id",
            "screen_id",
            "trunc(date(tested_at), 'week') AS week_start",
            f"{_LABEL_SQL} AS label",
            "if(abs(response) < double('inf'), response, NULL) AS response",
        )
        .distinct()
    )
    return deduped.groupBy("screen_id", "week_start").agg(
        expr("count(*) AS n_results"),
        expr("count_if(label = 1) AS n_active"),
        expr("count_if(label = 1) / count(*) AS hit_rate"),
        expr("if(abs(avg(response)) <= 1e-9, 0D, avg(response)) AS mean_response"),
    )
