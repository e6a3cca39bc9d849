"""Convert raw measurements into one activity label per compound and assay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from assaymill.operators.skew import aggregate_with_median, with_join_hint
from assaymill.schemas import ASSAYS, MEASUREMENTS, TARGETS, UNIT_FACTORS, conform
from assaymill.scratch import materialise

ACTIVE_MAX_NM = 1_000.0
INACTIVE_MIN_NM = 10_000.0

PAIR_KEYS = ["compound_id", "assay_id"]
# Matches measured potencies, excluding censored values (upper or lower bounds).
IS_EXACT_SQL = "relation IN ('=', '~')"

_ASSAY_COLUMNS = ["assay_type", "confidence_score", "target_id", "organism"]


def flatten_release(
    activities: DataFrame, assays: DataFrame, targets: DataFrame
) -> DataFrame:
    """Denormalise a release by left-joining assay and target metadata to measurements."""
    assays = conform(assays, ASSAYS, "assays").select(*ASSAYS)
    targets = conform(targets, TARGETS, "targets").select("target_id", "organism")
    # Join the two small tables first so the large table is joined only once.
    assay_metadata = with_join_hint(assays.join(targets, "target_id", "left"))
    return (
        conform(activities, MEASUREMENTS, "activities")
        .select(*MEASUREMENTS)
        .join(assay_metadata, "assay_id", "left")
        .select(*MEASUREMENTS, *_ASSAY_COLUMNS)
    )


def flatten_published(
    activities: DataFrame,
    molecule_dictionary: DataFrame,
    assays: DataFrame,
    target_dictionary: DataFrame,
) -> DataFrame:
    """Denormalise ``schemas.PUBLISHED_TABLES`` like ``flatten_release``, using public ids."""
    compound_ids = molecule_dictionary.selectExpr(
        "molregno", "chembl_id AS compound_id"
    )
    assay_metadata = with_join_hint(assays.join(target_dictionary, "tid", "left"))
    return (
        activities.join(compound_ids, "molregno", "left")
        .join(assay_metadata, "assay_id", "left")
        .withColumn("assay_id", expr("coalesce(chembl_id, string(assay_id))"))
        .withColumnRenamed("tid", "target_id")
        .select(*MEASUREMENTS, *_ASSAY_COLUMNS)
    )


def standardise(
    activities: DataFrame,
    unit_factors: DataFrame,
    active_max_nm: float = ACTIVE_MAX_NM,
    inactive_min_nm: float = INACTIVE_MIN_NM,
) -> DataFrame:
    """Convert measurements to nanomolar and label them 1 (active), -1 (inactive) or null.

    Adds ``problem`` for invalid rows, and ``relation``, ``value_nm`` and ``potency``
    for valid ones. A censored value determines a label only if every value in its range
    gives that label. If the value is inconclusive, the label falls back to the activity
    comment. ``usable`` flags rows with a compound id and either a valid value or a
    label. Also supports streaming DataFrames.
    """
    if not 0 < active_max_nm < inactive_min_nm:
        raise ValueError("thresholds must satisfy 0 < active_max_nm < inactive_min_nm")
    activities = conform(activities, MEASUREMENTS, "measurements")
    factors = conform(unit_factors, UNIT_FACTORS, "unit factors").select(*UNIT_FACTORS)
    validated = activities.join(
        factors, expr("trim(standard_units) = unit"), "left"
    ).selectExpr(
        *activities.columns,
        "standard_value * to_nm AS _nm",
        """CASE
            WHEN standard_value IS NULL THEN 'no_value'
            WHEN to_nm IS NULL THEN 'unit'
            WHEN NOT (standard_value * to_nm > 0
                AND standard_value * to_nm < double('inf')) THEN 'bad_value'
            WHEN (trim(standard_relation) IN ('=', '~', '<', '<=', '>', '>='))
                IS NOT TRUE THEN 'relation'
        END AS problem""",
    )
    cleaned = validated.selectExpr(
        *activities.columns,
        "problem",
        "if(problem IS NULL, trim(standard_relation), NULL) AS relation",
        "if(problem IS NULL, _nm, NULL) AS value_nm",
    )
    labelled = cleaned.selectExpr(
        "*",
        "9 - log10(value_nm) AS potency",
        f"""CASE
            WHEN value_nm <= {active_max_nm}D AND relation NOT LIKE '>%' THEN 1
            WHEN value_nm >= {inactive_min_nm}D AND relation NOT LIKE '<%' THEN -1
            WHEN lower(trim(activity_comment)) = 'active' THEN 1
            WHEN lower(trim(activity_comment)) IN ('inactive', 'not active') THEN -1
        END AS label""",
    )
    is_usable = "compound_id IS NOT NULL AND (problem IS NULL OR label IS NOT NULL)"
    return labelled.selectExpr("*", f"{is_usable} AS usable")


def consensus_aggregates() -> list[Column]:
    """Return aggregates for the consensus ``label``, ``conflict`` flag and row count ``n``."""
    return [
        expr("if(min(label) = max(label), min(label), NULL) AS label"),
        expr("coalesce(min(label) < max(label), false) AS conflict"),
        expr("count(*) AS n"),
    ]


def resolve_consensus(measurements: DataFrame) -> DataFrame:
    """Aggregate standardised replicates into one label per pair, null on ``conflict``."""
    return measurements.filter("usable").groupBy(PAIR_KEYS).agg(*consensus_aggregates())


def resolve_consensus_with_potency(measurements: DataFrame) -> DataFrame:
    """Return the ``resolve_consensus`` columns plus ``p_median``, the median exact potency."""
    exact_potency = f"if({IS_EXACT_SQL}, potency, NULL)"
    usable = measurements.filter("usable")
    return aggregate_with_median(
        usable, PAIR_KEYS, consensus_aggregates(), exact_potency, "p_median"
    )


def aggregate_label_votes(measurements: DataFrame) -> DataFrame:
    """Compute consensus labels using only running aggregates, for use in streaming."""
    label, conflict, _ = consensus_aggregates()
    labelled = measurements.filter("compound_id IS NOT NULL AND label IS NOT NULL")
    return labelled.groupBy(PAIR_KEYS).agg(
        expr("count_if(label = 1) AS n_active"),
        expr("count_if(label = -1) AS n_inactive"),
        conflict,
        label,
        expr("max(measured_at) AS last_measured_at"),
    )


def rejected_measurements(measurements: DataFrame) -> DataFrame:
    """Return unusable standardised rows with their original columns and a ``reason``."""
    reason = "if(compound_id IS NULL, 'no_compound', problem) AS reason"
    return measurements.filter("NOT usable").selectExpr(*MEASUREMENTS, reason)


def summarise_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejected rows by reason and unit, with the lowest activity id as an example."""
    units = expr("coalesce(trim(standard_units), '') AS units")
    return rejects.groupBy("reason", units).agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT assay_id) AS n_assays"),
        expr("min(activity_id) AS first_activity_id"),
    )


def replicate_stats(measurements: DataFrame) -> DataFrame:
    """Return the potency range, median and standard deviation of each replicated pair."""
    exact = measurements.filter(f"compound_id IS NOT NULL AND {IS_EXACT_SQL}")
    aggregates = [
        expr("count(*) AS n"),
        expr("min(potency) AS p_min"),
        expr("max(potency) AS p_max"),
        expr("if(stddev(potency) < 1e-9, 0D, stddev(potency)) AS p_stddev"),
    ]
    return (
        aggregate_with_median(exact, PAIR_KEYS, aggregates, "potency", "p_median")
        .filter("n >= 2")
        .select(*PAIR_KEYS, "n", "p_min", "p_median", "p_max", "p_stddev")
    )


def find_replicate_outliers(measurements: DataFrame, min_gap: float = 2.0) -> DataFrame:
    """Find exact measurements at least ``min_gap`` log units from their pair's median.

    At least three replicates are needed to identify the outlier. A gap within 0.5 of 3,
    6, ... is flagged as ``unit_slip``, a likely unit error such as nanomolar recorded
    as micromolar.
    """
    exact = measurements.filter(f"compound_id IS NOT NULL AND {IS_EXACT_SQL}")
    aggregates = [expr("count(*) AS n")]
    pair_stats = aggregate_with_median(
        exact, PAIR_KEYS, aggregates, "potency", "p_median"
    )
    return (
        exact.join(with_join_hint(materialise(pair_stats.filter("n >= 3"))), PAIR_KEYS)
        .selectExpr(
            "activity_id",
            *PAIR_KEYS,
            "n",
            "p_median",
            "round(potency - p_median, 6) AS gap",
        )
        .filter(f"abs(gap) >= {float(min_gap)}D")
        .selectExpr("*", "abs(gap) > 2.5 AND (abs(gap) + 0.5) % 3 < 1 AS unit_slip")
    )


def diff_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` with their ``old_label`` and ``change`` type."""
    old_labels = before.selectExpr(*PAIR_KEYS, "label AS old_label", "n AS old_n")
    change_type = """CASE
        WHEN old_n IS NULL THEN 'new'
        WHEN NOT label <=> old_label THEN 'relabelled'
        WHEN n > old_n THEN 'remeasured'
        ELSE 'same' END AS change"""
    return after.join(old_labels, PAIR_KEYS, "left").selectExpr(
        *after.columns, "old_label", change_type
    )
