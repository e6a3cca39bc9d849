"""Queries for measurements, derived labels and the compound-by-assay label matrix."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators import assay_pairs, label_matrix, measurements, targets
from assaymill.queries.tables import Tables
from assaymill.scratch import materialise
from assaymill.sources.artefacts import save_table
from assaymill.sources.tables import read_table


def standardise_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each measurement to nanomolar and derive its potency and label.

    Potency is the negative log10 of the molar value. ``problem`` explains why a row has
    no value; such a row may still be labelled from its activity comment.
    """
    derived_columns = ["problem", "relation", "value_nm", "potency", "label"]
    measurements_df = Tables(spark, data_dir).measurements()
    return measurements_df.select(
        "activity_id", *measurements.PAIR_KEYS, *derived_columns
    )


def measurement_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejected measurements and return their counts by reason and unit.

    Every measurement is either rejected or contributes to the labels. A high count for
    one unit usually means that it is missing from the unit conversion table.
    """
    tables = Tables(spark, data_dir)
    rejected_df = measurements.rejected_measurements(tables.measurements())
    path = f"{tables.folder(output_dir)}/rejected_measurements.parquet"
    return measurements.summarise_rejects(save_table(rejected_df, path))


def process_assays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one label and median potency per compound and assay.

    ``n`` counts the usable replicates. If they disagree, the label is null and
    ``conflict`` is set. Censored values (e.g. ``>``) are excluded from ``p_median``.
    """
    path = Tables(spark, data_dir).build("process_assays", output_dir)
    return read_table(spark, path)


def replicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the variability of potency across replicate measurements.

    Returns one row per compound and assay. This variability is the noise floor for any
    model of these potencies.
    """
    return measurements.replicate_stats(Tables(spark, data_dir).measurements())


def replicate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that differ from their replicates by 100-fold or more.

    ``gap`` is the distance from the median in log units, and ``unit_slip`` flags gaps
    consistent with a unit error. These rows should be checked against their source.
    """
    return measurements.find_replicate_outliers(Tables(spark, data_dir).measurements())


def frequent_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds that are active on significantly more targets than expected.

    Such compounds often interfere with the assay rather than bind its target, which
    misleads a model. ``n_expected`` is the number of hits expected by chance. The false
    discovery rate is controlled at 5%.
    """
    tables = Tables(spark, data_dir)
    target_labels_df = targets.target_labels(tables.labels(), tables.read("assays"))
    return label_matrix.find_frequent_hitters(materialise(target_labels_df))


def assay_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, inactive, conflicting and undecided compounds per assay.

    ``active_share`` is computed over active and inactive compounds only, and indicates
    the task's class imbalance.
    """
    return label_matrix.assay_stats(Tables(spark, data_dir).labels())


def merge_assays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join structures to their labels and write the input table for all feature jobs.

    Returns one row per labelled compound. ``label_ids`` holds its assay ids in
    ascending order, and ``label_values`` holds the corresponding labels (1 or -1).
    """
    tables = Tables(spark, data_dir)
    path = tables.build_merged(tables.run_config(output_dir))
    return read_table(spark, path).selectExpr(
        "compound_id",
        "dataset",
        "n_atoms",
        *label_matrix.LABEL_LISTS,
        "n_active",
        "n_inactive",
    )


def merge_keep_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all compounds with their labels, including unlabelled compounds.

    Use this variant of the merge for prediction. ``n_open`` counts the assays that
    tested a compound but produced no label.
    """
    tables = Tables(spark, data_dir)
    merged_df = label_matrix.merge(
        tables.compound_ids(), tables.labels(), keep_unlabelled=True
    )
    return merged_df.selectExpr("compound_id", *label_matrix.LABEL_LISTS, "n_open")


def unmatched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compounds that have a structure or labels, but not both.

    The merge drops these compounds. ``reason`` is ``no_label``, ``no_structure``, or
    ``rejected_structure`` if fixing an invalid record would recover the labels.
    """
    tables = Tables(spark, data_dir)
    return label_matrix.find_unmatched_compounds(tables.records(), tables.labels())


def supported_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of assays with at least ten actives and ten inactives.

    Smaller assays have too little data for training or evaluation. ``task_no`` is the
    assay's output index in a multitask model.
    """
    labels_df = materialise(Tables(spark, data_dir).merged_labels())
    tasks_df = label_matrix.with_task_numbers(
        label_matrix.find_supported_assays(labels_df)
    )
    supported_df = label_matrix.filter_by_assays(labels_df, tasks_df)
    return supported_df.select("compound_id", "assay_id", "task_no", "label")


def label_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the label matrix until every assay and compound has enough labels.

    Each remaining assay has at least five actives and five inactives, and each compound
    at least five labels, all counted after pruning.
    """
    return label_matrix.core(Tables(spark, data_dir).merged_labels())


def label_pivot(spark: SparkSession, data_dir: str, n_assays: int = 8) -> DataFrame:
    """Pivot the assays with the most labels into one column each.

    Each column's metadata identifies its assay. Returns one row per compound labelled
    in any of these assays, for tools that require a dense table.
    """
    labels_df = materialise(
        Tables(spark, data_dir).labels().filter("label IS NOT NULL")
    )
    top_assays = label_matrix.top_assays_by_label_count(labels_df, n_assays)
    return label_matrix.pivot_labels(
        labels_df, top_assays + [None] * (n_assays - len(top_assays))
    )


def assay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the labels of all assay pairs that share at least ten compounds.

    ``phi`` is the correlation coefficient, or null if either assay's labels are
    constant. Highly correlated assays can be pooled, or can benefit from joint training
    in a multitask model.
    """
    return assay_pairs.assay_correlation(Tables(spark, data_dir).labels())
