"""Cross-validation fold assignment, with leakage and balance checks."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators import folds, splits, structures
from assaymill.operators.measurements import PAIR_KEYS
from assaymill.operators.pooling import with_structure_key
from assaymill.plans.jobs import RELEASE
from assaymill.queries.tables import Tables
from assaymill.sources.artefacts import save_table


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each compound its cluster and the fold derived from that cluster.

    Splitting by cluster keeps similar compounds in the same fold. An ``n_clusters``
    value other than 1 indicates a missing or conflicting mapping entry.
    """
    tables = Tables(spark, data_dir)
    return folds.assign_folds(tables.compound_ids(), tables.read("cluster_mapping"))


def fold_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds and structures that are mapped to more than one fold.

    Either kind of leakage inflates cross-validation scores. A valid mapping returns no
    rows.
    """
    tables = Tables(spark, data_dir)
    structures_df = with_structure_key(tables.molecules())
    return folds.find_leakage(structures_df, tables.read("cluster_mapping"))


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the compounds, clusters, labels and testable assays per fold.

    An assay is testable in a fold that contains both of its label classes. Compounds
    without a cluster are reported under fold -1.
    """
    tables = Tables(spark, data_dir)
    return folds.summarise_folds(tables.merged_labels(), tables.read("cluster_mapping"))


def balanced_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign whole clusters to folds to balance the label counts.

    Returns one row per cluster. Fold sizes differ by at most the label count of the
    largest cluster, regardless of input order.
    """
    tables = Tables(spark, data_dir)
    return folds.balanced_folds(tables.merged_labels(), tables.read("cluster_mapping"))


def scaffold_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cluster mapping that keeps each ring scaffold within one fold.

    Testing on unseen scaffolds shows whether a model generalises to new chemical
    series. Acyclic compounds form one group. Use the output table as a run's
    ``cluster_mapping`` input.
    """
    tables = Tables(spark, data_dir)
    split_df = splits.split_by_scaffold(structures.scaffold_groups(tables.molecules()))
    mapping_df = save_table(
        split_df, f"{tables.folder(output_dir)}/cluster_mapping.parquet"
    )
    splits.require_no_leakage(mapping_df, ["scaffold_key"], "fold")
    return mapping_df


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: int = RELEASE,
) -> DataFrame:
    """Split labels at a cut-off release and write separate train and test tables.

    Testing on later data best approximates prospective use of a model. Use either
    output table as a run's ``labels`` input.
    """
    tables = Tables(spark, data_dir)
    output_root = tables.folder(output_dir)
    split_df = splits.split_by_release(tables.measurements(), cut_off)
    train_df, test_df = (
        save_table(
            split_df.filter(f"split = '{split}'"),
            f"{output_root}/labels_{split}.parquet",
        )
        for split in ("train", "test")
    )
    splits.require_no_leakage(train_df.union(test_df), PAIR_KEYS, "split")
    return train_df.union(test_df)
