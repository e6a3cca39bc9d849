"""Labels and potencies aggregated by target."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators import targets
from assaymill.queries.tables import Tables


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assay results into one label and potency per compound and target.

    The label is a majority vote with one vote per assay, regardless of replicate count.
    A tie produces no label. The potency is the median of the per-assay medians.
    """
    tables = Tables(spark, data_dir)
    return targets.target_labels_with_potency(
        tables.labels_with_potency(), tables.read("assays")
    )


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable labels by organism and target family, with subtotals.

    ``depth`` is 2 for a family, 1 for an organism and 0 for the grand total; ``*``
    marks a rolled-up dimension. The counts show where there is data to train models.
    """
    tables = Tables(spark, data_dir)
    return targets.coverage(
        tables.merged_labels(), tables.read("assays"), tables.read("targets")
    )


def compound_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compound's top two targets by potency and its target hit count.

    A large potency gap between the top two indicates a selective compound.
    """
    return targets.selectivity(target_labels(spark, data_dir))


def approx_potency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate potency quantiles for each target.

    The 10th, 50th and 90th percentiles show whether the label thresholds suit a target.
    """
    tables = Tables(spark, data_dir)
    return targets.potency_quantiles(tables.measurements(), tables.read("assays"))
