"""Split datasets by ring scaffold or release, without a precomputed cluster mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from assaymill.operators.folds import N_FOLDS
from assaymill.operators.measurements import PAIR_KEYS
from assaymill.operators.skew import with_group_aggregates, with_running_total
from assaymill.scratch import materialise


class LeakageError(ValueError):
    """Raised when the same key appears in more than one split."""


def require_no_leakage(df: DataFrame, keys: Sequence[str], split_col: str) -> None:
    """Raise ``LeakageError`` if rows with the same ``keys`` differ in ``split_col``."""
    leak_flags = df.groupBy(*keys).agg(
        expr(f"min({split_col}) < max({split_col}) AS leaks")
    )
    if leaked_key := leak_flags.filter("leaks").drop("leaks").first():
        raise LeakageError(f"{leaked_key.asDict()} lies in more than one {split_col}")


def split_by_scaffold(scaffolds: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Build a cluster mapping with one cluster per ``scaffold_key``, including null.

    Clusters are numbered by descending size and assigned to folds round-robin, so fold
    sizes differ by at most the size of the largest cluster.
    """
    keyed = scaffolds.selectExpr(
        "compound_id", "scaffold_key", "coalesce('#' || scaffold_key, '') AS scaffold"
    )
    scaffold_counts = keyed.groupBy("scaffold").agg(expr("count(*) AS group_size"))
    clusters = with_running_total(
        scaffold_counts, "cluster_id", [desc("group_size"), "scaffold"]
    )
    assignments = keyed.join(materialise(clusters), "scaffold").drop("scaffold")
    return assignments.selectExpr("*", f"int(cluster_id % {int(n_folds)}) AS fold")


def split_by_release(measurements: DataFrame, cutoff: int) -> DataFrame:
    """Assign each compound-assay pair a label and a temporal ``split``.

    Pairs labelled before release ``cutoff`` go to ``train``. Their labels use only
    measurements before the cutoff, so later data cannot leak into them. Pairs are
    dropped if the measurements used conflict. ``n_train`` is the number of training
    labels in the assay.
    """
    before_cutoff = f"release_no < {int(cutoff)}"
    pairs = (
        measurements.filter("compound_id IS NOT NULL AND label IS NOT NULL")
        .groupBy(PAIR_KEYS)
        .agg(
            expr("min(release_no) AS first_release"),
            expr(f"if(bool_or({before_cutoff}), 'train', 'test') AS split"),
            expr(
                f"coalesce(min(label) FILTER (WHERE {before_cutoff}), min(label)) AS label"
            ),
            expr(
                f"coalesce(max(label) FILTER (WHERE {before_cutoff}), max(label)) AS other"
            ),
        )
    )
    consistent_pairs = materialise(pairs.filter("label = other").drop("other"))
    n_train = expr("count_if(split = 'train') AS n_train")
    return with_group_aggregates(consistent_pairs, ["assay_id"], n_train).select(
        *consistent_pairs.columns, "n_train"
    )
