"""Incremental batch and streaming updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.concurrency import run_concurrently
from assaymill.operators import measurements
from assaymill.plans import updates
from assaymill.plans.jobs import RELEASE
from assaymill.queries.tables import Tables
from assaymill.sources.keyed_table import KeyedTable
from assaymill.streaming import jobs
from assaymill.streaming.replay import replay


def _build_compound_table(tables: Tables, output_root: str) -> KeyedTable:
    table = KeyedTable(tables.spark, f"{output_root}/compounds", ["compound_id"])
    records_df = tables.read_wide("sdf_records")
    updates.upsert_records(
        table, records_df, f"{output_root}/first_quarantine", version=0
    )
    return table


def upsert_compounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the release's compounds, upsert all SDF files and return the changes.

    Each release creates a table version, and stale revisions never overwrite newer
    ones. ``change`` is ``inserted``, ``updated`` or ``kept``.
    """
    tables = Tables(spark, data_dir)
    output_root = tables.folder(output_dir)
    table = _build_compound_table(tables, output_root)
    updates.upsert_releases(
        table, tables.read("sdf_files"), f"{output_root}/quarantine"
    )
    changes_df = updates.diff_compounds(table.read(version=0), table.read())
    return changes_df.select(
        "compound_id", "revision", "mol_block", "n_atoms", "change"
    )


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store Morgan fingerprints, then recompute only new or changed structures.

    The result matches a full rebuild. ``recomputed`` flags the reprocessed compounds,
    and ``n_changed_bits`` counts the bits that changed for each.
    """
    tables = Tables(spark, data_dir)
    output_root = tables.folder(output_dir)
    compound_table = _build_compound_table(tables, output_root)
    fingerprint_table = KeyedTable(
        spark, f"{output_root}/fingerprints", ["compound_id"]
    )
    initial_df = compound_table.read(version=0)
    sdf_files_df = tables.read("sdf_files")
    initial_version, _ = run_concurrently(
        spark,
        lambda: updates.refresh_features(fingerprint_table, initial_df, ["morgan_fp"]),
        lambda: updates.upsert_releases(
            compound_table, sdf_files_df, f"{output_root}/quarantine"
        ),
    )
    updates.refresh_features(fingerprint_table, compound_table.read(), ["morgan_fp"])
    return updates.diff_bit_feature(
        fingerprint_table.read(initial_version), fingerprint_table.read(), "morgan_fp"
    )


def upsert_release_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: int = RELEASE,
) -> DataFrame:
    """Store the labels from earlier releases, upsert a release and return the changes.

    Only compound-assay pairs measured in the release are recomputed. ``change`` is
    ``new``, ``relabelled``, ``remeasured`` or ``same``.
    """
    tables = Tables(spark, data_dir)
    table = KeyedTable(
        spark, f"{tables.folder(output_dir)}/labels", measurements.PAIR_KEYS
    )
    measurements_df = tables.measurements()
    historical_df = measurements_df.filter(f"release_no < {int(release)}")
    table.upsert(measurements.resolve_consensus_with_potency(historical_df), version=0)
    updates.upsert_labels(table, measurements_df, release)
    return measurements.diff_labels(table.read(version=0), table.read())


def stream_sdf_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the SDF files into a compound table.

    The result is independent of arrival order. ``n_files`` counts the file paths that
    contained the compound. Invalid files and records are quarantined.
    """
    tables = Tables(spark, data_dir)
    job = jobs.CompoundIngest(spark, tables.folder(output_dir))
    output_columns = [
        "compound_id",
        "revision",
        "mol_block",
        "n_atoms",
        "n_bonds",
        "n_files",
    ]
    return replay(job, tables.read_wide("sdf_files")).select(output_columns)


def stream_label_consensus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the measurements into a table of consensus labels.

    Returns one row per compound and assay, with its vote counts and the timestamp of
    the latest vote. Later measurements can retract a label.
    """
    tables = Tables(spark, data_dir)
    unit_factors_df = tables.read("unit_factors")
    job = jobs.LabelConsensus(spark, tables.folder(output_dir), unit_factors_df)
    return replay(job, tables.read_wide("activities"))


def stream_screen_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the screening results into a table of each substance's latest outcomes.

    The latest test takes precedence even if it was inconclusive. Redelivered results
    are deduplicated.
    """
    tables = Tables(spark, data_dir)
    job = jobs.ScreenLabels(spark, tables.folder(output_dir))
    return replay(job, tables.read_wide("screen_results"))


def stream_weekly_hit_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the screening results into a table of hit rates by screen and week.

    A spike in the weekly rate suggests a fault in the screen. Late-arriving results are
    assigned to a week by event time (when they were tested).
    """
    tables = Tables(spark, data_dir)
    job = jobs.WeeklyHitRates(spark, tables.folder(output_dir))
    return replay(job, tables.read_wide("screen_results"))


def stream_feature_support(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the SDF records into a table of support counts per circular code.

    Revising a compound retracts its previous codes. Use the counts to tell when enough
    codes have become frequent to justify rebuilding the vocabulary.
    """
    tables = Tables(spark, data_dir)
    job = jobs.FeatureSupport(spark, tables.folder(output_dir))
    return replay(job, tables.read_wide("sdf_records"))
