"""Release ingestion: SDF files, records, compounds and the relational tables."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators import compounds, integrity
from assaymill.plans.jobs import NUM_SHARDS, RELEASE
from assaymill.queries.tables import Tables
from assaymill.sources.artefacts import report_path
from assaymill.sources.sdf import read_shards
from assaymill.sources.tables import read_table

_RELATIONAL_TABLES = ("activities", "assays", "targets")


def unpack_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: int = RELEASE,
) -> DataFrame:
    """Unpack a release's files and return each file's status, size and record count.

    The status is ``ok``, ``skipped`` (by file name) or ``unreadable`` (invalid gzip or
    UTF-8). Bad files are quarantined and do not fail the release.
    """
    tables = Tables(spark, data_dir)
    path = tables.build("unpack_release", output_dir, "sdf_files", release=release)
    return read_table(spark, report_path(path, "files")).drop("release_no")


def shard_sdf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write the input records to evenly sized shards and read them back.

    Input file sizes are heavily skewed, so sharding balances the parsing work. Records
    are not split, dropped or validated here.
    """
    tables = Tables(spark, data_dir)
    path = tables.build("shard_sdf", output_dir, "sdf_files", num_shards=num_shards)
    return read_shards(spark, path, num_shards)


def sdf_record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each SDF record.

    ``status`` is ``ok`` or the first failed check among ``empty``, ``glued``,
    ``header``, ``no_atoms``, ``atoms``, ``bonds``, ``no_end`` and ``no_id``. The id is
    included even for an invalid record so that its depositor can be notified.
    """
    records_df = Tables(spark, data_dir).records()
    return records_df.select("record_id", "status", "compound_id")


def sdf_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tagged properties of all records, including invalid ones.

    Returns one row per record and tag, with the first value and the number of blocks
    that have the tag.
    """
    records_df = Tables(spark, data_dir).read_wide("sdf_records")
    return compounds.record_properties(records_df, ["record_id"])


def sdf_to_compounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the compound table, keeping the latest record for each compound.

    Returns one row per compound; ``n_records`` is its number of valid records. The
    written table also includes properties, atoms and bonds. Invalid records are
    quarantined alongside it.
    """
    path = Tables(spark, data_dir).build("sdf_to_compounds", output_dir)
    return read_table(spark, path).drop("properties", "atoms", "bonds")


def export_assays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw measurements, enriched with assay type, target and organism.

    No rows are filtered out, so downstream stages never need to reread the relational
    source. Unmatched foreign keys produce nulls.
    """
    path = Tables(spark, data_dir).build(
        "export_assays", output_dir, *_RELATIONAL_TABLES
    )
    return read_table(spark, path)


def source_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling keys, duplicates and unreferenced rows in the relational tables.

    Returns one row per check, with the number of rows checked and flagged. Run this
    before using a release: downstream jobs silently tolerate all of these issues.
    """
    return integrity.check_release(
        *map(Tables(spark, data_dir).read, _RELATIONAL_TABLES)
    )
