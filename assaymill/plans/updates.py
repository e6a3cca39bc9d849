"""Incrementally update stored tables between full runs.

All updates are idempotent, and an interrupted update leaves the table's last committed
version readable.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from assaymill.concurrency import run_concurrently
from assaymill.operators import compounds, features, measurements
from assaymill.operators.skew import repartition_by_keys
from assaymill.scratch import cached, discard, materialise
from assaymill.sources import artefacts, deliveries
from assaymill.sources.keyed_table import KeyedTable


def _write_quarantine(rows: DataFrame, folder: str, version: int) -> None:
    """Write the rejected rows for a table version, unless already written."""
    path = f"{folder}/version={version}"
    if not artefacts.read_completion_marker(rows.sparkSession, path):
        artefacts.save_table(rows, path)


def upsert_records(
    table: KeyedTable, records: DataFrame, quarantine_dir: str, version: int
) -> DataFrame:
    """Upsert compounds from SDF records, replacing only the rows they supersede.

    Rows match the compound stage's output, so the table is a valid merge input;
    ``n_records`` covers only the selected record's batch. Invalid records are written
    to ``records`` under ``quarantine_dir``. Returns the parsed records.
    """
    parsed_df = materialise(
        compounds.drop_valid_record_text(compounds.parse_records(records))
    )

    def upsert() -> None:
        updates_df = compounds.current_records(parsed_df)
        if table.versions():
            updates_df = materialise(updates_df)
            updates_df = compounds.select_compounds_to_upsert(
                updates_df, table.matching(updates_df)
            )
        table.upsert(compounds.compound_table(updates_df), version)

    rejected_df = compounds.rejected_records(parsed_df)
    folder = f"{quarantine_dir}/records"
    run_concurrently(
        table.spark, upsert, partial(_write_quarantine, rejected_df, folder, version)
    )
    return parsed_df


def upsert_deliveries(
    table: KeyedTable,
    files_df: DataFrame,
    quarantine_dir: str,
    version: int | None = None,
    lineage_table: KeyedTable | None = None,
) -> None:
    """Unpack structure files and upsert their compounds as a single table version.

    Unreadable files and invalid records are written to ``files`` and ``records`` under
    ``quarantine_dir``. ``lineage_table`` tracks each compound's source file paths.
    """
    version = table.next_version() if version is None else version
    with cached(deliveries.unpack(files_df)) as parts:
        # One file may contain most records, so repartition before parsing to avoid skew.
        records = repartition_by_keys(deliveries.records(parts))
        parsed_df = upsert_records(table, records, quarantine_dir, version)
        _write_quarantine(
            deliveries.unreadable_files(parts), f"{quarantine_dir}/files", version
        )
    if lineage_table:
        lineage_df = parsed_df.filter("status = 'ok'").select(
            "compound_id", "file_path"
        )
        lineage_table.upsert(lineage_df.distinct(), version)
    discard(parsed_df)


def upsert_releases(
    table: KeyedTable, files_df: DataFrame, quarantine_dir: str
) -> None:
    """Upsert delivered files one release at a time, in ascending order."""
    for (release,) in sorted(files_df.select("release_no").distinct().collect()):
        release_df = files_df.filter(f"release_no = {release}")
        upsert_deliveries(table, release_df, quarantine_dir)


def diff_compounds(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Mark each compound in ``new_df`` as ``inserted``, ``updated`` or ``kept``."""
    state_expr = "struct(revision, sha2(mol_block, 256) AS drawing)"
    old_state_df = old_df.selectExpr("compound_id", f"{state_expr} AS old")
    change_expr = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN old = {state_expr} THEN 'kept'
        ELSE 'updated' END AS change"""
    return new_df.join(old_state_df, "compound_id", "left").selectExpr(
        *new_df.columns, change_expr
    )


def refresh_features(
    table: KeyedTable,
    compounds_df: DataFrame,
    feature_names: list[str],
    patterns: DataFrame | None = None,
) -> int:
    """Compute and upsert features for new compounds and those whose mol block changed.

    The ``drawing`` column stores a hash of each row's source ``mol_block``.
    """
    stale_df = compounds_df.drop("atoms", "bonds").withColumn(
        "drawing", sha2("mol_block", 256)
    )
    if table.versions():
        stale_df = stale_df.join(table.read(), ["compound_id", "drawing"], "left_anti")
    structures = compounds.with_structure(repartition_by_keys(stale_df, "compound_id"))
    molecules = compounds.as_molecules(structures)
    features_df = features.add_features(molecules, feature_names, patterns)
    return table.upsert(features_df.select("compound_id", "drawing", *feature_names))


def diff_bit_feature(old_df: DataFrame, new_df: DataFrame, name: str) -> DataFrame:
    """Report whether each compound's feature was recomputed and how many bits changed."""
    old_state_df = old_df.selectExpr(
        "compound_id", "drawing AS old_drawing", f"{name} AS old"
    )
    return new_df.join(old_state_df, "compound_id", "left").selectExpr(
        "compound_id",
        "NOT drawing <=> old_drawing AS recomputed",
        name,
        f"""if(old IS NULL, size({name}), size(array_except({name}, old))
            + size(array_except(old, {name}))) AS n_changed_bits""",
    )


def upsert_labels(table: KeyedTable, standardised_df: DataFrame, release: int) -> int:
    """Recompute and upsert labels for the pairs measured in ``release`` or later.

    ``standardised_df`` must include earlier measurements, as the median needs them all.
    """
    usable_df = standardised_df.filter("usable")
    changed_keys = usable_df.filter(f"release_no >= {int(release)}").select(
        measurements.PAIR_KEYS
    )
    affected_df = usable_df.join(
        materialise(changed_keys.distinct()), measurements.PAIR_KEYS, "semi"
    )
    return table.upsert(measurements.resolve_consensus_with_potency(affected_df))
