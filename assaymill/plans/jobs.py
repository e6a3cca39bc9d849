"""Spark jobs for a release run. Each reads its inputs and writes a new output folder.

Side outputs (quarantined rows, per-file reports) are written under ``_reports`` in that
folder. Each job returns the metadata to store in its completion marker.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from assaymill import schemas
from assaymill.concurrency import run_concurrently
from assaymill.functions.arrays import shuffle_with_serialized_columns
from assaymill.functions.sdf import has_terminator, is_blank, with_lf_line_ends
from assaymill.operators import (
    cleaning,
    compounds,
    examples,
    features,
    folds,
    label_matrix,
    measurements,
    pooling,
    screens,
)
from assaymill.operators.plugins import PluginRegistry
from assaymill.operators.skew import repartition_by_keys
from assaymill.scratch import WIDE_ROW_OPTIONS, cached, materialise
from assaymill.session import shuffle_cleanup
from assaymill.sources import deliveries, files, sdf
from assaymill.sources.artefacts import (
    Metadata,
    IncompleteArtefactError,
    read_completion_marker,
    write_and_count,
    report_path,
    write_table,
)
from assaymill.sources.partitioning import (
    AUTO,
    resolve_partition_count,
    repartition_unless_auto,
    sized_shuffles,
    repartition_for_parallelism,
)
from assaymill.sources.structure_files import read_structure_files
from assaymill.sources.tables import read_source, read_table
from assaymill.sources.tfrecord import read_tfrecords, write_tfrecords

RELEASE = 25
NUM_SHARDS = 100
NUM_PARTITIONS = 200

CLEAN_TABLE = "data_clean.parquet"
# Fold assigned to pooled compounds that have no cluster.
NO_FOLD = -1

# Maximum on-disk input size per shard file.
_SHARD_FILE_BYTES = 1 << 30
# Keyed features are six times larger in a shuffle than on disk, so they are encoded in
# chunks. The number of chunks is capped because each one rereads the vocabulary.
_CHUNK_BYTES = 64 << 20
_MAX_CHUNKS = 8


def vocabulary_path(folder: str, feature: str) -> str:
    """Return the path of a feature's vocabulary within the cleaning job's output."""
    return f"{folder}/vocabulary_{feature}.parquet"


def _write_reports(output: str, **reports: DataFrame) -> Metadata:
    results = {n: write_table(reports[n], report_path(output, n)) for n in reports}
    return {f"n_{name}": metadata["n_rows"] for name, metadata in results.items()}


def _read_records(
    spark: SparkSession, records_path: str | None, sdf_path: str | None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return records from a table, shards or raw files, plus any quarantine report."""
    if bool(records_path) == bool(sdf_path):
        raise ValueError("give either records_path or sdf_path")
    if records_path:
        return read_table(spark, records_path, {"record_text": "string"}), {}
    if read_completion_marker(spark, sdf_path):
        return sdf.read_sdf(spark, sdf_path), {}
    records, unreadable_df = read_structure_files(spark, sdf_path)
    return records, {"quarantined_files": unreadable_df}


def _filter_up_to_release(df: DataFrame, release: int, cumulative: bool) -> DataFrame:
    return df.filter(f"release_no <= {int(release)}") if cumulative else df


def unpack_release(
    spark: SparkSession,
    output: str,
    *,
    files_path: str | None = None,
    landing_path: str | None = None,
    release: int = RELEASE,
    cumulative: bool = False,
) -> Metadata:
    """Split a release's files, from a delivery table or landing folder, into records.

    With ``cumulative``, files from all earlier releases are included.
    """
    if bool(files_path) == bool(landing_path):
        raise ValueError("give either files_path or landing_path")
    if landing_path:
        files_df = deliveries.read_landing(spark, landing_path, release)
    else:
        files_df = read_table(spark, files_path, schemas.SDF_FILES)
    release_df = files_df.filter(
        f"release_no {'<=' if cumulative else '='} {int(release)}"
    )
    # One file may contain most records, so repartition after decompression to avoid skew.
    parts = materialise(
        repartition_by_keys(deliveries.unpack(release_df)), WIDE_ROW_OPTIONS
    )
    normalised_text = with_lf_line_ends("record_text")
    metadata = write_table(
        deliveries.records(parts).withColumn("record_text", normalised_text), output
    )
    unreadable_df = deliveries.unreadable_files(parts)
    return metadata | _write_reports(
        output, files=deliveries.file_report(parts), quarantined=unreadable_df
    )


def shard_sdf(
    spark: SparkSession,
    output: str,
    *,
    records_path: str | None = None,
    sdf_path: str | None = None,
    num_shards: int = NUM_SHARDS,
) -> Metadata:
    """Write records to evenly sized shards, quarantining those SDF cannot represent.

    A shard is split into multiple files if it is too large for one task to write.
    """
    status = when(is_blank("record_text"), "empty").when(
        has_terminator("record_text"), "glued"
    )
    records, reports = _read_records(spark, records_path, sdf_path)
    records = records.withColumn("status", status)
    n_bytes = files.size(spark, records_path or sdf_path)
    n_files = num_shards * max(1, ceil(n_bytes / num_shards / _SHARD_FILE_BYTES))
    sharded_df = (
        records.filter("status IS NULL").select("record_text").repartition(n_files)
    )
    n_rows = write_and_count(sharded_df, partial(sdf.write_sdf, path=output))
    metadata = {"format": "sdf", "n_rows": n_rows, "num_shards": num_shards}
    if records_path:
        reports["quarantined"] = records.filter("status IS NOT NULL")
    return metadata | _write_reports(output, **reports)


def sdf_to_compounds(
    spark: SparkSession,
    output: str,
    *,
    records_path: str | None = None,
    sdf_path: str | None = None,
    updates_path: str | None = None,
    dataset: str = compounds.RELEASE_DATASET,
    id_tag: str = compounds.ID_TAG,
    num_partitions: int | str = NUM_PARTITIONS,
) -> Metadata:
    """Parse SDF records into the compound table and quarantine invalid records.

    ``updates_path`` is a table of additional records that insert or update compounds.
    """
    records, reports = _read_records(spark, records_path, sdf_path)
    input_paths = [records_path or sdf_path]
    if updates_path:
        records = pooling.union_tables(
            [records, _read_records(spark, updates_path, None)[0]]
        )
        input_paths += files.matching(spark, updates_path)
    # Plain-text shards are already read in even, bounded splits and need no repartition.
    if records_path or not read_completion_marker(spark, sdf_path):
        records = repartition_for_parallelism(records, *input_paths)
    parsed_df = compounds.drop_valid_record_text(
        compounds.parse_records(records, id_tag)
    )
    with sized_shuffles(spark, *input_paths), cached(parsed_df):
        current_df = repartition_unless_auto(
            compounds.current_records(parsed_df), num_partitions
        )
        table = compounds.compound_table(current_df, dataset)
        metadata = write_table(
            schemas.conform(table, schemas.COMPOUNDS, output), output
        )
        rejected_df = compounds.rejected_records(parsed_df)
        return metadata | _write_reports(output, quarantined=rejected_df, **reports)


def screen_to_compounds(
    spark: SparkSession, output: str, *, substances_path: str
) -> Metadata:
    """Parse a screening collection into compounds and quarantine invalid structures."""
    substances = read_table(spark, substances_path, schemas.SCREEN_COMPOUNDS)
    parsed_df = compounds.parse_substances(
        repartition_for_parallelism(substances, substances_path)
    )
    with cached(compounds.drop_valid_record_text(parsed_df)) as parsed_df:
        metadata = write_table(compounds.substance_table(parsed_df), output)
        return metadata | _write_reports(
            output, quarantined=compounds.rejected_records(parsed_df)
        )


def process_screens(spark: SparkSession, output: str, *, results_path: str) -> Metadata:
    """Label each substance by its latest result in each screen."""
    results = read_table(spark, results_path, schemas.SCREEN_RESULTS)
    return write_table(
        screens.outcomes_to_labels(screens.get_latest_outcomes(results)), output
    )


def export_assays(
    spark: SparkSession,
    output: str,
    *,
    database_path: str | None = None,
    activities_path: str | None = None,
    assays_path: str | None = None,
    targets_path: str | None = None,
    export_type: str = "assays",
    release: int = RELEASE,
    cumulative: bool = False,
    num_partitions: int | str = NUM_PARTITIONS,
) -> Metadata:
    """Denormalise a published database, or three source tables, into one table.

    With ``cumulative``, activities with ``release_no`` above ``release`` are excluded.
    """
    schemas.require_known([export_type], ["assays"], "export type")
    table_paths = (activities_path, assays_path, targets_path)
    if any(table_paths) if database_path else not all(table_paths):
        raise ValueError("give either database_path or the paths of all three tables")

    def read_input(location: str, name: str, schema: schemas.Schema) -> DataFrame:
        is_large = name in ("activities", "molecule_dictionary")
        read_partitions = NUM_PARTITIONS if num_partitions == AUTO else num_partitions
        return read_source(
            spark, location, name, schema, read_partitions if is_large else 1
        )

    if database_path:
        table_schemas = schemas.PUBLISHED_TABLES.items()
        tables = {
            name: read_input(database_path, name, schema)
            for name, schema in table_schemas
        }
        return write_table(measurements.flatten_published(**tables), output)
    columns = schemas.MEASUREMENTS | ({"release_no": "int"} if cumulative else {})
    flattened_df = measurements.flatten_release(
        _filter_up_to_release(
            read_input(activities_path, "activities", columns), release, cumulative
        ),
        read_input(assays_path, "assays", schemas.ASSAYS),
        read_input(targets_path, "targets", schemas.TARGETS),
    )
    return write_table(flattened_df, output)


def process_assays(
    spark: SparkSession,
    output: str,
    *,
    measurements_path: str,
    unit_factors_path: str,
    active_max_nm: float = measurements.ACTIVE_MAX_NM,
    inactive_min_nm: float = measurements.INACTIVE_MIN_NM,
    release: int = RELEASE,
    cumulative: bool = False,
    num_partitions: int | str = NUM_PARTITIONS,
) -> Metadata:
    """Aggregate measurements into labels and report the dropped rows and their count.

    With ``cumulative``, rows with ``release_no`` above ``release`` are filtered out on
    read.
    """
    raw_df = read_table(spark, measurements_path, schemas.MEASUREMENTS)
    standardised_df = measurements.standardise(
        _filter_up_to_release(raw_df, release, cumulative),
        read_table(spark, unit_factors_path, schemas.UNIT_FACTORS),
        active_max_nm,
        inactive_min_nm,
    )
    with sized_shuffles(spark, measurements_path):
        labels = measurements.resolve_consensus_with_potency(standardised_df)
        metadata = write_table(repartition_unless_auto(labels, num_partitions), output)
    return metadata | _write_reports(
        output, dropped=measurements.rejected_measurements(standardised_df)
    )


def write_merged(
    table: DataFrame, labels: DataFrame, output: str, keep_unlabelled: bool = False
) -> Metadata:
    """Write compounds with their labels and the molecular graph used for features."""
    structures = schemas.conform(table, schemas.STRUCTURES, "compounds")
    merge_labels = partial(
        label_matrix.merge, labels=labels, keep_unlabelled=keep_unlabelled
    )
    merged_df = shuffle_with_serialized_columns(
        structures, merge_labels, "atoms", "bonds"
    )
    return write_table(compounds.as_molecules(merged_df), output)


def _write_pooled(
    spark: SparkSession, output: str, sources: dict[str, tuple[str, str]]
) -> Metadata:
    def union_sources(path_index: int) -> DataFrame:
        tables = {
            name: read_table(spark, paths[path_index])
            for name, paths in sources.items()
        }
        return pooling.union_tables(
            [tables[n].withColumn("dataset", lit(n)) for n in tables]
        )

    molecules = compounds.as_molecules(union_sources(0))
    id_mapping = materialise(pooling.dedupe_structures(molecules))
    metadata = write_table(
        pooling.merge_pooled(molecules, union_sources(1), id_mapping), output
    )
    return metadata | _write_reports(output, id_mapping=id_mapping)


def merge_assays(
    spark: SparkSession,
    output: str,
    *,
    compounds_path: str | None = None,
    labels_path: str | None = None,
    screen_compounds_path: str | None = None,
    screen_labels_path: str | None = None,
    keep_unlabelled: bool = False,
) -> Metadata:
    """Join structures and labels into one row per compound.

    With a screening collection, identical structures are deduplicated and their labels
    pooled. The ``id_mapping`` report maps each compound to its canonical compound.
    """
    source_paths = {
        compounds.RELEASE_DATASET: (compounds_path, labels_path),
        compounds.SCREEN_DATASET: (screen_compounds_path, screen_labels_path),
    }
    sources = {name: paths for name, paths in source_paths.items() if any(paths)}
    if not sources or not all(map(all, sources.values())):
        raise ValueError("give the compounds and the labels of at least one source")
    if screen_compounds_path and keep_unlabelled:
        raise ValueError("pooled sources keep only their labelled compounds")
    if screen_compounds_path:
        return _write_pooled(spark, output, sources)
    table = read_table(spark, compounds_path)
    labels = read_table(spark, labels_path)
    with sized_shuffles(spark, compounds_path, labels_path):
        return write_merged(table, labels, output, keep_unlabelled)


def compute_features(
    spark: SparkSession,
    output: str,
    *,
    table_path: str,
    group: str,
    patterns_path: str | None = None,
    counted_path: str | None = None,
    n_bits: int = features.FINGERPRINT_BITS,
    num_partitions: int | str = NUM_PARTITIONS,
) -> Metadata:
    """Add a feature group to the merged table or to an upstream stage's output.

    ``counted_path`` points to the same compounds' sparse features and avoids recomputing
    their path counts. Automatic partitioning shuffles only if paths must be grouped.
    """
    feature_names = features.get_group_features(group)
    table = read_table(spark, table_path, schemas.MERGED)
    patterns = patterns_path and read_table(spark, patterns_path, schemas.KEY_PATTERNS)
    path_counts = counted_path and read_table(spark, counted_path, schemas.PATH_COUNTS)
    missing_features = [name for name in feature_names if name not in table.columns]
    if path_counts:
        features_df = features.add_features(
            table, feature_names, patterns, n_bits, path_counts
        )
        return write_table(repartition_unless_auto(features_df, num_partitions), output)
    if num_partitions != AUTO or features.requires_path_grouping(
        missing_features, patterns
    ):
        partitions = resolve_partition_count(
            spark, num_partitions, table_path, molecules=table
        )
        table = shuffle_with_serialized_columns(
            table,
            lambda df: repartition_by_keys(df, "compound_id", partitions=partitions),
            "graph",
        )
    return write_table(
        features.add_features(table, feature_names, patterns, n_bits), output
    )


def compute_user_features(
    spark: SparkSession,
    output: str,
    *,
    table_path: str,
    plugins: str,
    group: str,
    num_partitions: int | str = NUM_PARTITIONS,
) -> Metadata:
    """Add a feature group from a plugin registry and report failures per compound."""
    registry = PluginRegistry.named(plugins)
    partitions = resolve_partition_count(spark, num_partitions, table_path)
    table = read_table(spark, table_path, schemas.MERGED)
    table = repartition_by_keys(table, "compound_id", partitions=partitions)
    with cached(registry.add_group(table, group)) as features_df:
        metadata = write_table(features_df.drop("errors"), output)
        errors_df = features_df.selectExpr(
            "compound_id", "explode(errors) AS (feature, error)"
        )
        return metadata | _write_reports(output, failed=errors_df)


def _split_by_files(table: DataFrame, n_chunks: int) -> list[DataFrame]:
    """Split a scan into chunks by file path hash, so no two read the same file."""
    if n_chunks <= 1:
        return [table]
    file_path = table.metadataColumn("_metadata")["file_path"]
    chunk_id = pmod(xxhash64(file_path), n_chunks)
    return [table.filter(chunk_id == i) for i in range(n_chunks)]


def write_cleaned(
    table: DataFrame,
    vocabulary: DataFrame,
    output: str,
    feature_names: Sequence[str],
    n_chunks: int = 1,
) -> Metadata:
    """Encode features with a stored vocabulary and write the table and vocabularies.

    A file-backed table can be split into ``n_chunks``, which are shuffled one at a time.
    """

    def write_chunk(chunk_df: DataFrame) -> int:
        encoded_df = cleaning.encode(chunk_df, vocabulary, feature_names)
        mode = "append" if n_chunks > 1 else "error"
        return write_table(encoded_df, f"{output}/{CLEAN_TABLE}", mode)["n_rows"]

    def write_encoded() -> int:
        with shuffle_cleanup(table.sparkSession):
            return sum(map(write_chunk, _split_by_files(table, n_chunks)))

    def write_vocabulary(name: str) -> Metadata:
        feature_vocabulary = vocabulary.filter(col("feature") == name)
        return write_table(feature_vocabulary, vocabulary_path(output, name))

    n_rows, widths, *_ = run_concurrently(
        table.sparkSession,
        write_encoded,
        partial(cleaning.widths, vocabulary, feature_names),
        *[partial(write_vocabulary, name) for name in feature_names],
    )
    return {"table": CLEAN_TABLE, "n_rows": n_rows, "widths": widths}


def clean_features(
    spark: SparkSession,
    output: str,
    *,
    table_path: str,
    feature_names: Sequence[str],
    min_support: int = cleaning.MIN_SUPPORT,
    frozen_path: str | None = None,
) -> Metadata:
    """Add a ``_clean`` column for each named feature and save the vocabularies.

    ``frozen_path`` is the output of an earlier cleaning run. If set, its vocabularies
    are reused unchanged so that models trained on that run can score this one.
    """
    table = read_table(spark, table_path, {"compound_id": "string"})
    schemas.require_known(feature_names, table.columns, "feature")
    if frozen_path:
        vocabulary_paths = [
            vocabulary_path(frozen_path, name) for name in feature_names
        ]
        vocabulary = spark.read.parquet(*vocabulary_paths)
    else:
        new_vocabulary = cleaning.build_vocabulary(table, feature_names, min_support)
        vocabulary = materialise(new_vocabulary)
    dtypes = [dtype for name, dtype in table.dtypes if name in feature_names]
    has_keyed_features = any(
        dtype.startswith(("map", "array<struct")) for dtype in dtypes
    )
    n_bytes = files.size(spark, table_path) if has_keyed_features else 0
    n_chunks = min(ceil(n_bytes / _CHUNK_BYTES), _MAX_CHUNKS)
    return write_cleaned(table, vocabulary, output, feature_names, n_chunks)


def write_records(
    table: DataFrame,
    cluster_mapping: DataFrame,
    output: str,
    feature_names: Sequence[str],
    n_folds: int = folds.N_FOLDS,
    unmapped_fold: int | None = None,
) -> Metadata:
    """Write the given features of a labelled table as TFRecords partitioned by fold.

    Compounds without a cluster are always reported, but are written only if
    ``unmapped_fold`` is set.
    """
    assigned_df = folds.assign_folds(table, cluster_mapping, n_folds)
    if unmapped_fold is not None:
        assigned_df = assigned_df.fillna(unmapped_fold, ["fold"])
    examples_df = examples.training_examples(
        assigned_df.filter("fold IS NOT NULL"), feature_names
    )
    writer = partial(write_tfrecords, path=output, partition_by="fold")
    metadata = {"format": "tfrecord", "n_rows": write_and_count(examples_df, writer)}
    # Selecting distinct IDs lets Spark eliminate joins that only add feature columns.
    compound_ids = table.select("compound_id").distinct()
    unmapped_df = compound_ids.join(
        folds.fold_table(cluster_mapping), "compound_id", "left_anti"
    )
    return (
        metadata
        | {"fields": dict(examples_df.dtypes)}
        | _write_reports(output, unmapped=unmapped_df)
    )


def export_records(
    spark: SparkSession,
    output: str,
    *,
    table_path: str,
    cluster_mapping_path: str,
    feature_names: Sequence[str],
    id_mapping_path: str | None = None,
    n_folds: int = folds.N_FOLDS,
) -> Metadata:
    """Write training records partitioned by fold and report unmapped compounds.

    A pooled table requires the ``id_mapping_path`` from its merge. Pooled structures
    with no cluster, such as those found only in a screening collection, get fold -1.
    """
    table = read_table(spark, table_path, schemas.LABELLED)
    cluster_mapping = read_table(spark, cluster_mapping_path, schemas.CLUSTER_MAPPING)
    if ("kept_id" in table.columns) != bool(id_mapping_path):
        raise ValueError("give id_mapping_path for a pooled table, and only for one")
    if not id_mapping_path:
        return write_records(table, cluster_mapping, output, feature_names, n_folds)
    cluster_mapping = pooling.pool_clusters(
        cluster_mapping, read_table(spark, id_mapping_path)
    )
    return write_records(
        table, cluster_mapping, output, feature_names, n_folds, NO_FOLD
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields of the training records from a completed export."""
    metadata = read_completion_marker(spark, path)
    if not metadata:
        raise IncompleteArtefactError(f"{path} is no complete export")
    return read_tfrecords(spark, path, metadata["fields"])
