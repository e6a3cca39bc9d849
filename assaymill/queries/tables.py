"""Source table access and common transformations shared by the queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill import scratch
from assaymill.concurrency import run_concurrently
from assaymill.functions.arrays import shuffle_with_serialized_columns
from assaymill.operators import compounds, features, folds, label_matrix, measurements
from assaymill.operators.skew import force_repartition
from assaymill.plans import jobs
from assaymill.plans.config import RunConfig
from assaymill.plans.release import run_stages
from assaymill.schemas import SOURCE_TABLES
from assaymill.session import PARTITION_SIZE, shuffle_cleanup, unless_set
from assaymill.sources import artefacts
from assaymill.sources.partitioning import (
    AUTO,
    resolve_partition_count,
    sized_shuffles,
    repartition_for_parallelism,
)
from assaymill.sources.tables import read_table

RUN_INPUTS = (
    "sdf_records",
    "activities",
    "unit_factors",
    "key_patterns",
    "cluster_mapping",
)

# Minimum and maximum bytes of stored records per feature computation task.
_RECORD_BYTES = (256 << 10, 16 << 20)
# Shuffle partition size for joining records to labels: a few thousand compounds each.
_MERGED_SIZE = "4m"


@dataclass(frozen=True)
class Tables:
    """Query plans over the tables in ``data_dir``. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a source table and validate it against its declared schema."""
        return read_table(self.spark, self.path(name), SOURCE_TABLES[name])

    def read_wide(self, name: str) -> DataFrame:
        """Read a source table, partitioned across all cores for costly per-row work."""
        return repartition_for_parallelism(self.read(name), self.path(name))

    def folder(self, output_dir: str | None) -> str:
        """Return the directory for a query's artefacts, defaulting to a scratch path."""
        return output_dir or scratch.new_path(self.spark, "output")

    def stored(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build and materialise independent DataFrames concurrently."""
        actions = [
            lambda builder=builder: scratch.materialise(builder())
            for builder in builders
        ]
        return run_concurrently(self.spark, *actions)

    # Release pipeline stages

    def run_config(
        self, output_dir: str | None, *table_names: str, **settings
    ) -> RunConfig:
        """Create a run config, defaulting to the ``RUN_INPUTS`` tables and no sharding."""
        inputs = {name: self.path(name) for name in table_names or RUN_INPUTS}
        defaults = {"num_shards": None, "num_partitions": AUTO, "release": jobs.RELEASE}
        settings = defaults | settings
        run_id = f"run_{settings['release']}"
        return RunConfig(run_id, self.folder(output_dir), inputs, **settings)

    def build(
        self, stage: str, output_dir: str | None, *table_names: str, **settings
    ) -> str:
        """Run a stage and its dependencies, and return the path of its artefact."""
        config = self.run_config(output_dir, *table_names, **settings)
        run_stages(self.spark, config, [stage])
        return config.output_path(stage)

    def build_merged(self, config: RunConfig) -> str:
        """Write a run's merged table directly from the sources and return its path.

        Records and labels are already co-partitioned after grouping by compound, so the
        join needs no additional shuffle.
        """
        path = config.output_path("merge_assays")
        if artefacts.read_completion_marker(self.spark, path):
            return path
        records_df, labels_df = run_concurrently(self.spark, self.records, self.labels)
        compounds_df = compounds.compound_table(compounds.current_records(records_df))
        with (
            sized_shuffles(self.spark, *map(self.path, ("sdf_records", "activities"))),
            unless_set(self.spark, PARTITION_SIZE, _MERGED_SIZE),
            shuffle_cleanup(self.spark),
        ):
            artefacts.build(
                self.spark, path, partial(jobs.write_merged, compounds_df, labels_df)
            )
        return path

    def build_features(self, stage: str, output_dir: str | None) -> str:
        """Run a stage like ``build``, without saving tables upstream of the merge."""
        config = self.run_config(output_dir)
        inputs = {**config.inputs, "merged_data": self.build_merged(config)}
        run_stages(self.spark, replace(config, inputs=inputs), [stage])
        return config.output_path(stage)

    # Structures

    def records(self) -> DataFrame:
        """Read and parse the release's SDF records."""
        return compounds.parse_records(self.read_wide("sdf_records"))

    def compound_ids(self) -> DataFrame:
        """Return the distinct ids of compounds that have a valid record."""
        return self.records().filter("status = 'ok'").select("compound_id").distinct()

    def by_compound(self, df: DataFrame) -> DataFrame:
        """Repartition per-compound rows by id, sized for feature computation."""
        source_path = self.path("sdf_records")
        records_df = self.read("sdf_records")
        num_partitions = resolve_partition_count(
            self.spark, AUTO, source_path, _RECORD_BYTES, records_df
        )
        return force_repartition(df, "compound_id", num_partitions)

    def current_records(self) -> DataFrame:
        """Return the latest valid record for each compound, partitioned by id."""
        return self.by_compound(compounds.current_records(self.records()))

    def compounds(self) -> DataFrame:
        """Return the release's compounds, partitioned by id."""
        return compounds.compound_table(self.current_records())

    def molecules(self) -> DataFrame:
        """Return the release's compounds with molecular graphs, partitioned by id."""
        return compounds.as_molecules(compounds.with_structure(self.current_records()))

    def substances(self) -> DataFrame:
        """Return the valid screening substances with their molecular graphs."""
        parsed_df = compounds.parse_substances(self.read_wide("screen_compounds"))
        return compounds.as_molecules(compounds.substance_table(parsed_df))

    def fingerprints(self, radius: int = 2) -> DataFrame:
        """Return the ``compound_id`` and circular ``codes`` of each release compound."""
        return features.fingerprints(self.molecules(), radius)

    def labelled_features(self, feature_names: Sequence[str]) -> DataFrame:
        """Return the labelled compounds with their labels and the requested features."""
        current_df, labels_df = run_concurrently(
            self.spark, self.current_records, self.labels
        )
        labelled_df = compounds.with_structure(
            label_matrix.merge(current_df, labels_df)
        )
        merged_df = compounds.as_molecules(labelled_df.drop(*compounds.VERSION_COLUMNS))
        keyed_features = set(feature_names).intersection(features.KEYED_FEATURES)
        patterns_df = self.read("key_patterns") if keyed_features else None
        molecules_df = scratch.materialise(merged_df)
        if features.requires_path_grouping(feature_names, patterns_df):
            molecules_df = shuffle_with_serialized_columns(
                molecules_df, self.by_compound, "graph"
            )
        return features.add_features(molecules_df, feature_names, patterns_df).drop(
            "graph"
        )

    # Labels and folds

    def measurements(self) -> DataFrame:
        """Read and standardise all activity measurements."""
        unit_factors_df = self.read("unit_factors")
        return measurements.standardise(self.read("activities"), unit_factors_df)

    def labels(self) -> DataFrame:
        """Return the consensus label per compound and assay."""
        return measurements.resolve_consensus(self.measurements())

    def labels_with_potency(self) -> DataFrame:
        """Return the consensus label and median potency per compound and assay."""
        return measurements.resolve_consensus_with_potency(self.measurements())

    def merged_labels(self) -> DataFrame:
        """Return the non-null labels of compounds that have a structure."""
        labels_df, compound_ids_df = run_concurrently(
            self.spark, self.labels, self.compound_ids
        )
        return label_matrix.filter_by_compounds(labels_df, compound_ids_df)

    def supported_examples(self) -> tuple[DataFrame, DataFrame]:
        """Return the labels of supported assays and the materialised fingerprints."""
        labels_df, fingerprints_df = self.stored(self.labels, self.fingerprints)
        matched_labels_df = label_matrix.filter_by_compounds(labels_df, fingerprints_df)
        supported_assays_df = label_matrix.find_supported_assays(matched_labels_df)
        return (
            label_matrix.filter_by_assays(labels_df, supported_assays_df),
            fingerprints_df,
        )

    def with_fold(self, df: DataFrame) -> DataFrame:
        """Add the ``fold`` column, dropping rows whose compound has no fold."""
        folds_df = folds.fold_table(self.read("cluster_mapping"))
        return df.join(folds_df.select("compound_id", "fold"), "compound_id")
