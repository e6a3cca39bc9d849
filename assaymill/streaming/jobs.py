"""Streaming versions of the compound, label and vocabulary jobs.

Each job stores its checkpoint and tables under one ``folder``. ``start`` takes a stream
matching the job's ``input_schema`` and ``result`` reads the output committed so far.
The batch ID is used as the table version, so retrying a micro-batch after a failure is
idempotent. No job uses a watermark, because late rows must never be dropped.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from assaymill import schemas, scratch
from assaymill.concurrency import run_concurrently
from assaymill.operators import compounds, features, measurements, screens
from assaymill.operators.skew import force_repartition
from assaymill.plans.updates import upsert_deliveries
from assaymill.sources.keyed_table import N_BUCKETS, KeyedTable


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for jobs that upsert micro-batches into tables under ``folder``."""

    input_schema: ClassVar[schemas.Schema]

    spark: SparkSession
    folder: str
    n_buckets: int = field(default=N_BUCKETS, kw_only=True)

    def _table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, self.n_buckets)

    @property
    @abstractmethod
    def table(self) -> KeyedTable:
        """The job's target table."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformations backed by Spark's state store."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, using ``availableNow`` by default."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.temporary(self.spark):
                self.store(batch_df, batch_id)

        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(write_batch)
            .start()
        )

    def result(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.table.read()


class AggregatingJob(StreamingJob):
    """Run a single streaming aggregation and upsert the updated groups."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.versions():
            # Spark commits a retried batch's state only if all its rows are consumed.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.table.upsert(batch_df, batch_id)


@dataclass(frozen=True)
class LabelConsensus(AggregatingJob):
    """Aggregate streamed measurements into a consensus label per compound and assay."""

    input_schema = schemas.ACTIVITIES

    unit_factors: DataFrame

    @property
    def table(self) -> KeyedTable:
        return self._table("labels", *measurements.PAIR_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return measurements.aggregate_label_votes(
            measurements.standardise(stream_df, self.unit_factors)
        )


class ScreenLabels(AggregatingJob):
    """Maintain the latest outcome per substance and screen from a stream of results."""

    input_schema = schemas.SCREEN_RESULTS

    @property
    def table(self) -> KeyedTable:
        return self._table("outcomes", "substance_id", "screen_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return screens.get_latest_outcomes(stream_df)


class WeeklyHitRates(AggregatingJob):
    """Compute the weekly hit rate per screen from a stream of results."""

    input_schema = schemas.SCREEN_RESULTS

    @property
    def table(self) -> KeyedTable:
        return self._table("weeks", "screen_id", "week_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return screens.weekly_hit_rates(stream_df)


class CompoundIngest(StreamingJob):
    """Ingest a stream of delivered SDF files into the compound table."""

    input_schema = schemas.SDF_FILES

    @property
    def table(self) -> KeyedTable:
        return self._table("compounds", "compound_id")

    @property
    def sightings(self) -> KeyedTable:
        """Each compound's source files, with one row per path and no limit on paths."""
        return self._table("sightings", "compound_id", "file_path")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{self.folder}/quarantine"
        upsert_deliveries(
            self.table, batch_df, quarantine_path, batch_id, self.sightings
        )

    def result(self) -> DataFrame:
        paths_by_compound = self.sightings.read().groupBy("compound_id")
        file_counts_df = paths_by_compound.agg(expr("count(*) AS n_files"))
        return self.table.read().join(file_counts_df, "compound_id")


class FeatureSupport(StreamingJob):
    """Maintain the support of each ECFC4 code from a stream of structure records.

    A record that supersedes the stored one adds its codes and retracts the old ones,
    so each micro-batch updates only the affected counts.
    """

    input_schema = schemas.SDF_RECORDS

    @property
    def table(self) -> KeyedTable:
        return self._table("support", "code")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Read both tables at the previous batch's version to keep retries idempotent.
        counted_table = self._table("counted_compounds", "compound_id")
        incoming_df = compounds.current_records(compounds.parse_records(batch_df))
        if batch_id:
            incoming_df = scratch.materialise(incoming_df)
            existing_df = scratch.materialise(
                counted_table.matching(incoming_df, batch_id - 1)
            )
            incoming_df = compounds.select_compounds_to_upsert(incoming_df, existing_df)
        structures_df = compounds.with_structure(
            force_repartition(incoming_df, "compound_id")
        )
        incoming_df = scratch.materialise(
            features.add_features(
                compounds.as_molecules(structures_df), ["ECFC4"]
            ).select("compound_id", "revision", "mol_block", "ECFC4")
        )

        changes_df = self._counts(incoming_df, +1)
        if batch_id:
            superseded_df = existing_df.join(incoming_df, "compound_id", "left_semi")
            changes_df = changes_df.unionByName(self._counts(superseded_df, -1))
            changes_df = scratch.materialise(self._summed(changes_df))
            changes_df = changes_df.unionByName(
                self.table.matching(changes_df, batch_id - 1)
            )
        run_concurrently(
            self.spark,
            lambda: counted_table.upsert(incoming_df, batch_id),
            lambda: self.table.upsert(self._summed(changes_df), batch_id),
        )

    @staticmethod
    def _counts(df: DataFrame, sign: int) -> DataFrame:
        codes_df = df.selectExpr("explode(ECFC4) AS (code, n)")
        return codes_df.selectExpr(
            "code", f"{sign}L AS support", f"{sign}L * n AS total"
        )

    @staticmethod
    def _summed(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in ("support", "total")]
        return counts_df.groupBy("code").agg(*sum_exprs)

    def result(self) -> DataFrame:
        return self.table.read().filter("support > 0")


STREAMING_JOBS = {
    "compounds": CompoundIngest,
    "labels": LabelConsensus,
    "screen_labels": ScreenLabels,
    "weekly_hit_rates": WeeklyHitRates,
    "feature_support": FeatureSupport,
}
