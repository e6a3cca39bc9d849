"""A bucketed Parquet table whose upsert cost scales with the affected buckets."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number
from pyspark.sql.types import StructType

from assaymill.sources import artefacts, files
from assaymill.sources.artefacts import Metadata

N_BUCKETS = 16
# Maximum number of lookup keys pushed down to the Parquet reader for page skipping.
MAX_PUSHDOWN_KEYS = 200

# Maps each bucket to its base version, followed by its delta versions.
VersionChains = Mapping[str, list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose numbered versions store changed rows by key bucket.

    Every version is an artefact, so a failed write leaves the last committed version
    readable. A bucket with ``max_changes`` deltas is compacted by the next version,
    which bounds read amplification. ``n_buckets`` is fixed by the first version and
    should give about 1 GB per bucket. Keys must not be null, and concurrent writers
    are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    n_buckets: int = N_BUCKETS
    max_changes: int = 8

    def _folder(self, version: int, bucket: str | None = None) -> str:
        return f"{self.path}/{version:08d}" + (f"/bucket={bucket}" if bucket else "")

    def _facts(self, version: int | None) -> Metadata:
        eligible_versions = [
            v for v in self.versions() if version is None or v <= version
        ]
        if not eligible_versions:
            raise FileNotFoundError(f"{self.path} has no such version")
        return artefacts.read_completion_marker(
            self.spark, self._folder(eligible_versions[-1])
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(*self.keys), lit(n_buckets)).cast("string")

    def _current(self, metadata: Metadata, chains: VersionChains) -> DataFrame:
        """Return the latest row per key in the given buckets, with its ``_version``."""
        keys = list(self.keys)
        schema = StructType.fromJson(metadata["row_schema"])

        def read_versions(chain_slice: slice) -> DataFrame:
            folders = [
                self._folder(v, b) for b in chains for v in chains[b][chain_slice]
            ]
            if not folders:
                return self.spark.createDataFrame([], schema).limit(0)
            return self.spark.read.schema(schema).parquet(*folders)

        version_window = Window.partitionBy(keys).orderBy(desc("_version"))
        base_df = read_versions(slice(1))
        delta_df = read_versions(slice(1, None))
        ranked_df = delta_df.withColumn("_age", row_number().over(version_window))
        unchanged_df = base_df.join(delta_df.select(keys), keys, "left_anti")
        return ranked_df.filter("_age = 1").drop("_age").unionByName(unchanged_df)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_names(self.spark, self.path)
        return [int(name) for name in names if re.fullmatch("[0-9]{8}", name)]

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has no versions."""
        return max(self.versions(), default=-1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        metadata = self._facts(version)
        return self._current(metadata, metadata["chains"]).drop("_version")

    def matching(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``.

        Only those keys' buckets are scanned. ``lookup_df`` is evaluated more than once.
        """
        metadata = self._facts(version)
        keys = list(self.keys)
        first_key = self.keys[0]
        lookup_buckets = (
            lookup_df.select(self._bucket(metadata["n_buckets"])).distinct().collect()
        )
        stored_df = self._current(
            metadata, {b: metadata["chains"].get(b, []) for (b,) in lookup_buckets}
        )
        key_values = [
            value
            for (value,) in lookup_df.select(first_key).take(MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(key_values) <= MAX_PUSHDOWN_KEYS:
            stored_df = stored_df.filter(col(first_key).isin(key_values))
        return stored_df.drop("_version").join(
            lookup_df.select(keys), keys, "left_semi"
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df``, which must have unique keys, and return the new version number.

        Passing ``version`` makes the call idempotent: it is a no-op if that version exists.
        """
        next_version = self.next_version()
        keys = list(self.keys)
        version = next_version if version is None else version
        if version in self.versions():
            return version
        if version < next_version:
            raise ValueError(f"{self.path} is already past version {version}")

        df = df.withColumn("_version", lit(version))
        initial_metadata = {
            "n_buckets": self.n_buckets,
            "row_schema": df.schema.jsonValue(),
        }
        metadata = (
            self._facts(None) if next_version else initial_metadata | {"chains": {}}
        )
        chains = metadata["chains"]
        n_buckets = metadata["n_buckets"]
        if chains_to_compact := {
            b: chains[b] for b in chains if len(chains[b]) > self.max_changes
        }:
            version_window = Window.partitionBy(keys).orderBy(desc("_version"))
            combined_df = df.unionByName(self._current(metadata, chains_to_compact))
            ranked_df = combined_df.withColumn(
                "_age", row_number().over(version_window)
            )
            df = ranked_df.filter("_age = 1").drop("_age")

        def write_version(staging_path: str) -> Metadata:
            bucketed_df = df.withColumn("bucket", self._bucket(n_buckets))
            rebalanced_df = bucketed_df.hint("rebalance", "bucket")
            sorted_df = rebalanced_df.sortWithinPartitions("bucket", *keys)
            sorted_df.write.partitionBy("bucket").parquet(staging_path)
            new_chains = {b: chains[b] for b in chains if b not in chains_to_compact}
            for name in files.list_names(self.spark, staging_path):
                if bucket := name.partition("bucket=")[2]:
                    new_chains[bucket] = [*new_chains.get(bucket, []), version]
            return metadata | {"chains": new_chains}

        artefacts.build(self.spark, self._folder(version), write_version)
        return version

    def obsolete(self, oldest: int) -> list[str]:
        """Return the folders that are not needed to read version ``oldest`` or later.

        Nothing is deleted here: the table's owner may delete these folders once no
        reader uses the older versions.
        """
        referenced_versions = {
            v for chain in self._facts(oldest)["chains"].values() for v in chain
        }
        older_versions = [v for v in self.versions() if v <= oldest][:-1]
        return [self._folder(v) for v in older_versions if v not in referenced_versions]
