"""Build a Spark session with the recommended settings for these jobs.

The settings are not required for correctness: every function uses the caller's session.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hash-aggregate paths for this many compounds per task before falling back to a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These can only be set when the application starts.
STARTUP_SETTINGS = {
    # Stages of one run share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "assaymill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the given ``settings``.

    Recommended settings apply unless overridden by ``settings`` or ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value unless it is already set."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable deletion of shuffle files as soon as each query finishes.

    Otherwise they remain until driver garbage collection. An explicit user setting
    takes precedence.
    """
    return unless_set(spark, SHUFFLE_CLEANUP, "true")
