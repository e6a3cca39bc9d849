"""Partition counts, either set explicitly or derived from the input size."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from assaymill.session import INITIAL_PARTITIONS
from assaymill.sources import files

# Pass instead of a partition count to derive the count from the data size.
AUTO = "auto"

# Minimum and maximum bytes of stored structures per featurisation task.
CPU_BOUND_PARTITION_BYTES = (1 << 20, 32 << 20)
# Maximum molecules per path aggregation task. A molecule takes a few hundred bytes on
# disk but a thousand times that as path rows, so tasks are sized by molecule count.
MOLECULES_PER_TASK = 3_000

# Above this limit, shuffle overhead costs more than spilling larger partitions.
MAX_PARTITIONS = 200_000

_MAX_WAVES = 4
# Structure records are about 20 times larger as text than on disk.
_PARSE_PARTITION_BYTES = 4 << 20
# Stored input bytes per shuffle partition, before Spark coalesces small partitions.
_SHUFFLE_PARTITION_BYTES = 2 << 20

# The partition count requested by each active ``sized_shuffles`` context.
_partition_requests: WeakKeyDictionary[SparkSession, list[int]] = WeakKeyDictionary()
_partition_requests_lock = Lock()


def resolve_partition_count(
    spark: SparkSession,
    num_partitions: int | str,
    path: str,
    partition_bytes: tuple[int, int] = CPU_BOUND_PARTITION_BYTES,
    molecules: DataFrame | None = None,
) -> int:
    """Return ``num_partitions``, or derive a count from the size of ``path`` if ``AUTO``.

    The derived count targets a few waves of tasks. It is increased if a task would
    otherwise process more than ``MOLECULES_PER_TASK`` of the stored ``molecules``.
    """
    if num_partitions != AUTO:
        return num_partitions
    min_bytes, max_bytes = partition_bytes
    n_bytes = files.size(spark, path)
    cores = spark.sparkContext.defaultParallelism
    waves = min(max(1, round(n_bytes / min_bytes / cores)), _MAX_WAVES)
    n_molecules = 0 if molecules is None else molecules.count()
    required_partitions = ceil(
        max(n_bytes / max_bytes, n_molecules / MOLECULES_PER_TASK)
    )
    return max(cores * waves, min(required_partitions, MAX_PARTITIONS))


def repartition_unless_auto(df: DataFrame, num_partitions: int | str) -> DataFrame:
    """Repartition to ``num_partitions``, or return ``df`` unchanged for ``AUTO``."""
    return df if num_partitions == AUTO else df.repartition(num_partitions)


def repartition_for_parallelism(df: DataFrame, *paths: str) -> DataFrame:
    """Repartition CPU-heavy work across all cores, with a few MB of ``paths`` per task."""
    spark = df.sparkSession
    n_bytes = sum(files.size(spark, path) for path in paths)
    required_partitions = min(ceil(n_bytes / _PARSE_PARTITION_BYTES), MAX_PARTITIONS)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, required_partitions)
    )


@contextmanager
def sized_shuffles(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Temporarily scale the initial shuffle partition count to the size of ``paths``.

    Adaptive execution coalesces small partitions but never splits those of an
    aggregation, so with a fixed count the data per task grows with the input. Unlike a
    repartition, this preserves map-side aggregation. Overlapping contexts use the
    largest requested count, and an initial count set by the user takes precedence.
    """
    n_bytes = sum(files.matching_size(spark, path) for path in paths)
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = max(
        default_partitions,
        min(ceil(n_bytes / _SHUFFLE_PARTITION_BYTES), MAX_PARTITIONS),
    )
    with _partition_requests_lock:
        active_requests = _partition_requests.setdefault(spark, [])
        can_override = (
            bool(active_requests) or spark.conf.get(INITIAL_PARTITIONS, None) is None
        )
        if can_override:
            active_requests.append(required_partitions)
            spark.conf.set(INITIAL_PARTITIONS, max(active_requests))
    try:
        yield
    finally:
        with _partition_requests_lock:
            if can_override:
                active_requests.remove(required_partitions)
                if active_requests:
                    spark.conf.set(INITIAL_PARTITIONS, max(active_requests))
                else:
                    spark.conf.unset(INITIAL_PARTITIONS)
