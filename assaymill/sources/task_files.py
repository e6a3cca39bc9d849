"""File access for Python code running on executors."""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``files.qualify``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_files(uri: str) -> list[tuple[str, int]]:
    """Return the relative path and size of every file under a folder, sorted by path."""
    filesystem, folder = resolve_uri(uri)
    entries = filesystem.get_file_info(fs.FileSelector(folder, recursive=True))
    prefix_length = len(folder.rstrip("/")) + 1
    return sorted((e.path[prefix_length:], e.size) for e in entries if e.is_file)


def for_each_file(
    spark: SparkSession, paths: Sequence[str], func: Callable[[str], bool | None]
) -> list[str]:
    """Call ``func`` on each path in Spark tasks; return the paths where it is true.

    ``func`` must be idempotent, since tasks may be retried.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter([bool(func(path)) for path in batch["name"].to_pylist()])

    if not paths:
        return []
    paths_df = spark.createDataFrame(pa.table({"name": pa.array(paths, pa.string())}))
    n_tasks = max(spark.sparkContext.defaultParallelism, len(paths) // 100)
    matched_df = paths_df.repartition(min(n_tasks, len(paths))).mapInArrow(
        filter_batches, paths_df.schema
    )
    return sorted(path for (path,) in matched_df.collect())
