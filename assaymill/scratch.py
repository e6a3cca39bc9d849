"""Intermediate tables, persisted to shared storage to survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from assaymill.sources.artefacts import TABLE_OPTIONS, write_table
from assaymill.sources.files import ManagedFolder, qualify

_folder_override: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_materialised_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()

# Parquet writer options for multi-megabyte rows, so readers load only a few at a time.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = qualify(spark, spark.conf.get("spark.sql.warehouse.dir"))
    is_local_mode = sc.master.partition("[")[0] == "local"
    if warehouse_dir.startswith("file:") and not is_local_mode:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return warehouse_dir


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = ManagedFolder(spark, root, "assaymill")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def _current_folder(spark: SparkSession) -> str:
    return _folder_override.get() or _application_folder(spark)


def new_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts for the application."""
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary(spark: SparkSession, parent: str | None = None) -> Iterator[None]:
    """Use a scratch folder, under ``parent`` if given, and delete it on exit."""
    folder = ManagedFolder(spark, parent or _application_folder(spark), "scratch")
    token = _folder_override.set(folder.path)
    try:
        yield
    finally:
        _folder_override.reset(token)
        folder.remove()


def _write_and_reload(
    frame: DataFrame, write_fn: Callable[[str], Any]
) -> tuple[DataFrame, Any]:
    spark = frame.sparkSession
    folder = ManagedFolder(spark, _current_folder(spark), "table")
    path = f"{folder.path}/rows"
    write_result = write_fn(path)
    materialised_df = spark.read.schema(frame.schema).parquet(path)
    _materialised_folders[materialised_df] = folder
    return materialised_df, write_result


def materialise(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner accurate size statistics, so the
    table is broadcast only if it is small. ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(
        frame, frame.write.options(**(options or TABLE_OPTIONS)).parquet
    )[0]


def materialise_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and count its rows in the same pass."""
    materialised_df, metadata = _write_and_reload(
        frame, lambda path: write_table(frame, path)
    )
    return materialised_df, metadata["n_rows"]


def discard(*materialised_dfs: DataFrame) -> None:
    """Delete the files of materialised DataFrames, which must not be read afterwards."""
    for df in materialised_dfs:
        _materialised_folders.pop(df).remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
