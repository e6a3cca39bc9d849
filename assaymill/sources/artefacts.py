"""Atomic writes of output folders.

An artefact is written to a unique staging (draft) folder, given a completion marker and
then renamed into place. A failed job leaves only the staging folder, which is never
read, so the job can be retried without deleting or overwriting anything.
"""

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from assaymill.sources import files

COMPLETION_MARKER = "_COMPLETE.json"
# Feature codes repeat across rows, but exceed Parquet's default 1 MB dictionary page.
TABLE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}

Metadata = dict[str, Any]


class IncompleteArtefactError(ValueError):
    """Raised when a path exists but does not contain a complete artefact."""


def report_path(artefact_path: str, name: str) -> str:
    """Return the path of an artefact's report table, hidden from readers of its data."""
    return f"{artefact_path}/_reports/{name}"


def write_and_count(frame: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write a DataFrame with ``write_fn`` and count its rows in the same pass.

    ``write_fn`` must not shuffle, or retried upstream tasks would be counted twice.
    """
    observation = Observation()
    write_fn(frame.observe(observation, expr("count(*) AS n_rows")))
    return observation.get["n_rows"]


def write_table(frame: DataFrame, path: str, mode: str = "error") -> Metadata:
    """Write a Parquet table and return its row count and schema.

    By default, the write fails if the path already exists.
    """
    n_rows = write_and_count(
        frame, lambda df: df.write.options(**TABLE_OPTIONS).parquet(path, mode)
    )
    return {"n_rows": n_rows, "schema": frame.schema.jsonValue()}


def build(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], Metadata],
    drafts: str | None = None,
) -> Metadata:
    """Call ``write_fn`` with a staging folder and commit its output to ``path``.

    The metadata returned by ``write_fn`` is stored in the completion marker. ``drafts``
    is the parent of the staging folders and must be on the same file system.
    """
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists, and artefacts are never overwritten")
    drafts = drafts or f"{files.parent(spark, path)}/_drafts"
    staging_path = f"{drafts}/draft-{uuid4().hex}"
    metadata = write_fn(staging_path)
    metadata = metadata | {"n_bytes": files.size(spark, staging_path)}
    files.write_text(spark, f"{staging_path}/{COMPLETION_MARKER}", json.dumps(metadata))
    files.move(spark, staging_path, path)
    return metadata


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Save a DataFrame as a new artefact and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    build(spark, path, lambda staging_path: write_table(frame, staging_path))
    return spark.read.schema(frame.schema).parquet(path)


def read_completion_marker(spark: SparkSession, path: str) -> Metadata | None:
    """Return the metadata in an artefact's completion marker, or None if it has none.

    Renames are not atomic on object stores, so the marker alone is not sufficient: the
    artefact must also be at least as large as it was when staged.
    """
    marker_path = f"{path}/{COMPLETION_MARKER}"
    if not files.exists(spark, marker_path):
        return None
    text = files.read_text(spark, marker_path)
    metadata = json.loads(text)
    if files.size(spark, path) < metadata["n_bytes"] + len(text):
        raise IncompleteArtefactError(f"{path} has lost some of its files")
    return metadata
