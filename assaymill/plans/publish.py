"""Publish a completed run by copying its artefacts to the results directory."""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from posixpath import basename, dirname
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from assaymill.concurrency import run_concurrently
from assaymill.sources import artefacts, files, task_files
from assaymill.sources.artefacts import Metadata
from assaymill.sources.tables import read_table

MANIFEST = "manifest.parquet"
TEMP_FOLDER = "tmp"

_MANIFEST_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "artefact": pa.string(),
        "format": pa.string(),
        "n_rows": pa.int64(),
        "n_compounds": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def _read_blocks(uri: str) -> Iterator[bytes]:
    fs, path = task_files.resolve_uri(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, 4 << 20), b"")


def _hash_file(uri: str) -> bytes:
    digest = hashlib.sha256()
    for block in _read_blocks(uri):
        digest.update(block)
    return digest.digest()


def _copy_file(source: str, destination: str, incoming: str, name: str) -> None:
    """Stage a file under a unique name, verify its checksum and move it into place."""
    staging_uri = f"{incoming}/{uuid4().hex}"
    source_hash = hashlib.sha256()
    fs, staging_path = task_files.resolve_uri(staging_uri)
    with fs.open_output_stream(staging_path, compression=None) as stream:
        for block in _read_blocks(f"{source}/{name}"):
            source_hash.update(block)
            stream.write(block)
    if source_hash.digest() != _hash_file(staging_uri):
        raise OSError(f"the copy of {source}/{name} differs from it")
    _, destination_path = task_files.resolve_uri(f"{destination}/{name}")
    fs.create_dir(dirname(destination_path))
    fs.move(staging_path, destination_path)


def _checksums_differ(source: str, destination: str, name: str) -> bool:
    return _hash_file(f"{source}/{name}") != _hash_file(f"{destination}/{name}")


def _list_run_files(folder: str) -> set[str]:
    """List files in a run or its copy, except temp files, checksums and the manifest."""
    excluded_prefixes = (f"{TEMP_FOLDER}/", "_", f"{MANIFEST}/")
    names = (name for name, _ in task_files.list_files(folder))
    return {
        n
        for n in names
        if not n.startswith(excluded_prefixes) and basename(n)[0] != "."
    }


def _read_compound_ids(
    spark: SparkSession, run: str, name: str, facts: Metadata
) -> DataFrame:
    """Return the artefact name and compound ID (null if absent) for each table row."""
    df = read_table(spark, f"{run}/{name}/{facts.get('table', '')}".rstrip("/"))
    id_expr = "compound_id" if "compound_id" in df.columns else "string(NULL)"
    return df.select(lit(name).alias("artefact"), expr(f"{id_expr} AS compound_id"))


def _build_verified_manifest(
    spark: SparkSession,
    run_id: str,
    destination: str,
    source_metadata: dict[str, Metadata],
) -> DataFrame:
    """Build the manifest, checking each copied table's row count against its source.

    SDF shards and TFRecords (one record per compound) are not decoded again: they were
    counted on write, and their copies have matching checksums.
    """
    tables = [item for item in source_metadata.items() if "format" not in item[1]]
    id_dfs = run_concurrently(
        spark, *[partial(_read_compound_ids, spark, destination, *t) for t in tables]
    )
    actual_counts = {}
    if id_dfs:
        counts = reduce(DataFrame.unionByName, id_dfs).groupBy("artefact")
        counts = counts.agg(expr("count(*)"), expr("count(DISTINCT compound_id)"))
        actual_counts = {name: tuple(totals) for name, *totals in counts.collect()}
    entries = []
    for name, metadata in source_metadata.items():
        file_format = metadata.get("format", "parquet")
        n_written = metadata["n_rows"]
        recorded_counts = {"sdf": (n_written, 0), "tfrecord": (n_written, n_written)}
        n_rows, n_compounds = recorded_counts.get(file_format) or actual_counts.get(
            name, (0, 0)
        )
        if n_rows != n_written:
            raise OSError(f"{name} has {n_written} rows, but its copy {n_rows}")
        values = (run_id, name, file_format, n_rows, n_compounds, metadata["n_bytes"])
        entries.append(dict(zip(_MANIFEST_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(entries, _MANIFEST_SCHEMA))


def publish_run(
    spark: SparkSession, run_id: str, run_dir: str, destination: str
) -> DataFrame:
    """Copy every artefact of a run to ``destination`` and return the manifest.

    Spark tasks copy the files and verify their checksums. The manifest is written last
    and marks the copy as complete. Publishing again verifies the existing files and
    resumes an interrupted copy. Files are never overwritten: any mismatch with the run
    raises an error.
    """
    source = files.qualify(spark, run_dir)
    destination = files.qualify(spark, destination)
    source_files = _list_run_files(source)
    names = sorted(
        dirname(n) for n in source_files if basename(n) == artefacts.COMPLETION_MARKER
    )
    source_metadata = {
        name: artefacts.read_completion_marker(spark, f"{source}/{name}")
        for name in names
    }
    if not source_metadata:
        raise FileNotFoundError(f"{run_dir} holds no complete artefact")

    manifest_path = f"{destination}/{MANIFEST}"
    is_complete = artefacts.read_completion_marker(spark, manifest_path)
    copied_files = (
        _list_run_files(destination) if files.exists(spark, destination) else set()
    )
    if unmatched_files := (
        copied_files ^ source_files if is_complete else copied_files - source_files
    ):
        raise FileExistsError(
            f"{destination} and the run don't both hold {min(unmatched_files)}"
        )
    checksum_differs = partial(_checksums_differ, source, destination)
    if mismatches := task_files.for_each_file(
        spark, sorted(copied_files), checksum_differs
    ):
        raise OSError(
            f"{len(mismatches)} published files differ from the run: {mismatches[0]}"
        )
    if is_complete:
        return read_table(spark, manifest_path)

    staging_dir = files.ManagedFolder(spark, destination, "_incoming")
    copy = partial(_copy_file, source, destination, staging_dir.path)
    task_files.for_each_file(spark, sorted(source_files - copied_files), copy)
    staging_dir.remove()
    manifest = _build_verified_manifest(spark, run_id, destination, source_metadata)
    return artefacts.save_table(manifest.repartition("run_id"), manifest_path)
