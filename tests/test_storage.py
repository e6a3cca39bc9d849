"""Tests for artefacts, keyed table upserts, scratch storage and database sources."""

import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from assaymill import scratch
from assaymill.schemas import ACTIVITIES, TARGETS, SchemaError
from assaymill.sources import artefacts
from assaymill.sources.keyed_table import KeyedTable
from assaymill.sources.partitioning import (
    AUTO,
    resolve_partition_count,
    repartition_for_parallelism,
)
from assaymill.sources.tables import read_source, read_table
from tests.builders import rows, table


def create_failing_df(spark):
    value_expr = "if(id < 99, int(id), raise_error('lost')) AS value"
    return spark.range(100, numPartitions=4).selectExpr("string(id) AS key", value_expr)


def get_storage_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_artefact_write_is_atomic(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException, match="lost"):
        artefacts.save_table(create_failing_df(spark), path)
    assert not Path(path).exists()
    artefacts.save_table(spark.range(5), path)
    assert artefacts.read_completion_marker(spark, path)["n_rows"] == 5
    with pytest.raises(FileExistsError):
        artefacts.save_table(spark.range(9), path)
    assert read_table(spark, path).count() == 5


def test_reading_artefact_with_missing_part_file_raises_error(spark, tmp_path):
    artefacts.save_table(spark.range(50, numPartitions=3), str(tmp_path / "table"))
    next(tmp_path.glob("table/part-*")).unlink()
    with pytest.raises(artefacts.IncompleteArtefactError):
        read_table(spark, str(tmp_path / "table"))


def test_every_version_of_a_keyed_table_stays_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], n_buckets=1, max_changes=2)
    changes = [{"a": 0, "b": 0}, {"b": 1, "c": 1}, {"b": None}, {}, {"a": 4}]
    for change in changes:
        keyed_table.upsert(table(spark, "key string, value int", change.items()))
    assert keyed_table.obsolete(oldest=2) == []
    assert [int(Path(path).name) for path in keyed_table.obsolete(oldest=4)] == [
        0,
        1,
        2,
    ]

    with pytest.raises(PySparkException, match="lost"):
        keyed_table.upsert(create_failing_df(spark))
    assert keyed_table.upsert(create_failing_df(spark), version=4) == 4
    expected = {}
    for version, change in zip(keyed_table.versions(), changes, strict=True):
        expected |= change
        assert rows(keyed_table.read(version)) == sorted(expected.items())


def test_small_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], n_buckets=8, max_changes=1)
    keyed_table.upsert(spark.range(800).selectExpr("string(id) AS key", "0 AS value"))
    for value in (1, 2):
        batch_df = table(spark, "key string, value int", [("7", value)])
        keyed_table.upsert(batch_df)
    assert rows(keyed_table.matching(batch_df)) == [("7", 2)]
    assert rows(keyed_table.matching(batch_df, version=1)) == [("7", 1)]
    assert len(keyed_table.matching(batch_df).inputFiles()) == 1
    assert 1 < spark.read.parquet(f"{tmp_path}/00000002").count() < 800 / 5
    assert rows(keyed_table.read(), "count(*)", "sum(value)") == [(800, 2)]


def test_scratch_falls_back_to_warehouse_without_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    settings = {"spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")}
    monkeypatch.setattr(type(session.conf), "get", lambda _, *args: settings.get(*args))
    warehouse_dir = urlparse(settings["spark.sql.warehouse.dir"]).path
    assert urlparse(scratch.new_path(session, "table")).path.startswith(warehouse_dir)


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark):
    storage_path = get_storage_path(scratch.materialise(spark.range(3)))
    assert storage_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_context_removes_only_its_own_intermediate_tables(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    with scratch.temporary(spark, str(tmp_path)):
        assert get_storage_path(scratch.materialise(spark.range(3))).is_relative_to(
            tmp_path
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_only_auto_partition_count_scales_with_input_size(spark, tmp_path):
    (tmp_path / "input").write_bytes(bytes(100_000))
    path = str(tmp_path)
    cores = spark.sparkContext.defaultParallelism
    assert resolve_partition_count(spark, AUTO, path, (10**6, 10**7)) == cores
    assert resolve_partition_count(spark, AUTO, path, (10, 100)) == 1_000
    assert resolve_partition_count(spark, 200, path, (10, 100)) == 200


@pytest.mark.parametrize("num_partitions", [1, 7])
def test_sqlite_reads_are_range_partitioned(spark, tmp_path, num_partitions):
    timestamp = datetime(2017, 3, 4, 5, 6, 7)
    input_rows = [
        (n * n - 9, "µ" * n or None, "A", "Ki", "=", n / 2, "nM", None, timestamp, 25)
        for n in range(40)
    ]
    path = str(tmp_path / "a release.db")
    with closing(sqlite3.connect(path)) as conn, conn:
        columns = ", ".join(ACTIVITIES).replace(",", " INTEGER PRIMARY KEY,", 1)
        conn.execute(f"CREATE TABLE activities ({columns})")
        conn.execute("CREATE TABLE targets (target_id, unrelated)")
        db_rows = [(*row[:8], str(timestamp), 25) for row in input_rows]
        conn.executemany(f"INSERT INTO activities VALUES (?{', ?' * 9})", db_rows)
    result_df = read_source(spark, path, "activities", ACTIVITIES, num_partitions)
    assert dict(result_df.dtypes) == ACTIVITIES
    assert rows(result_df) == input_rows
    assert len(set(rows(result_df, "spark_partition_id()"))) == num_partitions
    id_schema = {"target_id": "bigint"}
    assert rows(read_source(spark, path, "targets", id_schema, num_partitions)) == []
    with pytest.raises(SchemaError, match="lacks the columns .*organism"):
        read_source(spark, path, "targets", TARGETS)


def test_jdbc_reads_are_range_partitioned(spark, tmp_path):
    # Spark ships with Derby, which runs here in embedded mode in the session's JVM.
    spark._jvm.System.setProperty("derby.system.home", str(tmp_path))
    url = "jdbc:derby:memory:release;create=true"
    input_df = spark.range(-5, 25).selectExpr("id AS TID", "decimal(id * 2) AS AMOUNT")
    input_df.coalesce(1).write.jdbc(url, "amounts")
    schema = {"tid": "bigint", "amount": "double"}
    result_df = read_source(spark, url, "amounts", schema, num_partitions=3)
    assert dict(result_df.dtypes) == schema
    assert rows(result_df, "*", "spark_partition_id()") == [
        (n, 2 * n, (n + 5) // 10) for n in range(-5, 25)
    ]


def test_auto_partition_count_scales_with_molecule_count_even_for_small_files(
    spark, tmp_path
):
    molecules_df = spark.range(3_000_000)
    assert (
        resolve_partition_count(spark, AUTO, str(tmp_path), molecules=molecules_df)
        == 1_000
    )
    assert (
        resolve_partition_count(spark, 200, str(tmp_path), molecules=molecules_df)
        == 200
    )


def test_parsing_parallelism_scales_with_file_size(spark, monkeypatch):
    monkeypatch.setattr("assaymill.sources.files.size", lambda *_: 1 << 30)
    assert (
        repartition_for_parallelism(spark.range(9), "records").rdd.getNumPartitions()
        == 256
    )
