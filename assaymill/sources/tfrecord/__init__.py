"""Read and write training records: ``Example`` messages in TFRecord files."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from assaymill.schemas import Schema, to_ddl
from assaymill.sources import files
from assaymill.sources.tfrecord.datasource import (
    CORRUPT_RECORD_COLUMN,
    CORRUPT_RECORD_TYPE,
    TFRecordSource,
)

_REGISTERED_KEY = "assaymill.tfrecord.registered"
# Exports run concurrently, and Spark rejects duplicate data source registrations.
_registration_lock = Lock()


def register(spark: SparkSession) -> None:
    """Register the ``tfrecord`` data source with a session, if not already registered."""
    with _registration_lock:
        if not spark.conf.get(_REGISTERED_KEY, None):
            spark.dataSource.register(TFRecordSource)
            spark.conf.set(_REGISTERED_KEY, "true")


def write_tfrecords(
    rows: DataFrame, path: str, partition_by: str | None = None, **options
) -> None:
    """Write one record per row, and a ``_SUCCESS`` marker once all files are committed."""
    spark = rows.sparkSession
    register(spark)
    if partition_by:
        options["partition_by"] = partition_by
    rows.write.save(files.qualify(spark, path), "tfrecord", "append", **options)


def read_tfrecords(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the given fields of all records under a path, failing on corrupt records."""
    register(spark)
    cores = spark.sparkContext.defaultParallelism
    uri = files.qualify(spark, path)
    return spark.read.load(uri, "tfrecord", to_ddl(schema), min_partitions=cores)


def salvage_tfrecords(
    spark: SparkSession, path: str, schema: Schema, quarantine_path: str
) -> DataFrame:
    """Read the valid records and report the file, offset and reason for corrupt ones.

    The report is written to ``quarantine_path`` as a new Parquet table.
    """
    records_df = read_tfrecords(
        spark, path, {**schema, CORRUPT_RECORD_COLUMN: CORRUPT_RECORD_TYPE}
    )
    corrupt_df = read_tfrecords(
        spark, path, {CORRUPT_RECORD_COLUMN: CORRUPT_RECORD_TYPE}
    ).dropna()
    corrupt_df.select(f"{CORRUPT_RECORD_COLUMN}.*").write.parquet(quarantine_path)
    return records_df.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL").drop(
        CORRUPT_RECORD_COLUMN
    )
