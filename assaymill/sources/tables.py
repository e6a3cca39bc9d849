"""Read Parquet, SQLite and JDBC tables, validated against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaymill.schemas import Schema, cast_expressions, conform
from assaymill.sources import artefacts
from assaymill.sources.sqlite import read_sqlite_table


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table that must contain at least the columns in ``schema``."""
    reader = spark.read
    metadata = artefacts.read_completion_marker(spark, path) or {}
    if "schema" in metadata:
        reader = reader.schema(StructType.fromJson(metadata["schema"]))
    return conform(reader.parquet(path), schema or {}, path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    schema: Schema,
    num_partitions: int = 1,
) -> DataFrame:
    """Read the columns in ``schema``, partitioning on the first if it is a bigint."""
    partition_column, column_type = next(iter(schema.items()))
    partition_options = {}
    if num_partitions > 1 and column_type == "bigint":
        bounds_query = f"SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table_name}"
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", url=url, query=bounds_query
        ).first()
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": partition_column,
                "lowerBound": int(lower_bound),
                "upperBound": int(upper_bound) + 1,
                "numPartitions": num_partitions,
            }
    df = spark.read.load(
        format="jdbc", url=url, dbtable=table_name, **partition_options
    )
    return df.selectExpr(*cast_expressions(schema))


def read_source(
    spark: SparkSession,
    location: str,
    table_name: str,
    schema: Schema,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a table from a ``jdbc:`` URL, an SQLite file or a Parquet path."""
    if location.startswith("jdbc:"):
        return read_jdbc_table(spark, location, table_name, schema, num_partitions)
    if location.endswith((".db", ".sqlite")):
        return read_sqlite_table(spark, location, table_name, schema, num_partitions)
    return read_table(spark, location, schema)
