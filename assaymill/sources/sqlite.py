"""Read the tables of a release's SQLite file in parallel, without a JDBC driver."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaymill.schemas import Schema, SchemaError, cast_expressions, to_ddl

_BATCH_ROWS = 10_000

# SQLite storage type per declared type. Other types, including timestamps, use text.
_STORAGE_TYPES = {"int": "bigint", "bigint": "bigint", "double": "double"}
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def _connect(uri: str) -> closing[sqlite3.Connection]:
    # Open as immutable to skip locking, which is unreliable on network file systems.
    return closing(sqlite3.connect(f"{uri}?mode=ro&immutable=1", uri=True))


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    schema: Schema,
    num_partitions: int = 1,
) -> DataFrame:
    """Read the columns in ``schema`` from a table, partitioned by rowid range.

    The file must be mounted at ``path`` on every executor and must not change.
    """
    uri = Path(path).absolute().as_uri()
    with _connect(uri) as conn:
        table_columns = [
            row[1] for row in conn.execute(f'PRAGMA table_info("{table_name}")')
        ]
        if missing_columns := [name for name in schema if name not in table_columns]:
            raise SchemaError(
                f"{table_name} of {path} lacks the columns {missing_columns}"
            )
        min_rowid, max_rowid = (
            conn.execute(f'SELECT {agg}(rowid) FROM "{table_name}"').fetchone()[0] or 0
            for agg in ("min", "max")
        )
    storage_schema = {
        name: _STORAGE_TYPES.get(dtype, "string") for name, dtype in schema.items()
    }
    stride = (max_rowid - min_rowid) // num_partitions + 1
    columns = ", ".join(f'"{name}"' for name in storage_schema)
    query = f'SELECT {columns} FROM "{table_name}" WHERE rowid BETWEEN ? AND ?'
    row_type = pa.struct(
        {name: _ARROW_TYPES[dtype] for name, dtype in storage_schema.items()}
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(uri) as conn:
            for start in (
                rowid for batch in batches for rowid in batch["id"].to_pylist()
            ):
                cursor = conn.execute(
                    query, (start, min(start + stride - 1, max_rowid))
                )
                while rows := cursor.fetchmany(_BATCH_ROWS):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    range_starts_df = spark.range(min_rowid, max_rowid + 1, stride, num_partitions)
    return range_starts_df.mapInArrow(read_ranges, to_ddl(storage_schema)).selectExpr(
        *cast_expressions(schema)
    )
