"""Run the queries in Spark and their reference SQL in DuckDB, and compare the results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from math import isclose, isnan

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from assaymill.concurrency import submit
from assaymill.queries import sql
from assaymill.schemas import SOURCE_TABLES


class SqlReferenceResults:
    """Query a directory of source tables in DuckDB, running each named statement at most once."""

    def __init__(self, data_dir: str):
        self._database = duckdb.connect(config={"temp_directory": ""})
        self._made: set[str] = set()
        for table in SOURCE_TABLES:
            source = f"'{data_dir}/{table}.parquet'"
            self._database.execute(f"CREATE VIEW {table} AS FROM {source}")

    def select(self, query: str) -> pa.Table:
        """Run a query after materialising the dependencies listed on its first line."""
        for name in sql.resolve_dependencies(query):
            if name not in self._made:
                self._database.execute(f"CREATE TABLE {name} AS {sql.text(name)}")
                self._made.add(name)
        return self._database.sql(query).to_arrow_table()

    def __getitem__(self, name: str) -> pa.Table:
        dependency_header = "" if name in SOURCE_TABLES else f"-- Uses: {name}\n"
        return self.select(f"{dependency_header}FROM {name}")


@contextmanager
def started(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> Iterator[dict[str, Future]]:
    """Yield a future per query. Small queries mostly wait, so several run concurrently."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {
            n: submit(pool, spark, partial(run_query, q)) for n, q in queries.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or isnan(a) and isnan(b)
    if isinstance(a, list) and isinstance(b, list) and a != b:
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and with a float tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            value_pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for row_index, (a, b) in enumerate(value_pairs):
                assert _values_equal(
                    a, b
                ), f"{name} is not {b}: {actual[row_index:][:1].to_pylist()}"
