"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "1234 %%% $$$",
    "nul\x00byte and\x1cseparator \x85next\u00a0line",
    "ÉCOLE école İstanbul ΟΔΟΣ J\u030c e\u0301 \u0301 😀 漢字かな 𝔘𝔫𝔦",
    "x" * 5000,
    "again " * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """count n rank row key score shard slot offset start end length family
    set_id root host path shape bad content width block n_tokens _range""".split()
)


def random_words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def table(
    spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame of up to two partitions; keyword arguments define the schema."""
    records = [dict(zip(types, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))
    return df.coalesce(2)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
