"""Assign rows to equal-sized shards, stratified by source.

Each source's rows are shuffled by a seeded hash and spaced evenly between 0 and 1.
Sorting by that fractional rank interleaves the sources proportionally, so any
contiguous range (a shard, or a training batch within one) matches the corpus's source
distribution. Both rankings use range-partitioned running totals, so no source or shard
has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from assaymill.operators.skew import with_running_total
from assaymill.scratch import materialise


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the zero-based position within the shard.

    Shard sizes differ by at most one row, and each source's share is accurate to about
    two rows. The result depends only on ``seed``, ``key_column`` and ``source_column``,
    not on the partitioning. Null is treated as its own source. Rows with duplicate or
    null keys are kept and get distinct slots. With fewer rows than shards, some shards
    are empty.

    All columns are shuffled by the sorts, so use ``write_shards`` for wide tables.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    packed = materialise(
        df.select(
            struct("*").alias("row"),
            xxhash64(lit(seed), source_column).alias("stratum"),
            xxhash64(lit(seed), key_column).alias("lot"),
            col(key_column).alias("key"),
            # Tiebreaker that lets the sort split duplicate keys across partitions.
            monotonically_increasing_id().alias("copy"),
        )
    )
    stratum_counts = materialise(packed.groupBy("stratum").count())
    (n_rows,) = stratum_counts.selectExpr("coalesce(sum(count), 1)").first()

    # A per-source offset keeps small sources from clustering at the same fractions.
    offset = pmod("stratum", lit(1 << 32)) / (1 << 32)
    ranked = materialise(
        with_running_total(packed, "rank", ["lot", "key", "copy"], ["stratum"])
        .join(stratum_counts, "stratum")
        .select("row", "stratum", ((col("rank") + offset) / col("count")).alias("at"))
    )
    sharded = with_running_total(ranked, "position", ["at", "stratum"]).withColumn(
        "shard", expr(f"position * {n_shards} div {n_rows}")
    )
    shard_start = expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *(col("row")[name].alias(name) for name in data_columns),
        col("shard").cast("int"),
        (col("position") - shard_start).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    key_column: str = "doc_id",
    source_column: str = "source",
) -> None:
    """Write Parquet partitioned by ``shard``, sorted by ``slot`` in file name order.

    Only keys are ranked, and the documents are joined back afterwards. As a result,
    rows with a null key are dropped, and rows with equal key and source share a slot.
    """
    keys = docs.select(key_column, source_column).dropna(subset=key_column).distinct()
    assignments = assign_shards(keys, n_shards, seed, key_column, source_column).alias(
        "places"
    )
    rows = docs.drop("shard", "slot").alias("rows")
    join_condition = [
        col(f"rows.{c}").eqNullSafe(col(f"places.{c}"))
        for c in (key_column, source_column)
    ]
    sharded = rows.join(assignments, join_condition).select("rows.*", "shard", "slot")
    sort_keys = ["shard", "slot"]
    ordered = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(sort_keys)
    ordered.write.partitionBy("shard").parquet(path)
