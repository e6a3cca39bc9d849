"""Ranking, medians and joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number

from assaymill.scratch import materialise
from assaymill.sources.partitioning import MAX_PARTITIONS

# Maximum number of values per group to collect and sort in a single row.
MAX_GROUP_ROWS = 200_000
# Target rows per key and task from each side of a many-to-many join.
TILE_ROWS = 2_000
# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = 128 << 20


def _default_partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before work that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce these
    into a few long-running tasks, so the partition count is fixed. It defaults to the
    session's shuffle partitions, with at least one per core.
    """
    return df.repartition(partitions or _default_partition_count(df), *keys)


def repartition_by_row_count(
    df: DataFrame, *keys: str, n_rows: int, per_task: int
) -> DataFrame:
    """Repartition ``n_rows`` rows by ``keys``, targeting ``per_task`` rows per task."""
    n_partitions = min(n_rows // per_task + 1, MAX_PARTITIONS)
    return repartition_by_keys(
        df, *keys, partitions=max(n_partitions, _default_partition_count(df))
    )


def reset_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Copy the string ``key`` after grouping by it, so Spark discards its partitioning.

    This forces a new shuffle in the next join. AQE can only split hot keys on the other
    side if both join inputs come directly from a shuffle.
    """
    return df.withColumn(key, expr(f"substring({key}, 1)"))


def force_repartition(
    df: DataFrame, key: str, partitions: int | None = None
) -> DataFrame:
    """Apply ``repartition_by_keys`` to a DataFrame just grouped by its string ``key``.

    Spark would otherwise remove the repartition as redundant and then coalesce the
    partitions of the preceding shuffle.
    """
    return repartition_by_keys(reset_partitioning(df, key), key, partitions=partitions)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether its in-memory size is within ``BROADCAST_BYTES``.

    Columns must be scalars, numeric arrays or arrays of small numeric structs.
    """
    size_exprs = [f"{8 * (len(table.columns) + 2)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            element_bytes = 16 + 8 * dtype.count(":") if "struct" in dtype else 8
            size_exprs.append(f"{element_bytes}L * coalesce(array_size(`{name}`), 0)")
    (n_bytes,) = table.selectExpr(f"sum({' + '.join(size_exprs)})").first()
    return (n_bytes or 0) <= BROADCAST_BYTES


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a scan shows that the table is small enough.

    Otherwise hint a sort-merge join, where AQE can split hot keys. Without a hint, the
    planner relies on compressed sizes and might broadcast the other side, because its
    estimates ignore the rows added by an explode.
    """
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def split_broadcast_keys(
    keys_df: DataFrame, max_hot_keys: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the keys to broadcast and the remainder (None if the whole table fits).

    ``support`` is the number of rows a key will join to. A key is hot if it has more
    than ``1 / max_hot_keys`` of the total, so there are fewer than ``max_hot_keys`` hot
    keys. Together they cover most rows, which then avoid a shuffle by key.
    """
    if fits_broadcast(keys_df):
        return keys_df.hint("broadcast"), None
    (n_rows,) = keys_df.selectExpr("sum(support)").first()
    is_hot = col("support") > n_rows // max_hot_keys
    return with_join_hint(keys_df.filter(is_hot)), keys_df.filter(~is_hot).hint("merge")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies the limit map-side, so a task shuffles at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {int(k)}")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task.

    A window would send a whole group to one task. So would a direct join with the
    aggregation, whose partitioning prevents AQE from splitting hot keys, so the summary
    is materialised first. ``df`` is read twice and must not have null keys.
    """
    summary = materialise(df.groupBy(*keys).agg(*aggregates))
    return df.join(summary, list(keys), "left")


def _preceding_weight(window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum("_weight").over(preceding_rows), lit(0))


def _range_partition_with_offsets(
    df: DataFrame, keys: list[str], order_by: Sequence[Column | str], weight: str
) -> tuple[DataFrame, DataFrame]:
    """Return the range-partitioned rows and their offsets per group and ``_range``.

    ``_start`` and ``_end`` are the group's cumulative weight before and after the range,
    and ``_total`` is its total weight. The rows are materialised because recomputing
    them could produce different range boundaries.
    """
    partitioned = materialise(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{weight} AS _weight"
        )
    )
    range_totals = partitioned.groupBy(*keys, "_range").agg(
        expr("sum(_weight) AS _weight")
    )
    range_window = Window.partitionBy(keys).orderBy("_range")
    offset_cols = {
        "_start": _preceding_weight(range_window),
        "_end": F.sum("_weight").over(range_window),
        "_total": F.sum("_weight").over(Window.partitionBy(keys)),
    }
    return partitioned, range_totals.withColumns(offset_cols).drop("_weight")


def with_running_total(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add a running total of ``weight`` per group, excluding the current row.

    The default weight gives a 0-based row number. The table is range-partitioned, rows
    are summed within each range, and only one subtotal per range and group is summed
    across ranges. This scales even if one group spans the whole table.
    """
    group_keys = list(keys) or ["_table"]
    keyed = df if keys else df.selectExpr("*", "0 AS _table")
    partitioned, offsets = _range_partition_with_offsets(
        keyed, group_keys, order_by, weight
    )
    local_offset = _preceding_weight(
        Window.partitionBy(*group_keys, "_range").orderBy(*order_by)
    )
    return (
        partitioned.withColumn("_within", local_offset)
        .join(offsets, [*group_keys, "_range"])
        .selectExpr(*df.columns, f"_start + _within AS {name}")
    )


def _find_hot_keys(
    values: DataFrame, keys: list[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups that may exceed ``max_rows``, or None if there are none.

    Exact counts would shuffle the whole table, so sizes are estimated from a sample.
    The estimate only selects between two exact algorithms.
    """
    fraction = min(1.0, 200 / max_rows)
    sample_counts = values.select(keys).sample(fraction, seed=0).groupBy(keys).count()
    hot_keys = sample_counts.filter(f"count > {fraction * max_rows / 2}").select(keys)
    return None if hot_keys.isEmpty() else materialise(hot_keys)


def _compute_medians_by_rank(values: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``_median`` of ``_value`` per group, sorting only the middle ranges."""
    value_counts = values.groupBy(*keys, "_value").count()
    partitioned, offsets = _range_partition_with_offsets(
        value_counts, keys, ["_value"], "count"
    )
    median_ranges = materialise(
        offsets.filter("_total BETWEEN 2 * _start AND 2 * _end")
    )
    local_offset = _preceding_weight(
        Window.partitionBy(*keys, "_range").orderBy("_value")
    )
    return (
        partitioned.join(median_ranges, [*keys, "_range"])
        .withColumn("_below", col("_start") + local_offset)
        .filter("_total BETWEEN 2 * _below AND 2 * (_below + _weight)")
        .groupBy(keys)
        .agg(expr("avg(_value) AS _median"))
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value: str,
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate by non-null ``keys`` and add the exact median of non-null ``value``.

    Spark's built-in median holds all of a group's values in memory. This function does
    so only for small groups; hot keys use distributed ranking instead.
    """
    keys = list(keys)
    input_df = df.selectExpr("*", f"{value} AS _value")
    values = input_df.filter("_value IS NOT NULL")
    median_sql = """(get(_sorted, int((size(_sorted) - 1) div 2))
        + get(_sorted, int(size(_sorted) div 2))) / 2"""

    hot_keys = _find_hot_keys(values, keys, max_group_rows)
    if hot_keys is None:
        collect_expr = expr("sort_array(collect_list(_value)) AS _sorted")
        aggregated = input_df.groupBy(keys).agg(*aggregates, collect_expr)
        return aggregated.withColumn(name, expr(median_sql)).drop("_sorted")

    hot_medians = materialise(
        _compute_medians_by_rank(values.join(hot_keys, keys, "left_semi"), keys)
    )
    collect_expr = (
        "sort_array(collect_list(if(_median IS NULL, _value, NULL))) AS _sorted"
    )
    return (
        input_df.join(hot_medians, keys, "left")
        .groupBy(keys)
        .agg(*aggregates, expr(collect_expr), expr("max(_median) AS _median"))
        .withColumn(name, expr(f"coalesce(_median, {median_sql})"))
        .drop("_sorted", "_median")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    AQE detects skew by input bytes and misses keys with quadratic output. Each side of
    a hot key is hashed into buckets of about ``tile_rows`` rows, and each pair of
    buckets (a tile) gets its own join key. Both inputs are read twice.
    """
    keys = list(keys)
    tagged_keys = left.selectExpr(*keys, "1 AS _is_left").unionByName(
        right.selectExpr(*keys, "0 AS _is_left")
    )
    bucket_counts = tagged_keys.groupBy(keys).agg(
        expr(f"int(ceil(sum(_is_left) / {tile_rows})) AS _rows"),
        expr(f"int(ceil(sum(1 - _is_left) / {tile_rows})) AS _columns"),
    )
    hot_keys = bucket_counts.filter(
        "least(_rows, _columns) > 0 AND greatest(_rows, _columns) > 1"
    )
    hot_keys = materialise(hot_keys)

    def add_salt(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        row_hash = f"xxhash64({', '.join(df.columns)})"
        salted = df.join(hot_keys, keys, "left").selectExpr(
            *df.columns,
            f"int(pmod({row_hash}, coalesce({hash_col}, 1))) AS {hash_col}",
            f"explode(sequence(0, coalesce({explode_col}, 1) - 1)) AS {explode_col}",
        )
        return repartition_by_keys(salted, *keys, "_rows", "_columns").hint("merge")

    joined = add_salt(left, "_rows", "_columns").join(
        add_salt(right, "_columns", "_rows"), [*keys, "_rows", "_columns"]
    )
    return joined.drop("_rows", "_columns")
