"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)


def let_sql(result: str, /, **bindings: str) -> str:
    """Return SQL for ``result``, evaluating each binding once, in the order given.

    Spark re-evaluates an expression inside a lambda for every element. Using it as the
    initial value of an ``aggregate`` over an empty array binds it to a variable.
    """
    for name, value in reversed(bindings.items()):
        result = f"aggregate(array(), {value}, (v, unused) -> v, {name} -> {result})"
    return result


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated exactly once per row.

    With a plain ``withColumn``, the optimizer may inline the expression into downstream
    filters and lambdas. A generator acts as an optimization barrier.
    """
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(fields)))


def shuffle_with_serialized_columns(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame], *columns: str
) -> DataFrame:
    """Serialize ``columns`` to JSON, apply ``shuffle``, then deserialize them.

    The columns must be arrays of non-null structs. Every small struct or array costs
    tens of bytes in a shuffle; one JSON array per field takes a fraction of that.
    """
    dtypes = {name: df.schema[name].dataType for name in columns}
    field_arrays = {
        name: struct(*[col(name)[f].alias(f) for f in dtype.elementType.names])
        for name, dtype in dtypes.items()
    }
    shuffled_df = shuffle(
        df.withColumns({n: to_json(field_arrays[n]) for n in columns})
    )

    def deserialize(name: str) -> Column:
        ((_, schema),) = df.select(field_arrays[name]).dtypes
        fields = ", ".join(f"lists.{f}" for f in dtypes[name].elementType.names)
        structs = f"CAST(arrays_zip({fields}) AS {dtypes[name].simpleString()})"
        return expr(let_sql(structs, lists=f"from_json({name}, '{schema}')"))

    restored_df = with_columns_evaluated_once(
        shuffled_df, **{f"_{name}": deserialize(name) for name in columns}
    )
    restored_df = restored_df.withColumns({name: col(f"_{name}") for name in columns})
    return restored_df.drop(*[f"_{name}" for name in columns])


def value_counts_sql(values: str) -> str:
    """Return SQL for a key-sorted map from each distinct array element to its count."""
    return let_sql(
        """map_from_arrays(
            transform(run_ends, e -> in_order[e]),
            transform(run_ends, (e, k) -> e - coalesce(get(run_ends, k - 1), -1)))""",
        in_order=f"sort_array({values})",
        run_ends="""filter(
            transform(in_order, (v, k) -> k),
            k -> NOT in_order[k] <=> get(in_order, k + 1))""",
    )


def collect_sorted_map(
    key: Column | str, value: Column | str, where: Column | None = None
) -> Column:
    """Aggregate rows into a key-sorted map, optionally filtering them by ``where``."""
    entry = struct(key, value)
    if where is not None:
        entry = when(where, entry)
    return map_from_entries(sort_array(collect_list(entry)))
