"""Drop a feature's rare, constant and duplicate keys, and number the rest densely.

A feature column is an array of numbers, a map from text to number, or an array of
(text, number) structs. Cleaning sees each as *entries*: a key with a finite, non-zero
amount. An array's keys are its positions, padded to four digits.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, expr, lit
from pyspark.sql.types import ArrayType, MapType, NumericType, StructType

from assaymill.functions.arrays import let_sql, with_columns_evaluated_once
from assaymill.operators.skew import (
    split_broadcast_keys,
    repartition_by_row_count,
    with_running_total,
)
from assaymill.schemas import require_known
from assaymill.scratch import materialise

MIN_SUPPORT = 5
# The most kept slots of an array feature that are written into the plan as a constant.
MAX_INLINE_SLOTS = 4_096
# The most keys of a large vocabulary that are broadcast for being common.
MAX_COMMON_KEYS = 1_000_000

VOCABULARY_COLUMNS = [
    "feature",
    "feature_key",
    "support",
    "total",
    "verdict",
    "same_as",
    "idx",
]

_ENCODED_PER_TASK = 6_000
_RUNS_SCHEMA = """compound_id string, feature_no bigint, n_unseen int, idx array<bigint>,
    amount array<double>"""


def _counts(amount: str) -> str:
    return f"{amount} != 0 AND abs({amount}) < double('inf')"


def _max_per_key_sql(column: str, member: StructType) -> str:
    """SQL for the members of a list that count; of a repeated key, the greatest."""
    key, amount = (f"m.`{name}`" for name in member.names)
    return let_sql(
        "filter(members, (m, k) -> NOT m.key <=> get(members, k + 1).key)",
        members=f"""sort_array(transform(
            filter({column}, m -> {key} IS NOT NULL AND {_counts(amount)}),
            m -> struct({key} AS key, {amount} AS value)))""",
    )


def _explode_feature(table: DataFrame, feature: str) -> DataFrame:
    column, key = f"`{feature}`", "string(key)"
    match table.schema[feature].dataType:
        case MapType(valueType=NumericType()):
            rows = f"explode({column})"
        case ArrayType(elementType=NumericType()):
            rows = f"posexplode({column})"
            key = "if(key < 1000, lpad(string(key), 4, '0'), string(key))"
        case ArrayType(elementType=StructType(fields=[_, _]) as member):
            rows = f"inline({_max_per_key_sql(column, member)})"
        case other:
            raise ValueError(f"{feature} is no feature: it is {other.simpleString()}")
    return (
        table.selectExpr("compound_id", f"{rows} AS (key, value)")
        .selectExpr("compound_id", f"{key} AS feature_key", "double(value) AS amount")
        .filter(_counts("amount"))
    )


def explode_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per ``compound_id``, ``feature`` and ``feature_key``, with its amount."""
    require_known(features, table.columns, "feature")
    named = [
        _explode_feature(table, feature).withColumn("feature", lit(feature))
        for feature in features
    ]
    stacked = reduce(DataFrame.unionByName, named)
    return stacked.select("compound_id", "feature", "feature_key", "amount")


def build_vocabulary(
    table: DataFrame, features: Sequence[str], min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Give every key its ``verdict``, and each kept key its number ``idx``.

    A key is ``rare`` if fewer than ``min_support`` compounds have it, ``constant`` if
    all have it with one amount, and a ``duplicate`` (``same_as`` a smaller key) if both
    have equal amounts in every compound. ``table`` has one row per compound.

    A common key occurs in nearly every compound, so its entries are never gathered.
    They are compared through a 128-bit digest that is summed on the map side.
    """
    n_compounds = table.count()
    digests = ["digest_1", "digest_2"]
    keys = materialise(
        explode_features(table, features)
        .groupBy("feature", "feature_key")
        .agg(
            expr("count(*) AS support"),
            expr("sum(amount) AS total"),
            expr("bit_xor(xxhash64(compound_id, amount)) AS digest_1"),
            expr("bit_xor(xxhash64(amount, 1, compound_id)) AS digest_2"),
            expr(f"""CASE
                    WHEN count(*) < {int(min_support)} THEN 'rare'
                    WHEN count(*) = {n_compounds} AND min(amount) = max(amount)
                        THEN 'constant'
                END AS verdict"""),
        )
        # Most keys are rare, and their digests would be most of what is stored.
        .withColumns({d: expr(f"if(verdict IS NULL, {d}, NULL)") for d in digests})
    )
    candidates = keys.filter("verdict IS NULL")
    alike = ["feature", "support", *digests]
    kept = candidates.groupBy(alike).agg(expr("min(feature_key) AS kept_key"))
    numbered = with_running_total(kept, "kept_idx", ["kept_key"], ["feature"])
    judged = candidates.join(numbered, alike, "left").selectExpr(
        *VOCABULARY_COLUMNS[:4],
        "if(feature_key = kept_key, 'kept', 'duplicate') AS verdict",
        "if(feature_key = kept_key, NULL, kept_key) AS same_as",
        "if(feature_key = kept_key, kept_idx, NULL) AS idx",
    )
    dropped = keys.filter("verdict IS NOT NULL")
    everything = judged.unionByName(dropped, allowMissingColumns=True)
    return everything.select(VOCABULARY_COLUMNS)


def _get_inline_positions(
    table: DataFrame, vocabulary: DataFrame, feature: str
) -> list[int] | None:
    """The kept positions of an array feature; None if it is no array or has many."""
    match table.schema[feature].dataType:
        case ArrayType(elementType=NumericType()):
            kept = vocabulary.filter(col("feature") == feature).filter("idx >= 0")
            rows = kept.orderBy("idx").select("feature_key").take(MAX_INLINE_SLOTS + 1)
            if len(rows) <= MAX_INLINE_SLOTS:
                return [int(row.feature_key) for row in rows]
    return None


def _encode_in_row(table: DataFrame, feature: str, slots: list[int]) -> DataFrame:
    picked = f"""transform(
        CAST(array({", ".join(map(str, slots))}) AS array<int>),
        (slot, k) -> struct(bigint(k), double(get(`{feature}`, slot)) AS amount))"""
    clean = f"map_from_entries(filter({picked}, entry -> {_counts('entry.amount')}))"
    return with_columns_evaluated_once(table, **{f"{feature}_clean": expr(clean)})


def _index_entries(
    table: DataFrame, vocabulary: DataFrame, features: list[str]
) -> DataFrame:
    """All entries, with ``idx`` and ``seen`` where the vocabulary has them."""
    key = ["feature_no", "feature_key"]
    feature_no = array_position(lit(features), col("feature")).alias("feature_no")
    known = vocabulary.select(feature_no, "feature_key", "idx", "support")
    common, other = split_broadcast_keys(
        known.filter("feature_no > 0"), MAX_COMMON_KEYS
    )

    def numbers(keys: DataFrame) -> DataFrame:
        return keys.selectExpr(*key, "idx", "true AS seen")

    rows = explode_features(table, features).select(
        "compound_id", feature_no, "feature_key", "amount"
    )
    if other is None:
        return rows.join(numbers(common), key, "left")
    uncommon = rows.join(numbers(common), key, "left_anti")
    rest = uncommon.join(numbers(other), key, "left")
    return rows.join(numbers(common), key).unionByName(rest)


def _collapse_adjacent_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fold adjacent entries of one compound and feature into one row of lists.

    Most entries are still in the order in which they left their row. An aggregation
    doesn't know that, and would sort them all.
    """
    for batch in batches:
        keys = batch.select(["compound_id", "feature_no"])
        ends = np.union1d(*(pc.run_end_encode(key).run_ends for key in keys.columns))
        is_kept, bounds = batch["idx"].is_valid(), np.append(0, ends)
        n_kept, n_unseen = (
            np.append(0, np.cumsum(np.asarray(counted)))[bounds].astype(np.int32)
            for counted in (is_kept, batch["seen"].is_null())
        )
        runs = keys.take(ends - 1)
        runs = runs.append_column("n_unseen", pa.array(np.diff(n_unseen)))
        for name in ("idx", "amount"):
            lists = pa.ListArray.from_arrays(n_kept, batch[name].filter(is_kept))
            runs = runs.append_column(name, lists)
        yield runs


def _aggregate_feature_maps(
    numbered: DataFrame, features: list[str], n_rows: int
) -> DataFrame:
    """One row per compound, with all features' maps and their counts of unseen keys."""
    columns = []
    for number, feature in enumerate(features, 1):
        own = f"FILTER (WHERE feature_no = {number})"
        kept = f"sort_array(flatten(collect_list(arrays_zip(idx, amount)) {own}))"
        columns.append(f"map_from_entries({kept}) AS `{feature}_clean`")
        columns.append(f"int(sum(n_unseen) {own}) AS `{feature}_unseen`")
    slim = numbered.selectExpr(
        "string(compound_id)", "feature_no", "bigint(idx)", "amount", "seen"
    )
    key_type = numbered.schema["compound_id"].dataType
    runs = slim.mapInArrow(_collapse_adjacent_entries, _RUNS_SCHEMA)
    runs = runs.withColumn("compound_id", col("compound_id").cast(key_type))
    dealt = repartition_by_row_count(
        runs, "compound_id", n_rows=n_rows, per_task=_ENCODED_PER_TASK
    )
    return dealt.groupBy("compound_id").agg(*map(expr, columns))


def encode(
    table: DataFrame,
    vocabulary: DataFrame,
    features: Sequence[str],
    count_unseen: bool = False,
) -> DataFrame:
    """Add ``<feature>_clean``, the ascending map from kept keys' numbers to amounts.

    A compound that is left with nothing gets an empty map. With ``count_unseen``,
    ``<feature>_unseen`` counts its keys that the vocabulary has no verdict on.

    The few kept slots of an array are picked within each row, without a shuffle. Other
    features are stacked and joined once with the vocabulary, which should be stored.
    """
    require_known(features, table.columns, "feature")
    suffixes = ["clean", "unseen"] if count_unseen else ["clean"]
    added = [f"{feature}_{suffix}" for feature in features for suffix in suffixes]
    encoded = table = table.drop(*added)
    joined = []
    for feature in features:
        slots = (
            None if count_unseen else _get_inline_positions(table, vocabulary, feature)
        )
        if slots is None:
            joined.append(feature)
        else:
            encoded = _encode_in_row(encoded, feature, slots)
    if joined:
        known = vocabulary if count_unseen else vocabulary.filter("idx IS NOT NULL")
        numbered = _index_entries(table, known, joined)
        numbered = numbered if count_unseen else numbered.filter("seen")
        rows = _aggregate_feature_maps(numbered, joined, table.count())
        empty = {"clean": "map()", "unseen": "0"}
        encoded = encoded.join(rows.hint("merge"), "compound_id", "left").withColumns(
            {
                f"{name}_{suffix}": expr(
                    f"coalesce(`{name}_{suffix}`, {empty[suffix]})"
                )
                for name in joined
                for suffix in suffixes
            }
        )
    return encoded.select(*table.columns, *added)


def widths(vocabulary: DataFrame, features: Sequence[str]) -> dict[str, int]:
    """The number of kept keys of each feature."""
    counts = vocabulary.groupBy("feature").agg(count("idx"))
    return dict.fromkeys(features, 0) | dict(counts.collect())
