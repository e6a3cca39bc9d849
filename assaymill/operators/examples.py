"""Convert compound features and labels into flat training examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegralType, MapType, NumericType

from assaymill.operators.label_matrix import LABEL_LISTS
from assaymill.schemas import BITS, LABELLED, conform, require_known


def _ids_and_values_sql(df: DataFrame, feature: str) -> tuple[str, str]:
    column, field = f"`{feature}`", df.schema[feature]
    is_bit_feature = BITS.items() <= field.metadata.items()
    match field.dataType:
        case MapType(keyType=IntegralType(), valueType=NumericType()):
            return f"map_keys({column})", f"map_values({column})"
        case ArrayType(elementType=IntegralType()) if is_bit_feature:
            return column, f"array_repeat(1, array_size({column}))"
        case ArrayType(elementType=NumericType()):
            return f"transform({column}, (value, slot) -> slot)", column
        case NumericType():
            return f"nvl2({column}, array(0), NULL)", f"array_compact(array({column}))"
        case unsupported_type:
            raise ValueError(
                f"{feature} is {unsupported_type.simpleString()}; clean it before exporting it"
            )


def diff_training_records(
    old: DataFrame, new: DataFrame, bit_features: Sequence[str]
) -> DataFrame:
    """Compare each compound's training record across two loaded exports.

    ``labels_gained`` lists the assays whose (assay, label) pair is only in the new
    record, and ``labels_lost`` those only in the old one. For each of ``bit_features``,
    ``<feature>_changed`` counts the bits set in exactly one of the two records.
    """
    array_exprs = {"labels": "arrays_zip(label_ids, label_values)"}
    array_exprs |= {feature: f"`{feature}_ids`" for feature in bit_features}

    def nest_record(records: DataFrame, alias: str) -> DataFrame:
        fields = ", ".join(f"{sql} AS `{field}`" for field, sql in array_exprs.items())
        return records.selectExpr("compound_id", f"struct(fold, {fields}) AS {alias}")

    def difference_sql(left: str, right: str, field: str) -> str:
        left_col = f"{left}.`{field}`"
        return f"coalesce(array_except({left_col}, {right}.`{field}`), {left_col}, array())"

    def change_count_sql(field: str) -> str:
        gained = difference_sql("new", "old", field)
        lost = difference_sql("old", "new", field)
        return f"size({gained}) + size({lost})"

    joined = nest_record(old, "old").join(
        nest_record(new, "new"), "compound_id", "full"
    )
    return joined.selectExpr(
        "compound_id",
        "coalesce(new.fold, old.fold) AS fold",
        f"""CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped'
            WHEN {" + ".join(map(change_count_sql, array_exprs))} > 0 THEN 'changed'
            ELSE 'same' END AS change""",
        f"{difference_sql('new', 'old', 'labels')}.label_ids AS labels_gained",
        f"{difference_sql('old', 'new', 'labels')}.label_ids AS labels_lost",
        *[
            f"{change_count_sql(feature)} AS `{feature}_changed`"
            for feature in bit_features
        ],
    )


def training_examples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each compound's id, fold, labels and aligned id/value arrays per feature.

    Cleaned features use their map keys and values, and ``BITS`` columns use their bit
    indices with value 1. Other arrays use positions as ids, and scalars use id 0. Nulls
    become empty arrays. In a pooled table, ``kept_id`` and ``dataset`` form the
    composite key of a compound.
    """
    require_known(features, df.columns, "feature")
    feature_exprs = []
    for feature in features:
        ids, values = (
            f"coalesce({x}, array())" for x in _ids_and_values_sql(df, feature)
        )
        feature_exprs.append(f"CAST({ids} AS array<bigint>) AS `{feature}_ids`")
        feature_exprs.append(f"CAST({values} AS array<float>) AS `{feature}_values`")
    validated = conform(df, LABELLED | {"fold": "int"}, "feature table")
    is_pooled = "kept_id" in df.columns
    key_exprs = ["kept_id AS compound_id", "dataset"] if is_pooled else ["compound_id"]
    return validated.selectExpr(*key_exprs, "fold", *LABEL_LISTS, *feature_exprs)
