"""Schemas for the source tables and the intermediate tables passed between stages."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Source tables

MEASURED_VALUE = {
    "standard_type": "string",
    "standard_relation": "string",
    "standard_value": "double",
    "standard_units": "string",
    "activity_comment": "string",
}
MEASUREMENTS = {
    "activity_id": "bigint",
    "compound_id": "string",
    "assay_id": "string",
    **MEASURED_VALUE,
}
ACTIVITIES = MEASUREMENTS | {"measured_at": "timestamp_ntz", "release_no": "int"}
ASSAYS = {
    "assay_id": "string",
    "target_id": "bigint",
    "assay_type": "string",
    "confidence_score": "int",
}
TARGETS = {"target_id": "bigint", "target_family": "string", "organism": "string"}
UNIT_FACTORS = {"unit": "string", "to_nm": "double"}
SDF_RECORDS = {"record_id": "bigint", "record_text": "string"}
SDF_FILES = {
    "file_id": "bigint",
    "release_no": "int",
    "file_path": "string",
    "file_bytes": "binary",
}
CLUSTER_MAPPING = {"compound_id": "string", "cluster_id": "bigint"}
KEY_PATTERNS = {
    "key_set": "string",
    "key_bit": "int",
    "path_code": "string",
    "min_count": "int",
}
PLUGIN_DESCRIPTORS = {
    "descriptor_id": "bigint",
    "compound_id": "string",
    "dense": "array<double>",
    "sparse": "array<struct<term:string,amount:double>>",
    "computed_at": "timestamp_ntz",
}
SCREEN_COMPOUNDS = {
    "substance_id": "bigint",
    "library_name": "string",
    "purity": "double",
    "mol_block": "string",
}
SCREEN_RESULTS = {
    "result_id": "bigint",
    "substance_id": "bigint",
    "screen_id": "bigint",
    "target_id": "bigint",
    "outcome": "string",
    "response": "double",
    "tested_at": "timestamp_ntz",
}

SOURCE_TABLES = {
    "activities": ACTIVITIES,
    "assays": ASSAYS,
    "targets": TARGETS,
    "unit_factors": UNIT_FACTORS,
    "sdf_records": SDF_RECORDS,
    "sdf_files": SDF_FILES,
    "cluster_mapping": CLUSTER_MAPPING,
    "key_patterns": KEY_PATTERNS,
    "plugin_descriptors": PLUGIN_DESCRIPTORS,
    "screen_compounds": SCREEN_COMPOUNDS,
    "screen_results": SCREEN_RESULTS,
}

# Tables in the published ChEMBL database, which reference each other by internal
# surrogate keys.
PUBLISHED_TABLES = {
    "activities": {
        "activity_id": "bigint",
        "molregno": "bigint",
        "assay_id": "bigint",
        **MEASURED_VALUE,
    },
    "molecule_dictionary": {"molregno": "bigint", "chembl_id": "string"},
    "assays": {
        "assay_id": "bigint",
        "chembl_id": "string",
        "tid": "bigint",
        "assay_type": "string",
        "confidence_score": "int",
    },
    "target_dictionary": {"tid": "bigint", "organism": "string"},
}

# Intermediate tables passed between stages

STRUCTURES = {
    "compound_id": "string",
    "atoms": "array<struct<element:string,charge:int>>",
    "bonds": "array<struct<atom_a:int,atom_b:int,bond_order:int>>",
}
COMPOUNDS = {
    "compound_id": "string",
    "dataset": "string",
    "revision": "int",
    "mol_block": "string",
    "n_atoms": "int",
    "n_bonds": "int",
    "net_charge": "int",
    "n_records": "bigint",
    "properties": "map<string,string>",
} | STRUCTURES
LABELS = {"compound_id": "string", "assay_id": "string", "label": "int"}
LABELLED = {"compound_id": "string", "labels": "map<string,int>"}
MOLECULES = {
    "compound_id": "string",
    "graph": (
        "array<struct<atom_no:int,element:string,charge:int,"
        "neighbours:array<int>,orders:array<int>>>"
    ),
}
MERGED = MOLECULES | LABELLED
PATH_COUNTS = {"compound_id": "string", "DFS8": "map<string,int>"}

# Metadata for feature columns that hold the indices of set bits, not dense values.
BITS = {"kind": "bits"}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def cast_expressions(schema: Schema) -> list[str]:
    """Return SQL expressions that cast each schema column to its declared type."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]


def _type_family(dtype: str) -> str:
    """Normalise a type for comparison, ignoring integer width and timestamp variant."""
    return re.sub(r"^(tiny|small|big)(?=int$)|_ntz$", "", dtype)


def conform(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Validate a DataFrame against a schema and cast its columns to the declared types.

    Columns not in the schema are preserved.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in schema.items()
        if _type_family(actual_types.get(column, "")) != _type_family(dtype)
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    casts = {
        c: df[c].cast(dtype) for c, dtype in schema.items() if actual_types[c] != dtype
    }
    return df.withColumns(casts) if casts else df


def require_known(
    names: Iterable[str], allowed: Iterable[str], description: str
) -> None:
    """Raise ``ValueError`` if any name is not in ``allowed``."""
    allowed = list(allowed)
    unknown = [name for name in names if name not in allowed]
    if unknown:
        raise ValueError(
            f"unknown {description} {unknown}; choose from {sorted(allowed)}"
        )
