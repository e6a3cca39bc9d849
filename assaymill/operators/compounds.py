"""Parse, validate and deduplicate structure records into one row per compound."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, split, when

from assaymill.functions import graph, sdf
from assaymill.functions.arrays import with_columns_evaluated_once
from assaymill.schemas import COMPOUNDS, STRUCTURES, conform

RELEASE_DATASET = "ChEMBL"
SCREEN_DATASET = "screen"
ID_TAG = "compound_id"

# Columns used to rank duplicate records of a compound, in order of precedence.
VERSION_COLUMNS = ["revision", "mol_block", "n_atoms", "n_bonds", "blocks"]


def _with_lines(records: DataFrame) -> DataFrame:
    split_records = with_columns_evaluated_once(
        records, lines=sdf.lines_of("record_text")
    )
    return with_columns_evaluated_once(
        split_records,
        n_atoms=sdf.atom_count("lines"),
        n_bonds=sdf.bond_count("lines"),
        end_line=sdf.end_line("lines"),
        blank=sdf.is_blank("record_text"),
    )


def parse_records(records: DataFrame, id_tag: str = ID_TAG) -> DataFrame:
    """Validate each ``record_text`` and add its ``status``: ``ok`` or the first error.

    Also adds ``compound_id``, from the property ``id_tag``, and ``VERSION_COLUMNS``.
    For an invalid structure, only the id and the property ``blocks`` are meaningful.
    """
    structure_error = sdf.first_structure_error(
        "lines", "n_atoms", "n_bonds", "end_line"
    )
    validated = with_columns_evaluated_once(
        _with_lines(records),
        defect=when(col("blank"), "empty").otherwise(structure_error),
        blocks=sdf.property_blocks("lines", "end_line"),
        mol_block=sdf.mol_block("lines", "end_line"),
    )
    records_with_ids = with_columns_evaluated_once(
        validated,
        compound_id=sdf.compound_id("blocks", id_tag),
        revision=sdf.revision("blocks"),
    )
    status_sql = "coalesce(defect, if(compound_id IS NULL, 'no_id', 'ok')) AS status"
    return records_with_ids.selectExpr(
        *records.columns, status_sql, "compound_id", *VERSION_COLUMNS
    )


def drop_valid_record_text(parsed: DataFrame) -> DataFrame:
    """Null out ``record_text`` for valid records, which halves the storage needed."""
    rejected_text = expr("if(status = 'ok', NULL, record_text)")
    return parsed.withColumn("record_text", rejected_text)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their text and status."""
    return parsed.filter("status != 'ok'").drop(*VERSION_COLUMNS)


def record_properties(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record and ``tag``, with its first value and block count."""
    blocks = posexplode(sdf.property_blocks("lines", "end_line")).alias("k", "block")
    return (
        _with_lines(records)
        .select(*keys, blocks)
        .groupBy(*keys, "block.tag")
        .agg(
            expr("min_by(block.value, k) AS prop_value"),
            expr("int(count(*)) AS n_blocks"),
        )
    )


def current_records(parsed: DataFrame) -> DataFrame:
    """Return each compound's latest valid record and its number of valid records.

    Selects the highest revision, breaking ties by the greatest ``mol_block``, so the
    result does not depend on input order.
    """
    latest_sql = f"max(struct({', '.join(VERSION_COLUMNS)})) AS winner"
    return (
        parsed.filter("status = 'ok'")
        .groupBy("compound_id")
        .agg(expr(latest_sql), expr("count(*) AS n_records"))
        .select("compound_id", "winner.*", "n_records")
    )


def select_compounds_to_upsert(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candidate compounds that are new or supersede the existing version."""
    existing_versions = existing.join(
        candidates.select("compound_id"), "compound_id", "left_semi"
    )
    existing_versions = existing_versions.selectExpr(
        "compound_id", "struct(revision, mol_block) AS held"
    )
    return (
        candidates.join(existing_versions, "compound_id", "left")
        .filter("held IS NULL OR struct(revision, mol_block) > held")
        .drop("held")
    )


def with_structure(compounds: DataFrame) -> DataFrame:
    """Add ``atoms`` and ``bonds``, parsed from each valid ``mol_block``."""
    return with_columns_evaluated_once(
        with_columns_evaluated_once(compounds, lines=split("mol_block", "\n")),
        atoms=sdf.atoms("lines", "n_atoms"),
        bonds=sdf.bonds("lines", "n_atoms", "n_bonds"),
    ).drop("lines")


def as_molecules(compounds: DataFrame) -> DataFrame:
    """Replace ``atoms`` and ``bonds`` with the ``graph`` used to compute all features.

    The graph excludes hydrogens; see ``functions.graph`` for its format.
    """
    validated = conform(compounds, STRUCTURES, "compounds")
    graph_expr = graph.heavy_atom_graph("atoms", "bonds")
    return with_columns_evaluated_once(validated, graph=graph_expr).drop(
        "atoms", "bonds"
    )


def compound_table(
    latest_records: DataFrame, dataset: str = RELEASE_DATASET
) -> DataFrame:
    """Convert the output of ``current_records`` to compounds tagged with ``dataset``."""
    derived_columns = {
        "dataset": lit(dataset),
        "net_charge": expr("aggregate(atoms.charge, 0, (total, c) -> total + c)"),
        "properties": sdf.property_map("blocks"),
    }
    return (
        with_structure(latest_records)
        .withColumns(derived_columns)
        .selectExpr(*COMPOUNDS)
    )


def parse_substances(substances: DataFrame) -> DataFrame:
    """Parse a screening collection with ``parse_records``; ids are ``SUB<number>``."""
    parsed = parse_records(substances.withColumnRenamed("mol_block", "record_text"))
    return parsed.withColumns(
        {
            "status": expr("if(status = 'no_id', 'ok', status)"),
            "compound_id": expr("concat('SUB', substance_id)"),
        }
    )


def substance_number(compound_id: str) -> Column:
    """Extract the ``substance_id`` from a screening substance's compound id."""
    return expr(f"bigint(substring({compound_id}, 4)) AS substance_id")


def substance_table(parsed: DataFrame, dataset: str = SCREEN_DATASET) -> DataFrame:
    """Convert the valid substances of a parsed screening collection to compounds."""
    valid_substances = parsed.filter("status = 'ok'").withColumn(
        "dataset", lit(dataset)
    )
    return with_structure(
        valid_substances.drop("record_text", "status", "revision", "blocks")
    )
