"""Queries that combine the release with the screening collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assaymill.concurrency import run_concurrently
from assaymill.operators import compounds, pooling, screens, targets
from assaymill.operators.compounds import RELEASE_DATASET, SCREEN_DATASET
from assaymill.queries.tables import Tables
from assaymill.scratch import materialise
from assaymill.sources.artefacts import save_table


def _with_screen_labels(tables: Tables, labels: DataFrame) -> DataFrame:
    outcomes_df = screens.get_latest_outcomes(tables.read("screen_results"))
    sources = {
        RELEASE_DATASET: labels,
        SCREEN_DATASET: screens.outcomes_to_labels(outcomes_df),
    }
    return pooling.union_tables(
        [df.withColumn("dataset", lit(dataset)) for dataset, df in sources.items()]
    )


def union_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: bool = True,
    screen: bool = True,
) -> DataFrame:
    """Union the compounds from the enabled sources and quarantine invalid records.

    Each row is tagged with its ``dataset`` and has nulls in the other source's columns.
    Structures are not deduplicated here.
    """
    tables = Tables(spark, data_dir)
    quarantine_dir = f"{tables.folder(output_dir)}/quarantine"

    def materialise_and_quarantine(parsed_df: DataFrame, dataset: str) -> DataFrame:
        materialised_df = materialise(compounds.drop_valid_record_text(parsed_df))
        save_table(
            compounds.rejected_records(materialised_df), f"{quarantine_dir}/{dataset}"
        )
        return materialised_df

    def load_release_compounds() -> DataFrame:
        parsed_df = materialise_and_quarantine(tables.records(), RELEASE_DATASET)
        return compounds.compound_table(compounds.current_records(parsed_df))

    def load_screen_compounds() -> DataFrame:
        parsed_df = compounds.parse_substances(tables.read_wide("screen_compounds"))
        return compounds.substance_table(
            materialise_and_quarantine(parsed_df, SCREEN_DATASET)
        )

    loaders = [
        loader
        for loader, enabled in (
            (load_release_compounds, release),
            (load_screen_compounds, screen),
        )
        if enabled
    ]
    combined_df = pooling.union_tables(run_concurrently(spark, *loaders))
    output_columns = ["n_atoms", "n_bonds", "revision", "library_name", "purity"]
    return combined_df.select(
        "dataset",
        "compound_id",
        *[name for name in output_columns if name in combined_df.columns],
    )


def dedupe_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each compound from either source to the canonical compound for its structure.

    Matching ignores atom order, coordinates and explicit hydrogens, but not charges or
    counter-ions. Release compounds take precedence, then the smallest id.
    """
    tables = Tables(spark, data_dir)
    release_df, screen_df = run_concurrently(spark, tables.molecules, tables.substances)
    release_df = release_df.withColumn("dataset", lit(RELEASE_DATASET))
    return pooling.dedupe_structures(pooling.union_tables([release_df, screen_df]))


def merge_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a combined label matrix for both sources, along with its id mapping.

    The ``n`` labels of identical structures in an assay are pooled like replicates.
    Screens become assays named ``SCR<number>``.
    """
    tables = Tables(spark, data_dir)
    output_root = tables.folder(output_dir)
    id_mapping_df = save_table(
        dedupe_structures(spark, data_dir), f"{output_root}/id_mapping.parquet"
    )
    pooled_df = pooling.pool_labels(
        _with_screen_labels(tables, tables.labels()), id_mapping_df
    )
    return save_table(pooled_df, f"{output_root}/merged_labels.parquet")


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-target label agreement between the sources on shared structures.

    A structure is active in a source if any of its labels there is active. Targets with
    low ``agreement`` are poor candidates for pooling.
    """
    tables = Tables(spark, data_dir)
    target_labels_df = targets.target_labels(tables.labels(), tables.read("assays"))
    return pooling.source_agreement(
        _with_screen_labels(tables, target_labels_df),
        dedupe_structures(spark, data_dir),
    )
