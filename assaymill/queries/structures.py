"""Queries for the molecular structure data that features are derived from."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.operators import descriptors, paths, shape_features, structures
from assaymill.queries.tables import Tables
from assaymill.sources.artefacts import save_table


def atom_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all heavy atoms with their charge, degree and pharmacophore types.

    ``atom_no`` is the atom's position in the record. Types are abbreviated to their
    initials: acceptor, donor, lipophilic, negative and positive.
    """
    return structures.atom_table(Tables(spark, data_dir).molecules())


def bond_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all bonds between heavy atoms, each with the size of its smallest ring.

    ``ring_size`` is null for acyclic bonds.
    """
    return structures.bond_table(Tables(spark, data_dir).molecules())


def topological_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topological distance of atom pairs at most ten bonds apart.

    The pharmacophore features are histograms of these distances.
    """
    return structures.topological_distances(Tables(spark, data_dir).molecules())


def atom_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the circular fingerprint code of every atom at radius 0 to 3.

    Use this to trace a model's important circular features back to their atoms.
    """
    return structures.atom_environments(Tables(spark, data_dir).molecules())


def path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each compound's simple paths of up to eight bonds, grouped by path code.

    A code such as ``C-C=O`` alternates element and bond symbols, in whichever direction
    sorts first. The path and structural key features are derived from these counts.
    """
    return paths.path_counts(Tables(spark, data_dir).molecules())


def pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bits in each key set whose patterns match a compound.

    ``n_patterns`` counts a bit's matching alternative patterns. Use this query to test
    a pattern table before a run.
    """
    tables = Tables(spark, data_dir)
    return paths.aggregate_pattern_matches(
        tables.molecules(), tables.read("key_patterns")
    )


def largest_fragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each compound's largest fragment, excluding counter-ions and solvents.

    Returns one row per compound that has heavy atoms, with its fragment count and the
    largest fragment's atoms, charge, rings and formula.
    """
    return structures.largest_fragments(Tables(spark, data_dir).molecules())


def compound_scaffolds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group compounds by scaffold (rings and linkers, with side chains removed).

    ``scaffold_key`` is the smallest id among the ``n_members`` compounds sharing the
    scaffold; both are null for acyclic compounds. Large groups are chemical series.
    """
    return structures.scaffold_groups(Tables(spark, data_dir).molecules())


def molecular_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptors of molecular size, composition, flexibility and branching.

    Returns one row per compound, for filtering or comparing collections.
    """
    return descriptors.molecular_descriptors(Tables(spark, data_dir).molecules())


def plugin_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the two example plug-ins and write their results, including any errors.

    Returns one row per compound and plug-in, without the ``error`` column. A molecule
    that a plug-in cannot process is marked ``failed`` instead of failing the job.
    """
    tables = Tables(spark, data_dir)
    plugin_names = ["path_sum", "branching"]
    results_df = shape_features.REGISTRY.compute(tables.molecules(), plugin_names)
    path = f"{tables.folder(output_dir)}/plugin_features.parquet"
    return save_table(results_df, path).drop("error")
