"""Builders for small synthetic molecules, records and tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaymill.operators import compounds
from assaymill.schemas import Schema, to_ddl
from assaymill.scratch import materialise


@dataclass(frozen=True)
class Drawing:
    """A molecule of (element, charge) atoms and 1-indexed (atom, atom, order) bonds."""

    atoms: Sequence[tuple[str, int]]
    bonds: Sequence[tuple[int, int, int]] = ()

    def block(self, title: str = "") -> str:
        counts_line = f"{len(self.atoms):3}{len(self.bonds):3}{'  0' * 8}999 V2000"
        atoms = [
            f"{'    0.0000' * 3} {element:3} 0{4 - charge if charge else 0:3}  0  0"
            for element, charge in self.atoms
        ]
        bonds = [f"{a:3}{b:3}{order:3}  0" for a, b, order in self.bonds]
        return "\n".join([title, "  sketch", "", counts_line, *atoms, *bonds, "M  END"])

    def record(self, compound_id: str | None, title: str = "", **tags: object) -> str:
        tags = ({"compound_id": compound_id} if compound_id else {}) | tags
        tag_blocks = "".join(f"> <{tag}>\n{value}\n\n" for tag, value in tags.items())
        return f"{self.block(title)}\n{tag_blocks}"

    def beside(self, other: "Drawing") -> "Drawing":
        """Combine two structures as disconnected fragments of one molecule."""
        n = len(self.atoms)
        shifted_bonds = [(a + n, b + n, order) for a, b, order in other.bonds]
        return Drawing([*self.atoms, *other.atoms], [*self.bonds, *shifted_bonds])

    def redrawn(self, seed: int) -> "Drawing":
        """Return the same structure with an added explicit hydrogen and shuffled atoms."""
        atoms = [*self.atoms, ("H", 0)]
        bonds = [*self.bonds, (1, len(atoms), 1)]
        permutation = Random(seed).sample(range(1, len(atoms) + 1), len(atoms))
        index_map = {index: k for k, index in enumerate(permutation, 1)}
        remapped_bonds = [
            (index_map[b], index_map[a], order) for a, b, order in reversed(bonds)
        ]
        return Drawing([atoms[index - 1] for index in permutation], remapped_bonds)


def chain(elements: Iterable[str], order: int = 1) -> Drawing:
    atoms = [(element, 0) for element in elements]
    return Drawing(atoms, [(k, k + 1, order) for k in range(1, len(atoms))])


def ring(elements: Iterable[str], order: int = 1) -> Drawing:
    acyclic = chain(elements, order)
    return Drawing(acyclic.atoms, [*acyclic.bonds, (len(acyclic.atoms), 1, order)])


def random_drawing(seed: int, n_atoms: int) -> Drawing:
    """Generate a random acyclic graph with a few added bonds, charges and hydrogens."""
    rng = Random(seed)
    elements = rng.choices([*"CCCCCNNOOSH", "Cl", "Br"], k=n_atoms)
    charges = rng.choices([0] * 12 + [-3, -2, -1, 1, 2, 3], k=n_atoms)
    non_root_atoms = range(2, n_atoms + 1)
    pairs = {(rng.randint(max(1, b - 4), b - 1), b) for b in non_root_atoms}
    pairs = {pair for pair in sorted(pairs) if rng.random() < 0.96}
    pairs |= {(rng.randrange(1, b), b) for b in non_root_atoms if rng.random() < 0.15}
    bonds = [(a, b, rng.choice([1, 1, 1, 2, 3, 4])) for a, b in sorted(pairs)]
    return Drawing(list(zip(elements, charges)), bonds)


def arrow_table(schema: Schema | str, values: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts; missing dict keys become nulls."""
    ddl = schema if isinstance(schema, str) else to_ddl(schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        v if isinstance(v, dict) else dict(zip(arrow_schema.names, v)) for v in values
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark: SparkSession, schema: Schema | str, values: Iterable) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, values))


def records(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "record_id bigint, record_text string", enumerate(texts))


def molecules(spark: SparkSession, drawings: Mapping[str, Drawing]) -> DataFrame:
    """Build a materialised molecule DataFrame by parsing the drawings' SDF records."""
    texts = [drawing.record(name) for name, drawing in drawings.items()]
    current_df = compounds.current_records(
        compounds.parse_records(records(spark, texts))
    )
    return materialise(compounds.as_molecules(compounds.compound_table(current_df)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.selectExpr(*columns or "*").collect()]
    return sorted(collected, key=lambda row: [(cell is not None, cell) for cell in row])


def collect_by_key(df: DataFrame, key: str = "compound_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that it is unique."""
    collected = df.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key
