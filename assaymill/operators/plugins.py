"""Compute user-defined, per-molecule Python features for all compounds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pkgutil import resolve_name
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, create_map, expr, lit, map_filter
from pyspark.sql.pandas.types import from_arrow_type

from assaymill.functions.arrays import collect_sorted_map
from assaymill.operators.features import FEATURE_GROUPS, FEATURES
from assaymill.schemas import BITS, require_known

# Maps each feature kind to its Arrow type and a converter for the plugin's result.
KINDS = {
    "number": (pa.float64(), float),
    "bits": (pa.list_(pa.int32()), lambda bits: sorted(set(map(int, bits)))),
    "counts": (pa.map_(pa.string(), pa.float64()), lambda c: sorted(c.items())),
}


@dataclass(frozen=True)
class Molecule:
    """A compound's heavy atoms, stored as parallel lists.

    ``neighbours`` holds atom indexes and ``orders`` the corresponding bond orders.
    ``mol_block`` is the structure as text, for use with a chemistry toolkit.
    """

    compound_id: str
    mol_block: str
    elements: list[str]
    charges: list[int]
    neighbours: list[list[int]]
    orders: list[list[int]]


class Plugin(NamedTuple):
    function: Callable[[Molecule], Any]
    kind: str
    group: str | None

    @property
    def outcome(self) -> pa.StructType:
        return pa.struct({"value": KINDS[self.kind][0], "error": pa.string()})

    def attempt(self, molecule: Molecule) -> dict:
        """Return the feature ``value``, or an ``error`` if the call or conversion fails."""
        column_type, convert = KINDS[self.kind]
        try:
            value = pa.scalar(convert(self.function(molecule)), column_type)
            return {"value": value.as_py()}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}


@dataclass
class PluginRegistry:
    """User-defined features by name, referenced in configs as ``package.module:NAME``."""

    plugins: dict[str, Plugin] = field(default_factory=dict)

    @staticmethod
    def named(name: str) -> "PluginRegistry":
        """Import a registry by its qualified name."""
        registry = resolve_name(name)
        if not isinstance(registry, PluginRegistry):
            raise ValueError(f"{name} is no PluginRegistry")
        return registry

    def register(
        self,
        name: str,
        function: Callable[[Molecule], Any],
        kind: str = "number",
        group: str | None = None,
    ) -> None:
        """Register a feature under a name not used by a built-in or registered feature.

        Depending on ``kind``, the function returns a number, the indexes of its set
        bits, or a mapping from string to count.
        """
        require_known([kind], KINDS, "kind of feature")
        if name in FEATURES or name in self.plugins:
            raise ValueError(f"there already is a feature named {name}")
        if group in FEATURE_GROUPS:
            raise ValueError(f"{group} is a built-in feature group")
        self.plugins[name] = Plugin(function, kind, group)

    def kinds_in(self, group: str) -> dict[str, str]:
        """Return a mapping from feature name to kind for the given group."""
        groups = {plugin.group for plugin in self.plugins.values()} - {None}
        require_known([group], groups, "feature group")
        return {name: p.kind for name, p in self.plugins.items() if p.group == group}

    def _outcomes(self, names: Sequence[str]) -> Column:
        require_known(names, self.plugins, "feature")
        selected = {name: self.plugins[name] for name in names}
        result_type = pa.struct(
            {name: plugin.outcome for name, plugin in selected.items()}
        )

        @arrow_udf(from_arrow_type(result_type))
        def run_plugins(batch: pa.Array) -> pa.Array:
            molecules = (Molecule(**row.as_py()) for row in batch)
            results = [
                {n: p.attempt(m) for n, p in selected.items()} for m in molecules
            ]
            return pa.array(results, result_type)

        return run_plugins(
            expr("""struct(compound_id, mol_block, graph.element AS elements,
                graph.charge AS charges, graph.neighbours, graph.orders)""")
        )

    def compute(self, molecules: DataFrame, names: Sequence[str]) -> DataFrame:
        """Return one row per compound and numeric feature, with an ``error`` on failure."""
        results = molecules.select("compound_id", self._outcomes(names).alias("all"))
        return (
            results.select("compound_id", "all.*")
            .unpivot("compound_id", None, "feature", "outcome")
            .selectExpr(
                "compound_id",
                "feature",
                "outcome.value AS feature_value",
                "outcome.error IS NOT NULL AS failed",
                "outcome.error",
            )
        )

    def add_group(self, molecules: DataFrame, group: str) -> DataFrame:
        """Add a group's feature columns (null on failure) and an ``errors`` map."""
        kinds = self.kinds_in(group)
        if conflicts := set(molecules.columns) & {*kinds, "errors"}:
            raise ValueError(f"the table already has the columns {sorted(conflicts)}")
        results = self._outcomes(list(kinds))
        feature_cols = [
            results[name]["value"].alias(name, metadata=BITS if kind == "bits" else {})
            for name, kind in kinds.items()
        ]
        errors = create_map(*[c for n in kinds for c in (lit(n), results[n]["error"])])
        failures = map_filter(errors, lambda _, error: error.isNotNull())
        return molecules.select("*", *feature_cols, failures.alias("errors"))


def with_plugin_values(df: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Add successful plugin results as a name-to-value map for cleaning and export."""
    value_map = collect_sorted_map("feature", "feature_value", ~col("failed")).alias(
        output_col
    )
    per_compound = results.groupBy("compound_id").agg(value_map)
    return df.join(per_compound.hint("merge"), "compound_id", "left")
