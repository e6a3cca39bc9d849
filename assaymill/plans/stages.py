"""Release stage definitions, each with a job, preset arguments and an artefact path."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from inspect import Parameter, signature
from typing import Any

from pyspark.sql import SparkSession

from assaymill import scratch
from assaymill.plans import jobs
from assaymill.schemas import require_known
from assaymill.sources import artefacts
from assaymill.sources.artefacts import Metadata

# Arguments that affect execution or physical layout, but not an artefact's contents.
_LAYOUT_ARGUMENTS = ("num_partitions", "num_shards", "counted_path")


@dataclass(frozen=True)
class Stage:
    """A job, its preset arguments and its output path within a run."""

    job: Callable[..., Metadata]
    artefact: str
    presets: Mapping[str, Any] = field(default_factory=dict)

    @property
    def defaults(self) -> dict[str, Any]:
        """The default value of each argument, or ``Parameter.empty`` if required."""
        job_defaults = {
            name: parameter.default
            for name, parameter in signature(self.job).parameters.items()
            if parameter.kind is Parameter.KEYWORD_ONLY
        }
        return job_defaults | dict(self.presets)

    def complete(self, arguments: Mapping[str, Any]) -> dict[str, Any]:
        """Apply defaults, raising an error for unknown or missing arguments."""
        require_known(arguments, self.defaults, "argument")
        resolved = self.defaults | dict(arguments)
        missing = [name for name, value in resolved.items() if value is Parameter.empty]
        if missing:
            raise ValueError(f"missing arguments {missing}")
        return resolved

    def settings(self, arguments: Mapping[str, Any]) -> dict[str, Any]:
        """Return the inputs and arguments that determine the artefact's contents."""
        return {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in self.complete(arguments).items()
            if name not in _LAYOUT_ARGUMENTS
        }

    def run(
        self, spark: SparkSession, output: str, temp_dir: str | None = None, **arguments
    ) -> Metadata:
        """Run this stage alone, committing ``output`` only once it is complete."""
        settings = {"settings": self.settings(arguments)}

        def write(staging_path: str) -> Metadata:
            with scratch.temporary(spark, temp_dir):
                return (
                    self.job(spark, staging_path, **self.complete(arguments)) | settings
                )

        return artefacts.build(spark, output, write, drafts=temp_dir)


def _feature_stage(artefact: str, group: str) -> Stage:
    return Stage(jobs.compute_features, artefact, {"group": group})


def _clean(artefact: str, *features: str) -> Stage:
    return Stage(jobs.clean_features, artefact, {"feature_names": list(features)})


def _export_stage(artefact: str, *features: str) -> Stage:
    return Stage(jobs.export_records, artefact, {"feature_names": list(features)})


STAGES = {
    "unpack_release": Stage(
        jobs.unpack_release, "chembl/data/chembl_{release}/records.parquet"
    ),
    "shard_sdf": Stage(jobs.shard_sdf, "chembl/data/sdf_shards"),
    "sdf_to_compounds": Stage(jobs.sdf_to_compounds, "chembl/compounds.parquet"),
    "export_assays": Stage(jobs.export_assays, "chembl/assays.parquet"),
    "process_assays": Stage(jobs.process_assays, "chembl/assays_processed.parquet"),
    "screen_to_compounds": Stage(jobs.screen_to_compounds, "screen/compounds.parquet"),
    "process_screens": Stage(jobs.process_screens, "screen/labels.parquet"),
    "merge_assays": Stage(jobs.merge_assays, "merged_data.parquet"),
    "semisparse_features_partial": _feature_stage(
        "features_semisparse_partial.parquet", "semisparse_partial"
    ),
    "semisparse_features": _feature_stage("features_semisparse.parquet", "semisparse"),
    "sparse_features": _feature_stage("features_sparse.parquet", "sparse"),
    "tox_features": _feature_stage("features_tox_morgan_partial.parquet", "tox"),
    "morgan_features": _feature_stage("features_tox_morgan.parquet", "morgan"),
    "clean_semisparse_features": _clean("features_semisparse_clean", "CATS2D", "SHED"),
    "clean_sparse_features": _clean("features_sparse_clean", "DFS8", "ECFC4", "ECFC6"),
    "export_records_semisparse": _export_stage(
        "records_semisparse",
        "CATS2D_clean",
        "SHED_clean",
        "PubChem",
        "maccs_fp",
        "rdkit_fp",
    ),
    "export_records_sparse": _export_stage(
        "records_sparse", "ECFC4_clean", "ECFC6_clean", "DFS8_clean"
    ),
    "export_records_tox_morgan": _export_stage(
        "records_tox_morgan", "morgan_fp", "tox_fp"
    ),
    "user_features": Stage(jobs.compute_user_features, "features_user.parquet"),
    "clean_user_features": _clean("features_user_clean"),
    "export_records_user": _export_stage("records_user"),
}

# Export stages for the built-in feature groups.
EXPORTS = (
    "export_records_semisparse",
    "export_records_sparse",
    "export_records_tox_morgan",
)
