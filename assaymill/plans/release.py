"""Run release stages in dependency order, reusing artefacts from earlier attempts."""

import logging
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assaymill.concurrency import submit
from assaymill.operators.plugins import PluginRegistry
from assaymill.plans.config import RunConfig
from assaymill.plans.jobs import CLEAN_TABLE
from assaymill.plans.publish import TEMP_FOLDER, publish_run
from assaymill.plans.stages import EXPORTS, STAGES, Stage
from assaymill.schemas import require_known
from assaymill.session import shuffle_cleanup
from assaymill.sources import artefacts

log = logging.getLogger(__name__)

Arguments = dict[str, Any]


def _structure_paths(config: RunConfig) -> dict[str, Arguments]:
    """Return inputs for the compound ingestion stages, based on the release format."""
    input_path = config.input_path
    output_path = config.output_path
    paths: dict[str, Arguments] = {}
    structure_args = {"records_path": input_path("sdf_records")}
    update_args = {}
    if input_path("sdf"):
        structure_args = {"sdf_path": input_path("sdf")}
    for name, argument in (("sdf_files", "files_path"), ("landing", "landing_path")):
        if input_path(name):
            unpack_args = paths.setdefault("unpack_release", {})
            unpack_args |= {argument: input_path(name), "cumulative": config.cumulative}
    if paths and any(structure_args.values()):
        update_args = {"updates_path": output_path("unpack_release")}
    elif paths:
        structure_args = {"records_path": output_path("unpack_release")}
    if config.num_shards:
        paths["shard_sdf"] = structure_args
        structure_args = {"sdf_path": output_path("shard_sdf")}
    return paths | {"sdf_to_compounds": structure_args | update_args}


def _label_paths(config: RunConfig) -> dict[str, Arguments]:
    """Return inputs for the stages that derive labels from release measurements."""
    input_path = config.input_path
    filter_args = {"cumulative": config.cumulative}
    unit_args = {"unit_factors_path": input_path("unit_factors")}
    if input_path("database"):
        source_args = {"database_path": input_path("database")}
    elif input_path("assays") or input_path("targets"):
        tables = ("activities", "assays", "targets")
        source_args = {
            f"{name}_path": input_path(name) for name in tables
        } | filter_args
    else:
        measurement_args = {"measurements_path": input_path("activities")}
        return {"process_assays": measurement_args | unit_args | filter_args}
    measurement_args = {"measurements_path": config.output_path("export_assays")}
    return {
        "export_assays": source_args,
        "process_assays": measurement_args | unit_args,
    }


def _ingest_paths(config: RunConfig) -> dict[str, Arguments]:
    """Return inputs for the stages that ingest and merge the enabled sources."""
    input_path = config.input_path
    output_path = config.output_path
    paths: dict[str, Arguments] = {}
    if input_path("merged_data"):
        return paths
    merge_args: Arguments = {}
    if config.merge_release:
        paths |= _structure_paths(config) | _label_paths(config)
        merge_args["compounds_path"] = output_path("sdf_to_compounds")
        merge_args["labels_path"] = input_path("labels") or output_path(
            "process_assays"
        )
    if config.merge_screen:
        paths["screen_to_compounds"] = {
            "substances_path": input_path("screen_compounds")
        }
        paths["process_screens"] = {"results_path": input_path("screen_results")}
        merge_args["screen_compounds_path"] = output_path("screen_to_compounds")
        merge_args["screen_labels_path"] = output_path("process_screens")
    return paths | {"merge_assays": merge_args}


def _feature_paths(config: RunConfig) -> dict[str, Arguments]:
    """Return inputs for the feature, cleaning and export stages after the merge."""
    merged_path = config.input_path("merged_data") or config.output_path("merge_assays")
    merged_args = {"table_path": merged_path}
    pattern_args = {"patterns_path": config.input_path("key_patterns")}
    mapping_args = {"cluster_mapping_path": config.input_path("cluster_mapping")}
    if config.merge_screen:
        mapping_args["id_mapping_path"] = artefacts.report_path(
            merged_path, "id_mapping"
        )

    def table_args(stage: str) -> Arguments:
        return {"table_path": config.output_path(stage)}

    def clean_table_args(stage: str) -> Arguments:
        return {"table_path": f"{config.output_path(stage)}/{CLEAN_TABLE}"}

    paths = {
        "sparse_features": merged_args,
        "clean_sparse_features": table_args("sparse_features"),
        "export_records_sparse": clean_table_args("clean_sparse_features")
        | mapping_args,
        "semisparse_features_partial": merged_args | pattern_args,
        "semisparse_features": table_args("semisparse_features_partial") | pattern_args,
        "clean_semisparse_features": table_args("semisparse_features"),
        "export_records_semisparse": clean_table_args("clean_semisparse_features")
        | mapping_args,
        "tox_features": merged_args | pattern_args,
        "morgan_features": table_args("tox_features"),
        "export_records_tox_morgan": table_args("morgan_features") | mapping_args,
    }
    if config.user_group:
        feature_kinds = PluginRegistry.named(config.plugins).kinds_in(config.user_group)
        count_features = [
            name for name, kind in feature_kinds.items() if kind == "counts"
        ]
        export_features = [
            f"{name}_clean" if name in count_features else name
            for name in feature_kinds
        ]
        source_args = (
            clean_table_args("clean_user_features")
            if count_features
            else table_args("user_features")
        )
        paths["user_features"] = merged_args | {"group": config.user_group}
        paths["clean_user_features"] = table_args("user_features") | {
            "feature_names": count_features
        }
        paths["export_records_user"] = (
            source_args | mapping_args | {"feature_names": export_features}
        )
    return paths


def _depends_on(arguments: Arguments, artefact: str) -> bool:
    return any(f"{value}/".startswith(f"{artefact}/") for value in arguments.values())


def resolve_stages(config: RunConfig, targets: Sequence[str]) -> dict[str, Arguments]:
    """Map each stage required by ``targets`` to its arguments, in dependency order."""
    paths = _ingest_paths(config) | _feature_paths(config)
    require_known(targets, paths, "stage")
    required_stages: dict[str, Arguments] = {}
    for name in reversed(paths):
        artefact = config.output_path(name)
        if name in targets or any(
            _depends_on(args, artefact) for args in required_stages.values()
        ):
            required_stages[name] = paths[name] | config.options(name)
            missing = [
                key for key, value in required_stages[name].items() if value is None
            ]
            if missing:
                raise ValueError(f"no input is configured for {missing} of {name}")
    if "sparse_features" in required_stages:
        # Reuse this stage's path counts so other stages can skip the graph traversal.
        for arguments in required_stages.values():
            if "patterns_path" in arguments:
                arguments["counted_path"] = config.output_path("sparse_features")
    return dict(reversed(required_stages.items()))


def _reuse_or_build(
    spark: SparkSession,
    config: RunConfig,
    name: str,
    stage: Stage,
    arguments: Arguments,
) -> str:
    output = config.output_path(name)
    if metadata := artefacts.read_completion_marker(spark, output):
        if metadata.get("settings") != stage.settings(arguments):
            raise ValueError(f"{output} has other settings or inputs; use a new run id")
        return "reused"
    temp_dir = f"{config.run_dir}/{TEMP_FOLDER}/{name}"
    for retries_left in reversed(range(config.retries + 1)):
        try:
            stage.run(spark, output, temp_dir, **arguments)
            break
        except Exception:
            if not retries_left:
                raise
            log.warning("%s failed and will be tried again", name, exc_info=True)
            time.sleep(config.retry_delay_seconds)
    return "built"


def run_stages(
    spark: SparkSession,
    config: RunConfig,
    targets: Sequence[str] = EXPORTS,
    stages: Mapping[str, Stage] = STAGES,
) -> dict[str, str]:
    """Build ``targets`` and return each stage's status, ``built`` or ``reused``.

    Independent stages run concurrently. Calling this again resumes an interrupted run.
    Pass ``stages`` to override a stage with a custom job.
    """
    required_stages = resolve_stages(config, targets)

    def run_when_ready(name: str, upstream: list[Future]) -> str:
        for future in upstream:
            future.result()
        status = _reuse_or_build(
            spark, config, name, stages[name], required_stages[name]
        )
        log.info("%s: %s", name, status)
        return status

    futures: dict[str, Future] = {}
    with shuffle_cleanup(spark), ThreadPoolExecutor(len(required_stages)) as pool:
        for name, arguments in required_stages.items():
            upstream = [
                future
                for upstream_name, future in futures.items()
                if _depends_on(arguments, config.output_path(upstream_name))
            ]
            futures[name] = submit(pool, spark, partial(run_when_ready, name, upstream))
    return {name: future.result() for name, future in futures.items()}


def run_release(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Build all training record exports, publish the run and return the manifest."""
    destination = config.results_dir
    run_stages(spark, config, config.exports)
    return publish_run(spark, config.run_id, config.run_dir, destination)
