"""Run a release, a single stage, a streaming job or a predefined query."""

import json
import logging
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from inspect import Parameter, getdoc, signature

from pyspark.sql import SparkSession

from assaymill.plans.config import RunConfig
from assaymill.plans.publish import publish_run
from assaymill.plans.release import run_release, run_stages
from assaymill.plans.stages import STAGES
from assaymill.queries.catalogue import discover_queries
from assaymill.session import build_session
from assaymill.sources import artefacts, files
from assaymill.sources.keyed_table import N_BUCKETS
from assaymill.sources.partitioning import AUTO
from assaymill.sources.tables import read_table
from assaymill.streaming.jobs import STREAMING_JOBS, LabelConsensus
from assaymill.streaming.replay import read_folder


def _get_docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]


def _load_config(spark: SparkSession, given: Namespace) -> RunConfig:
    config = RunConfig.from_json(files.read_text(spark, given.config))
    return replace(config, run_id=given.run_id) if given.run_id else config


def _handle_run(spark: SparkSession, given: Namespace) -> object:
    """Start or resume a run and publish it, unless specific stages are requested."""
    config = _load_config(spark, given)
    if given.until:
        return run_stages(spark, config, given.until)
    return [row.asDict() for row in run_release(spark, config).collect()]


def _handle_publish(spark: SparkSession, given: Namespace) -> object:
    """Copy a run's completed outputs to the results root."""
    config = _load_config(spark, given)
    manifest = publish_run(spark, config.run_id, config.run_dir, config.results_dir)
    return [row.asDict() for row in manifest.collect()]


def _handle_stage(spark: SparkSession, given: Namespace) -> object:
    """Run a single stage with the given input and output paths."""
    stage = STAGES[given.stage]
    arguments = {name: v for name, v in vars(given).items() if name in stage.defaults}
    metadata = stage.run(spark, given.output, given.temp_dir, **arguments)
    return {name: value for name, value in metadata.items() if name != "schema"}


def _handle_query(spark: SparkSession, given: Namespace) -> object:
    """Run a query and write its result and artefacts to the output directory."""
    query = discover_queries()[given.query]
    accepts_output_dir = "output_dir" in signature(query).parameters
    options = {"output_dir": given.output} if accepts_output_dir else {}
    path = f"{given.output}/result.parquet"
    artefacts.save_table(query(spark, given.data_dir, **options), path)
    return {
        "result": path,
        "n_rows": artefacts.read_completion_marker(spark, path)["n_rows"],
    }


def _handle_stream(spark: SparkSession, given: Namespace) -> object:
    """Incrementally update a table from Parquet files arriving in a directory."""
    side_inputs = [read_table(spark, path) for path in given.side_inputs]
    job = STREAMING_JOBS[given.job](
        spark, given.output, *side_inputs, n_buckets=given.n_buckets
    )
    trigger = {"processingTime": f"{given.every} seconds"} if given.every else {}
    stream_df = read_folder(spark, given.input, job.input_schema)
    job.start(stream_df, **trigger).awaitTermination()
    return {"table": job.table.path, "n_versions": len(job.table.versions())}


def _add_option(parser: ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a stage argument, inferring its type from the default."""
    match default:
        case bool():
            kwargs = {"action": BooleanOptionalAction}
        case int() if name == "num_partitions":
            kwargs = {"type": lambda text: text if text == AUTO else int(text)}
        case int() | float():
            kwargs = {"type": type(default)}
        case list():
            kwargs = {"nargs": "+", "required": not default}
        case _:
            kwargs = {"required": default is Parameter.empty}
    help_text = None if default in (None, Parameter.empty) else f"default: {default}"
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=SUPPRESS, help=help_text, **kwargs)


def build_parser() -> ArgumentParser:
    """Build the CLI parser, with a subcommand per stage, streaming job and query."""
    parser = ArgumentParser("assaymill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        command_parser = commands.add_parser(name, help=_get_docstring_summary(handler))
        command_parser.set_defaults(action=handler)
        return command_parser

    run_parser = add_command("run", _handle_run)
    run_parser.add_argument("--until", nargs="+", choices=STAGES, metavar="STAGE")
    for subparser in (run_parser, add_command("publish", _handle_publish)):
        subparser.add_argument("config", help="path of the JSON configuration")
        subparser.add_argument("--run-id", help="replaces the configured run id")

    kwargs = {"required": True, "metavar": "NAME"}
    stages = add_command("stage", _handle_stage).add_subparsers(dest="stage", **kwargs)
    for name, stage in STAGES.items():
        options = stages.add_parser(name, help=_get_docstring_summary(stage.job))
        options.add_argument("--output", required=True, help="must not exist yet")
        options.add_argument("--temp-dir", help="on the same file system as the output")
        for argument, default in stage.defaults.items():
            _add_option(options, argument, default)

    streams = add_command("stream", _handle_stream).add_subparsers(dest="job", **kwargs)
    for name, job in STREAMING_JOBS.items():
        options = streams.add_parser(name, help=_get_docstring_summary(job))
        options.add_argument("--input", required=True)
        options.add_argument("--output", required=True, help="checkpoint and tables")
        options.add_argument("--every", type=int, help="poll so many seconds apart")
        options.add_argument(
            "--n-buckets", type=int, default=N_BUCKETS, help="of a new table"
        )
        options.set_defaults(side_inputs=[])
        if job is LabelConsensus:
            path_opts = {"nargs": 1, "required": True, "metavar": "PATH"}
            options.add_argument("--unit-factors-path", dest="side_inputs", **path_opts)

    queries = add_command("query", _handle_query).add_subparsers(dest="query", **kwargs)
    for name, query in discover_queries().items():
        options = queries.add_parser(name, help=_get_docstring_summary(query))
        options.add_argument("--data-dir", required=True, help="the source tables")
        options.add_argument("--output", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("assaymill").setLevel(logging.INFO)
    print(json.dumps(args.action(build_session(), args), indent=2))
