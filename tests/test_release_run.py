"""End-to-end CLI tests on a small release, from input files to published records."""

import gzip
import json
import sqlite3
from contextlib import closing
from dataclasses import replace
from functools import wraps
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assaymill import cli, schemas
from assaymill.plans.config import RunConfig
from assaymill.plans.release import resolve_stages
from assaymill.plans.stages import EXPORTS, STAGES
from assaymill.sources.artefacts import read_completion_marker, report_path
from tests.brute_force import Graph, fold_codes
from tests.builders import arrow_table, chain, random_drawing

MOLECULES = {f"C{n}": random_drawing(n, 6 + n) for n in range(12)} | {"H2": chain("HH")}
# Two compounds are never exported: C0 has no label and C1 has no cluster.
LABELS = {name: (-1) ** n for n, name in enumerate(MOLECULES) if name != "C0"}
CLUSTERS = {name: n for n, name in enumerate(MOLECULES) if name != "C1"}


def write_database(path: Path) -> None:
    activities = [
        (n, n, 3, "Ki", "=", 10 if label == 1 else 1e5, "nM", None)
        for n, label in enumerate([*LABELS.values(), 1])
    ]
    tables = {
        "activities": activities,
        "molecule_dictionary": list(enumerate(LABELS)),
        "assays": [(3, "A1", 7, "B", 9)],
        "target_dictionary": [(7, "rat")],
    }
    with closing(sqlite3.connect(path)) as conn, conn:
        for name, columns in schemas.PUBLISHED_TABLES.items():
            conn.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            placeholders = ", ".join("?" * len(columns))
            conn.executemany(
                f"INSERT INTO {name} VALUES ({placeholders})", tables[name]
            )


def get_modification_times(directory: str) -> dict[Path, int]:
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def test_only_assays_can_be_exported(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown export type"):
        STAGES["export_assays"].run(spark, f"{tmp_path}/flat", export_type="targets")


def make_flaky_stages(name: str, n_failures: int) -> dict:
    """Return stages where ``name`` fails ``n_failures`` times after writing output."""
    remaining_failures = iter(range(n_failures, -1, -1))

    @wraps(STAGES[name].job)
    def flaky_job(spark, output, **kwargs):
        metadata = STAGES[name].job(spark, output, **kwargs)
        if next(remaining_failures):
            raise OSError("lost the storage")
        return metadata

    return STAGES | {name: replace(STAGES[name], job=flaky_job)}


def test_query_runs_from_cli(spark, data_dir, tmp_path, capsys):
    path_args = ["--data-dir", data_dir, "--output", str(tmp_path)]
    cli.main(["query", "source_integrity", *path_args])
    report = json.loads(capsys.readouterr().out)
    assert spark.read.parquet(report["result"]).count() == report["n_rows"] == 6


def test_example_config_is_complete():
    text = (Path(__file__).parent.parent / "examples" / "run.json").read_text()
    assert set(EXPORTS) < set(resolve_stages(RunConfig.from_json(text), EXPORTS))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"run_id": "../elsewhere"}, "run_id"),
        ({"num_partitions": 0}, "num_partitions"),
        ({"release": "25"}, "release"),
        ({"merge_release": False}, "no source"),
        ({"user_group": "shape"}, "go together"),
        ({"results_root": "/runs/"}, "must differ"),
        ({"partitions": 8}, "unknown setting"),
        ({"inputs": {"sdf": "/a", "landing": "/b"}}, "only one"),
        ({"stages": {"train": {}}}, "unknown stage"),
        ({"stages": {"shard_sdf": {"shards": 3}}}, "unknown argument"),
    ],
)
def test_rejects_invalid_config(change, complaint):
    valid_config = {"run_id": "run", "run_root": "/runs", "inputs": {}}
    with pytest.raises(ValueError, match=complaint):
        RunConfig.from_json(json.dumps(valid_config | change))
