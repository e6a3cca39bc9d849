"""Streaming tests for late, duplicate and revised input and batch failure recovery."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.errors import StreamingQueryException

from assaymill import cli, schemas
from assaymill.streaming import jobs
from assaymill.streaming.replay import read_folder
from tests.brute_force import Graph
from tests.builders import chain, rows, table

SUNDAY = datetime(2017, 1, 8, 23)
MONDAY = datetime(2017, 1, 9)


def process_batches(job, *batches):
    """Append each batch to the input directory and run the job from its checkpoint."""
    input_dir = f"{job.folder}/inbox"
    schema = job.input_schema
    for batch in batches:
        table(job.spark, schema, batch).write.parquet(input_dir, mode="append")
        job.start(read_folder(job.spark, input_dir, schema)).awaitTermination()


def process_batch_and_fail_before_commit(job, batch):
    """Fail after writing a batch but before Spark commits it, forcing a replay."""
    original_store = type(job).store

    def store_and_fail(*args):
        original_store(*args)
        raise OSError("lost the connection")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(job), "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="lost the connection"):
            process_batches(job, batch)


def test_late_conflicting_measurement_retracts_label(spark, tmp_path):
    def make_activity(name, comment, timestamp):
        fields = {
            "compound_id": name,
            "activity_comment": comment,
            "measured_at": timestamp,
        }
        return fields | {"assay_id": "A"}

    units_df = table(spark, schemas.UNIT_FACTORS, [("nM", 1.0)])
    job = jobs.LabelConsensus(spark, str(tmp_path), units_df)
    first_batch = [
        make_activity("a", "active", MONDAY),
        make_activity("b", "active", None),
    ]
    process_batch_and_fail_before_commit(job, first_batch)
    assert rows(job.result(), "compound_id", "label") == [("a", 1), ("b", 1)]
    late_batch = [
        make_activity("a", "inactive", SUNDAY),
        make_activity("b", "unclear", MONDAY),
    ]
    input_dir = f"{tmp_path}/inbox"
    units_path = f"{tmp_path}/units"
    table(spark, job.input_schema, late_batch).write.parquet(input_dir, mode="append")
    units_df.write.parquet(units_path)
    path_args = ["--input", input_dir, "--output", job.folder]
    cli.main(["stream", "labels", *path_args, "--unit-factors-path", units_path])
    assert rows(job.result()) == [
        ("a", "A", 1, 1, True, None, MONDAY),
        ("b", "A", 1, 0, False, 1, None),
    ]


RESULT_BATCHES = [
    [(1, 10, 5, 7, " ACTIVE ", 80.0, SUNDAY), (2, 10, 5, 8, "Unclear", nan, MONDAY)],
    [
        (1, 10, 5, 7, " ACTIVE ", 80.0, SUNDAY),
        (2, 10, 5, 8, "Unclear", nan, MONDAY),
        (3, 10, 5, 7, "Active", 1.0, None),
        (4, 11, 5, None, "Active", inf, SUNDAY),
        (5, 11, 5, None, "inactive", 20.0, SUNDAY),
    ],
]


def test_screen_labels_use_latest_outcome_and_ignore_duplicates(spark, tmp_path):
    job = jobs.ScreenLabels(spark, str(tmp_path))
    process_batches(job, *RESULT_BATCHES)
    assert rows(job.result()) == [(10, 5, 3, 2, 8, None), (11, 5, 2, 5, None, -1)]


def test_late_results_are_aggregated_by_event_time_week(spark, tmp_path):
    job = jobs.WeeklyHitRates(spark, str(tmp_path))
    input_dir = f"{tmp_path}/inbox"
    for batch in RESULT_BATCHES:
        table(spark, job.input_schema, batch).write.parquet(input_dir, mode="append")
        path_args = ["--input", input_dir, "--output", job.folder]
        cli.main(["stream", "weekly_hit_rates", *path_args])
    assert rows(job.result()) == [
        (5, date(2017, 1, 2), 3, 2, 2 / 3, 50.0),
        (5, date(2017, 1, 9), 1, 0, 0.0, None),
    ]


def test_new_revision_retracts_feature_codes_of_superseded_record(spark, tmp_path):
    old = chain("CCS")
    new = chain("CCN")
    other = chain("CCO")
    job = jobs.FeatureSupport(spark, str(tmp_path))
    first_batch = [old.record("a", revision=1), other.record("b"), None]
    process_batches(job, enumerate(first_batch))
    process_batch_and_fail_before_commit(job, [(3, new.record("a", revision=2))])
    process_batches(job, enumerate(first_batch))
    a = Graph(new).code_counts(2)
    b = Graph(other).code_counts(2)
    expected = [(code, (code in a) + (code in b), n) for code, n in (a + b).items()]
    assert rows(job.result()) == sorted(expected)


def test_ingest_ignores_stale_revisions_and_quarantines_invalid_input(spark, tmp_path):
    # The files are synthetic; one record and one file are intentionally corrupt.
    newer = chain("CN").record("a", revision=2).encode()
    stale = f"{chain('CCS').record('a', revision=1)}$$$$\nbroken\n".encode()
    job = jobs.CompoundIngest(spark, str(tmp_path))
    first_batch = [(1, 25, "a.sdf", newer), (2, 25, "x.sdf.gz", b"")]
    process_batch_and_fail_before_commit(job, first_batch)
    process_batches(job, [(3, 26, "b.sdf", stale), (4, 26, "a.sdf", newer)])
    actual = rows(job.result(), "compound_id", "revision", "n_atoms", "n_files")
    assert actual == [("a", 2, 2, 2)]
    for kind, expected in (("files", (2, "unreadable")), ("records", (3, "header"))):
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{kind}")
        assert rows(quarantined_df, "file_id", "status") == [expected]
