"""Tests for unpacking, reading and sharding structure files."""

import gzip
from collections import Counter
from functools import partial

import pytest

from assaymill.plans import jobs
from assaymill.plans.stages import STAGES
from assaymill.schemas import SDF_FILES
from assaymill.sources import deliveries, sdf
from assaymill.sources.artefacts import report_path
from assaymill.sources.structure_files import read_structure_files
from tests import brute_force
from tests.builders import chain, records, rows, table

RECORD_TEXTS = [
    chain("C" * n).record(f"CMP{n}", note="größe $$$$") for n in range(1, 41)
]
PLAIN_SDF = "".join(f"{text}$$$$\n" for text in RECORD_TEXTS).encode()

# The files are synthetic, and some are intentionally corrupt.
FILES = {
    "plain.sdf": PLAIN_SDF,
    "crlf.sdf": PLAIN_SDF.replace(b"\n", b"\r\n"),
    "unclosed.sdf": PLAIN_SDF.removesuffix(b"\n\n$$$$\n"),
    "gaps.sdf": b"$$$$\n \t\n$$$$\r\n$$$$$\n$$$$x\n$$$$",
    "empty.sdf": b"",
    "one.sdf.gz": gzip.compress(PLAIN_SDF),
    "two.sdf.gz": gzip.compress(PLAIN_SDF[:999]) + gzip.compress(PLAIN_SDF[999:]),
    "cut.sdf.gz": gzip.compress(PLAIN_SDF)[:-1],
    "trailing.sdf.gz": gzip.compress(PLAIN_SDF) + b"rest",
    "empty.sdf.gz": b"",
    "unpacked.sdf.gz": PLAIN_SDF,
    "latin.sdf": PLAIN_SDF + b"gr\xf6\xdfe",
    "capitals.SDF": PLAIN_SDF,
    "notes.txt": b"\xff",
}
DECOMPRESSED_FILES = {
    path: brute_force.unpack(path, data) for path, data in FILES.items()
}


@pytest.mark.parametrize("part_bytes", [700, deliveries.PART_BYTES])
def test_unpacking_is_independent_of_part_size(spark, part_bytes):
    input_rows = [(n, 25, *file) for n, file in enumerate(FILES.items())]
    parts_df = deliveries.unpack(table(spark, SDF_FILES, input_rows), part_bytes)
    report_df = deliveries.file_report(parts_df)
    assert rows(report_df, "file_path", "status", "n_bytes", "n_records") == sorted(
        (path, status, n_bytes, len(texts) if status == "ok" else None)
        for path, (status, n_bytes, texts) in DECOMPRESSED_FILES.items()
    )
    assert parts_df.selectExpr("max(length(text))").first()[0] < 2 * part_bytes + 3_000


def test_unpacks_landing_directory_and_quarantines_corrupt_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for path, data in FILES.items():
        (tmp_path / "landing" / path).write_bytes(data)
    output = str(tmp_path / "records")
    STAGES["unpack_release"].run(spark, output, landing_path=str(tmp_path / "landing"))
    assert rows(spark.read.parquet(output), "record_text") == sorted(
        (text,) for _, _, texts in DECOMPRESSED_FILES.values() for text in texts
    )
    quarantined_df = spark.read.parquet(report_path(output, "quarantined"))
    names = {row.file_path.rsplit("/")[-1] for row in quarantined_df.collect()}
    assert names == {"cut.sdf.gz", "trailing.sdf.gz", "unpacked.sdf.gz", "latin.sdf"}


def test_uncompressed_lf_and_crlf_files_are_split_across_partitions(spark, tmp_path):
    names = ["plain.sdf", "crlf.sdf", "two.sdf.gz"]
    for name in names:
        (tmp_path / name).write_bytes(FILES[name])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5_000)
    records_df, _ = read_structure_files(session, str(tmp_path))
    actual = rows(records_df, "file_name", "record_text", "spark_partition_id()")
    for name in names:
        texts, partition_ids = zip(*(row[1:] for row in actual if row[0] == name))
        assert sorted(text.replace("\r\n", "\n") for text in texts) == sorted(
            RECORD_TEXTS
        )
        assert name.endswith(".gz") or len(set(partition_ids)) > 5


def test_sharding_quarantines_files_with_invalid_gzip_or_utf8(spark, tmp_path):
    corrupt_files = ["cut.sdf.gz", "latin.sdf", "trailing.sdf.gz"]
    input_dir = tmp_path / "a release"
    input_dir.mkdir()
    for name in ["one.sdf.gz", "empty.sdf", *corrupt_files]:
        (input_dir / name).write_bytes(FILES[name])
    output = str(tmp_path / "shards")
    metadata = STAGES["shard_sdf"].run(
        spark, output, sdf_path=str(input_dir), num_shards=2
    )
    assert metadata["n_rows"] == len(RECORD_TEXTS)
    quarantined_df = spark.read.parquet(report_path(output, "quarantined_files"))
    assert [path.rsplit("/")[-1] for path, _ in rows(quarantined_df)] == corrupt_files


def test_single_large_file_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        deliveries, "unpack", partial(deliveries.unpack, part_bytes=700)
    )
    source = str(tmp_path / "files")
    output = str(tmp_path / "records")
    files_df = table(spark, SDF_FILES, [(1, 25, "one.sdf.gz", FILES["one.sdf.gz"])])
    files_df.write.parquet(source)
    STAGES["unpack_release"].run(spark, output, files_path=source)
    rows_per_file = Counter(rows(spark.read.parquet(output), "input_file_name()"))
    assert rows_per_file.total() == len(RECORD_TEXTS) > 3 * max(rows_per_file.values())


@pytest.mark.parametrize("file_bytes", [500, 1 << 30])
def test_sharding_is_balanced_and_lossless(spark, tmp_path, monkeypatch, file_bytes):
    monkeypatch.setattr(jobs, "_SHARD_FILE_BYTES", file_bytes)
    edge_cases = [
        "\N{ZERO WIDTH NO-BREAK SPACE}title\n",
        "\nno title\n$$$$x\n",
        "a\r\nb\r\n",
    ]
    texts = RECORD_TEXTS + edge_cases * 40
    source = str(tmp_path / "records")
    output = str(tmp_path / "shards")
    input_df = records(spark, [*texts, None, " \n", "a\n$$$$\r\nb\n"])
    input_df.coalesce(1).write.parquet(source)
    metadata = STAGES["shard_sdf"].run(spark, output, records_path=source, num_shards=5)
    shards, actual_texts = zip(*rows(sdf.read_shards(spark, output, 5)))
    assert Counter(actual_texts) == Counter(texts)
    assert set(shards) == set(range(5))
    assert max(Counter(shards).values()) <= len(texts) / 5 + 5
    assert (metadata["n_rows"], metadata["n_quarantined"]) == (len(texts), 3)


def test_release_without_records_produces_empty_shards(spark, tmp_path):
    source = str(tmp_path / "records")
    output = str(tmp_path / "shards")
    records(spark, [None]).write.parquet(source)
    assert STAGES["shard_sdf"].run(spark, output, records_path=source)["n_rows"] == 0
    assert sdf.read_sdf(spark, output).isEmpty()
