"""Tests for TFRecord checksums, Example messages, framing and the data source."""

from functools import partial
from io import BytesIO

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException

from assaymill.sources import tfrecord
from assaymill.sources.artefacts import write_and_count
from assaymill.sources.tfrecord import checksum, example, framing
from tests.builders import arrow_table, rows, table

SCHEMA = {
    "name": "string",
    "fold": "int",
    "ids": "array<bigint>",
    "amounts": "array<float>",
    "tags": "array<string>",
}
EXAMPLES = st.tuples(
    st.none() | st.text(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.none() | st.lists(st.floats(width=32, allow_nan=False)),
    st.none() | st.lists(st.text()),
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def binary(payloads):
    return pa.array(payloads, pa.large_binary())


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 * (crc & 1))
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_published_test_vectors():
    actual = checksum.crc32c(binary([b"123456789", bytes(32), b"\xff" * 32, b""]))
    assert actual.tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0]


@deterministic_settings
@given(st.lists(st.builds(bytes.__mul__, st.binary(), st.integers(0, 70)), max_size=5))
def test_crc32c_matches_bitwise_reference(payloads):
    expected = [bitwise_crc32c(payload) for payload in payloads]
    assert checksum.crc32c(binary(payloads)).tolist() == expected


def test_frame_matches_standard_tfrecord_layout():
    def masked_crc(data):
        crc = bitwise_crc32c(data)
        return (((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32).to_bytes(4, "little")

    length = (3).to_bytes(8, "little")
    expected = length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    assert framing.encode_frames(binary([b"abc"])).to_pybytes() == expected


@deterministic_settings
@given(values=st.lists(EXAMPLES, min_size=1, max_size=5))
def test_example_encode_decode_round_trip(spark, values):
    (batch,) = arrow_table(SCHEMA, values).to_batches()
    columns = example.decode(example.encode(batch).to_pylist(), list(batch.schema))
    assert list(zip(*(column.to_pylist() for column in columns))) == values


def build_example_class():
    """Build the ``Example`` message class using the protobuf library."""
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, message_factory

    field = descriptor_pb2.FieldDescriptorProto
    file = descriptor_pb2.FileDescriptorProto(name="example.proto", syntax="proto3")
    feature = file.message_type.add(name="Feature")
    kinds = {
        "Bytes": field.TYPE_BYTES,
        "Float": field.TYPE_FLOAT,
        "Int": field.TYPE_INT64,
    }
    repeated = {"number": 1, "label": field.LABEL_REPEATED}
    for number, (name, kind) in enumerate(kinds.items(), 1):
        file.message_type.add(name=name).field.add(name="value", type=kind, **repeated)
        feature.field.add(name=name.lower(), number=number, type_name=name)
    entry = file.message_type.add(name="Entry")
    entry.field.add(name="key", number=1, type=field.TYPE_STRING)
    entry.field.add(name="value", number=2, type_name="Feature")
    features = file.message_type.add(name="Features")
    features.field.add(name="feature", type_name="Entry", **repeated)
    example_type = file.message_type.add(name="Example")
    example_type.field.add(name="features", number=1, type_name="Features")
    return message_factory.GetMessages([file])["Example"]


def test_examples_are_compatible_with_protobuf_library(spark):
    input_rows = [("µ", -2, [0, 300, -(2**63)], [0.5, -1.0], [])]
    (batch,) = arrow_table(SCHEMA, input_rows).to_batches()
    message = build_example_class().FromString(example.encode(batch)[0].as_py())
    actual = {
        entry.key: (kind.name, list(values.value))
        for entry in message.features.feature
        for kind, values in entry.value.ListFields()
    }
    assert actual == {
        "name": ("bytes", ["µ".encode()]),
        "fold": ("int", [-2]),
        "ids": ("int", [0, 300, -(2**63)]),
        "amounts": ("float", [0.5, -1.0]),
        "tags": ("bytes", []),
    }
    columns = example.decode([message.SerializeToString()], list(batch.schema))
    assert [tuple(column[0].as_py() for column in columns)] == input_rows


def test_single_byte_corruption_affects_only_its_own_record():
    payloads = [b"first", b"second", b"third"]
    encoded = framing.encode_frames(binary(payloads)).to_pybytes()
    record_idx_by_byte = [
        n for n, payload in enumerate(payloads) for _ in range(len(payload) + 16)
    ]
    for offset, record_idx in enumerate(record_idx_by_byte):
        # Intentionally invert one byte of the synthetic file.
        corrupted = bytearray(encoded)
        corrupted[offset] ^= 0xFF
        batches = framing.read_frames(BytesIO(corrupted), batch_bytes=30)
        frames = [frame for batch in batches for frame in batch]
        valid_payloads = [frame.payload for frame in frames if not frame.damage]
        assert valid_payloads == payloads[:record_idx] + payloads[record_idx + 1 :]
        assert [f.offset for f in frames if f.damage] == [
            record_idx_by_byte.index(record_idx)
        ]


def test_write_partitioned_by_fold_round_trips(spark, tmp_path):
    input_rows = [
        (f"C{n:03}", n % 3, list(range(n % 5)), [n / 4], []) for n in range(200)
    ]
    path = tmp_path / "with space"
    tfrecord.write_tfrecords(table(spark, SCHEMA, input_rows), str(path), "fold")
    names = sorted(entry.name for entry in path.iterdir())
    assert names == ["_SUCCESS", "fold=0", "fold=1", "fold=2"]
    assert rows(tfrecord.read_tfrecords(spark, str(path), SCHEMA)) == input_rows
    fold_df = tfrecord.read_tfrecords(spark, f"{path}/fold=1", {"name": "string"})
    assert rows(fold_df) == [row[:1] for row in input_rows[1::3]]


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    input_df = spark.range(100_000, numPartitions=2)
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    write = partial(tfrecord.write_tfrecords, path=str(tmp_path), file_bytes=100_000)
    assert write_and_count(flaky_df, write) == 100_000
    result_df = tfrecord.read_tfrecords(spark, str(tmp_path), {"id": "bigint"})
    assert rows(result_df, "count(*)", "count(DISTINCT id)") == [(100_000, 100_000)]
    assert len(list(tmp_path.glob("*.tfrecord"))) > 2


def test_failed_write_leaves_no_records_or_success_marker(spark, tmp_path):
    fold_expr = "int(nullif(id, 99)) % 2 AS fold"
    with pytest.raises(PySparkException, match="holds nulls"):
        df = spark.range(100, numPartitions=4).selectExpr("id", fold_expr)
        tfrecord.write_tfrecords(df, str(tmp_path), "fold")
    assert all(entry.name.startswith("_temporary") for entry in tmp_path.iterdir())


def test_corrupt_records_fail_read_unless_quarantined(spark, tmp_path):
    batch = pa.record_batch({"name": ["a", "b", "c", "d"]})
    # Corrupt one byte of the synthetic file and truncate it.
    data = bytearray(framing.encode_frames(example.encode(batch)))
    frame_size = len(data) // 4
    data[frame_size + 14] ^= 1
    input_dir = tmp_path / "records"
    quarantine_dir = str(tmp_path / "quarantine")
    input_dir.mkdir()
    (input_dir / "damaged.tfrecord").write_bytes(data[:-2])
    (input_dir / "empty.tfrecord").touch()
    schema = {"name": "string"}
    with pytest.raises(PySparkException, match="damaged record"):
        tfrecord.read_tfrecords(spark, str(input_dir), schema).collect()
    valid_df = tfrecord.salvage_tfrecords(spark, str(input_dir), schema, quarantine_dir)
    assert rows(valid_df) == [("a",), ("c",)]
    assert rows(spark.read.parquet(quarantine_dir)) == [
        (f"file:{input_dir}/damaged.tfrecord", frame_size, "payload_checksum"),
        (f"file:{input_dir}/damaged.tfrecord", 3 * frame_size, "truncated"),
    ]
