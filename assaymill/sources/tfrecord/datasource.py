"""Python data source for reading and writing the ``tfrecord`` format."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaymill.sources.task_files import list_files, resolve_uri
from assaymill.sources.tfrecord.example import decode, encode, list_kind
from assaymill.sources.tfrecord.framing import Frame, encode_frames, read_frames

CORRUPT_RECORD_COLUMN = "_damage"
CORRUPT_RECORD_TYPE = "struct<file:string,offset:bigint,reason:string>"

# Files are not splittable, so the target file size also caps the target partition size.
_FILE_BYTES = 128 << 20


class TFRecordSource(DataSource):
    """Read and write rows as ``Example`` messages in TFRecord files.

    Reads require a schema and accept ``min_partitions``. Writes are append-only and
    accept ``partition_by`` (one directory per column value) and ``file_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def reader(self, schema: StructType) -> DataSourceReader:
        min_partitions = int(self.options.get("min_partitions", 1))
        return _Reader(self.options["path"], to_arrow_schema(schema), min_partitions)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("training records are never overwritten")
        for field in to_arrow_schema(schema):
            list_kind(field)
        return _Writer(
            self.options["path"],
            staging=f"_temporary-{uuid4().hex}",
            partition_by=self.options.get("partition_by"),
            file_bytes=int(self.options.get("file_bytes", _FILE_BYTES)),
        )


@dataclass
class _Reader(DataSourceReader):
    path: str
    schema: pa.Schema
    min_partitions: int

    def _data_files(self) -> list[tuple[str, int]]:
        fs, path = resolve_uri(self.path)
        file_info = fs.get_file_info(path)
        if file_info.is_file:
            return [(self.path, file_info.size)]
        return [
            (f"{self.path}/{name}", size)
            for name, size in list_files(self.path)
            if not any(part.startswith(("_", ".")) for part in name.split("/"))
        ]

    def partitions(self) -> list[InputPartition]:
        files = self._data_files()
        target_bytes = min(
            _FILE_BYTES, sum(size for _, size in files) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for uri, size in files:
            if group_bytes and group_bytes >= target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(uri)
            group_bytes += size
        return [InputPartition(group) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for uri in partition.value:
            fs, path = resolve_uri(uri)
            with fs.open_input_stream(path, buffer_size=1 << 20) as stream:
                for frames in read_frames(stream):
                    yield self._batch(uri, frames)

    def _batch(self, uri: str, frames: list[Frame]) -> pa.RecordBatch:
        errors = [(uri, f.offset, f.damage) if f.damage else None for f in frames]
        fields = [field for field in self.schema if field.name != CORRUPT_RECORD_COLUMN]
        arrays = decode([f.payload for f in frames], fields)
        columns = {field.name: array for field, array in zip(fields, arrays)}
        if CORRUPT_RECORD_COLUMN in self.schema.names:
            columns[CORRUPT_RECORD_COLUMN] = errors
        elif any(errors):
            raise ValueError(f"damaged record: {next(filter(None, errors))}")
        return pa.RecordBatch.from_pydict(columns, self.schema)


@dataclass
class _CommitMessage(WriterCommitMessage):
    names: list[str]


@dataclass
class _Writer(DataSourceArrowWriter):
    """Stage files in a hidden directory and publish only committed task attempts.

    Failed or re-executed tasks therefore never produce duplicate records.
    """

    path: str
    staging: str
    partition_by: str | None
    file_bytes: int

    def _by_folder(self, batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
        if not self.partition_by:
            yield "", batch
            return
        column = batch.column(self.partition_by)
        if column.null_count:
            raise ValueError(f"the partition column {self.partition_by} holds nulls")
        for value in column.unique():
            subdir = f"{self.partition_by}={quote(str(value.as_py()), safe='')}/"
            yield subdir, batch.filter(pc.equal(column, value))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        fs, root = resolve_uri(self.path)
        partition_id = TaskContext.get().partitionId()
        names, streams = [], {}
        with ExitStack() as stack:
            for batch in filter(len, iterator):
                for subdir, rows in self._by_folder(batch):
                    if subdir not in streams:
                        names.append(
                            f"{subdir}part-{partition_id:05d}-{uuid4().hex}.tfrecord"
                        )
                        path = f"{root}/{self.staging}/{names[-1]}"
                        fs.create_dir(dirname(path))
                        stream = fs.open_output_stream(path)
                        streams[subdir] = stack.enter_context(stream)
                    streams[subdir].write(encode_frames(encode(rows)))
                    if streams[subdir].tell() >= self.file_bytes:
                        streams.pop(subdir).close()
        return _CommitMessage(names)

    def commit(self, messages: list[_CommitMessage]) -> None:
        fs, root = resolve_uri(self.path)
        names = [name for message in messages for name in message.names]
        for directory in {root, *(dirname(f"{root}/{name}") for name in names)}:
            fs.create_dir(directory)

        def publish_file(name: str) -> None:
            fs.move(f"{root}/{self.staging}/{name}", f"{root}/{name}")

        with ThreadPoolExecutor(32) as pool:
            list(pool.map(publish_file, names))
        self._remove_staging()
        fs.open_output_stream(f"{root}/_SUCCESS").close()

    def abort(self, messages: list[_CommitMessage | None]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        fs, root = resolve_uri(self.path)
        fs.create_dir(f"{root}/{self.staging}")
        fs.delete_dir(f"{root}/{self.staging}")
