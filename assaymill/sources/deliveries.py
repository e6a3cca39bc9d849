"""Unpack delivered structure files and flag the unreadable ones.

A delivery is a row of ``file_id``, ``release_no``, ``file_path`` and ``file_bytes``.
Spark has no gzip decompression function, so a small Python step decompresses each file
and splits its text into parts of bounded size. Spark then splits the parts into records.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from assaymill.functions import sdf
from assaymill.schemas import SDF_FILES
from assaymill.sources.sdf import split_records

PART_BYTES = 8 << 20

_FILE_COLUMNS = ["file_id", "release_no", "file_path"]
_PARTS_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "release_no": pa.int32(),
        "file_path": pa.string(),
        "status": pa.string(),
        "text": pa.string(),
    }
)


def read_landing(spark: SparkSession, folder: str, release: int) -> DataFrame:
    """Recursively read the files in a landing folder as deliveries of one release.

    Rows are limited to 2 GB; read larger files with ``sdf.read_sdf``.
    """
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        f"{int(release)} AS release_no",
        "path AS file_path",
        "content AS file_bytes",
    )


def _iter_blocks(data: bytes, block_bytes: int) -> Iterator[bytes]:
    for start in range(0, len(data), block_bytes):
        yield data[start : start + block_bytes]


def _decompress_blocks(data: bytes, block_bytes: int) -> Iterator[bytes]:
    """Decompress one or more gzip members; raise ``zlib.error`` if corrupt or truncated."""
    decompressor = zlib.decompressobj(wbits=31)
    for pending in _iter_blocks(data, 1 << 16):
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(pending, block_bytes)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the last gzip member is cut off")


def _iter_text_parts(path: str, data: bytes, part_bytes: int) -> Iterator[str]:
    """Yield a file's text in one or more parts, split at record boundaries."""
    read_blocks = _decompress_blocks if path.endswith(".gz") else _iter_blocks
    buffer = bytearray()
    for block in read_blocks(data, part_bytes):
        buffer += block
        for terminator in (b"\n$$$$\n", b"\n$$$$\r\n"):
            offset = buffer.rfind(terminator, -len(block) - len(terminator))
            if len(buffer) >= part_bytes and offset >= 0:
                yield buffer[: offset + len(terminator)].decode()
                del buffer[: offset + len(terminator)]
    yield buffer.decode()


def _unpack_file(
    path: str, data: bytes, part_bytes: int
) -> Iterator[tuple[str, str | None]]:
    if not path.endswith((".sdf", ".sdf.gz")):
        yield "skipped", None
        return
    # Corruption at the very end invalidates the whole file, so validate it in a separate
    # pass rather than buffering the decompressed text in memory.
    try:
        for _ in _iter_text_parts(path, data, part_bytes):
            pass
    except (zlib.error, UnicodeDecodeError):
        yield "unreadable", None
        return
    for text in _iter_text_parts(path, data, part_bytes):
        yield "ok", text


def unpack(deliveries: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Unpack deliveries into one row per part, with its ``text`` and file ``status``.

    A file that is ``skipped`` (unsupported extension) or ``unreadable`` (invalid gzip
    or UTF-8) produces a single row with null text.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_size = [], 0
            for delivery in batch.to_pylist():
                data = delivery.pop("file_bytes")
                for status, text in _unpack_file(
                    delivery["file_path"], data, part_bytes
                ):
                    rows.append(delivery | {"status": status, "text": text})
                    buffered_size += len(text or "")
                    if buffered_size >= part_bytes:
                        yield pa.RecordBatch.from_pylist(rows, _PARTS_SCHEMA)
                        rows, buffered_size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _PARTS_SCHEMA)

    files_df = deliveries.select(*SDF_FILES)
    return files_df.mapInArrow(unpack_batches, from_arrow_schema(_PARTS_SCHEMA))


def records(parts_df: DataFrame) -> DataFrame:
    """Return the raw ``record_text`` of every record in the readable files."""
    return split_records(parts_df.select(*_FILE_COLUMNS, "text"), "text")


def unreadable_files(parts_df: DataFrame) -> DataFrame:
    """Return the deliveries that have a structure file extension but can't be read."""
    return parts_df.where("status = 'unreadable'").select(*_FILE_COLUMNS, "status")


def file_report(parts_df: DataFrame) -> DataFrame:
    """Return the status, uncompressed size and record count of each delivery."""
    split_expr = f"split(text, r'{sdf.TERMINATOR_LINE}')"
    count_expr = (
        f"array_size(filter({split_expr}, piece -> piece RLIKE r'{sdf.NOT_BLANK}'))"
    )
    return parts_df.groupBy(*_FILE_COLUMNS, "status").agg(
        expr("sum(octet_length(text)) AS n_bytes"),
        expr(f"sum({count_expr}) AS n_records"),
    )
