"""Write pages as WARC 1.1 archives (ISO 28500), and read records back by byte range.

Each record is a separate gzip member. Tasks write and read the files directly, so the
folder must be on storage shared by all executors.
"""

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from assaymill.llm.blocks import Batches
from assaymill.llm.texts import chunks
from assaymill.operators.skew import with_join_hint, repartition_by_keys
from assaymill.scratch import materialise
from assaymill.sources import files
from assaymill.sources.task_files import resolve_uri

# Roll over to a new file at either limit; a task buffers its open file's index rows.
FILE_BYTES = 1 << 30
FILE_MEMBERS = 100_000
# Requested records that start in the same block of this size share a single read.
READ_BYTES = 1 << 20

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)

GZIP_FORMAT = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a record's content does not match its headers."""


def write_members(
    members: Iterable[tuple[bytes, dict]], folder: str, suffix: str
) -> Iterator[list[dict]]:
    """Write gzip members, adding ``file``, ``offset`` and ``length`` to their rows.

    Each file is written to a temporary path and renamed to its content hash once
    complete. A retried task therefore overwrites its own output, and a failed task
    leaves only a hidden temporary file.
    """
    filesystem, root = resolve_uri(folder)
    members = iter(members)
    for first in members:
        filesystem.create_dir(root)
        temp_path, digest, rows = f"{root}/.draft-{uuid4().hex}", sha1(), []
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for content, row in chain([first], members):
                member = zlib.compress(content, _GZIP_LEVEL, GZIP_FORMAT)
                rows.append(row | {"offset": stream.tell(), "length": len(member)})
                stream.write(member)
                digest.update(member)
                if stream.tell() >= FILE_BYTES or len(rows) >= FILE_MEMBERS:
                    break
        filename = f"{digest.hexdigest()}{suffix}"
        filesystem.move(temp_path, f"{root}/{filename}")
        yield [row | {"file": filename} for row in rows]


def _digest(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def _build_message(start_line: str, headers: dict, body: bytes) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, punctuation) if url else f"urn:page:{page_id}"


def _build_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return the serialised WARC record and the capture index row for a page."""

    def build_record_id(page_id: int, target: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{target} {date} {page_id}').urn}>"

    payload = page["text"] or b""
    target = _target_uri(page["page_id"], page["url"])
    record_type = "response" if page["refers_to"] is None else "revisit"
    digest = _digest(payload)
    warc_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": build_record_id(page["page_id"], target),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if record_type == "revisit":
        original_uri = _target_uri(page["refers_to"], page["refers_to_url"])
        warc_headers |= {
            "WARC-Profile": (
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            ),
            "WARC-Refers-To": build_record_id(page["refers_to"], original_uri),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_message(
        "HTTP/1.1 200 OK", http_headers, payload if record_type == "response" else b""
    )
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    capture = page["page_id"], page["url"], date, record_type, digest
    record = _build_message("WARC/1.1", warc_headers, block + _BLANK_LINE)
    return record, dict(zip(CAPTURE_SCHEMA.names, capture))


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != digest:
        raise CorruptArchiveError(
            f"the payload of {warc_headers['WARC-Record-ID']} differs"
        )
    return {
        "page_id": int(warc_headers["Page-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": int(warc_headers["Refers-To-Page-ID"]) if is_revisit else None,
        "refers_to_url": warc_headers.get("WARC-Refers-To-Target-URI"),
        "payload": None if is_revisit else payload,
    }


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add to each duplicate page the id and URL of the first page with its payload."""
    pages = pages.withColumn("content", expr("unhex(sha2(text, 256))"))
    originals = materialise(
        pages.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(expr("min(struct(page_id, url)) AS page"), expr("count(*) AS n"))
        .where("n > 1")
        .selectExpr("content", "page.page_id AS first_id", "page.url AS refers_to_url")
    )
    refers_to_sql = "nullif(first_id, page_id) AS refers_to"
    return pages.join(with_join_hint(originals), "content", "left").selectExpr(
        "page_id", "url", "text", refers_to_sql, "refers_to_url"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page and return the capture index.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a
    response, and the others as revisits of it. Null html is treated as empty. A missing
    URL becomes ``urn:page:<id>``, and URL characters that are invalid in a header are
    percent-encoded. Rows with a null id are dropped; duplicate rows are each written.
    """
    folder = files.qualify(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        rows = (page for chunk in chunks(batches) for page in chunk.to_pylist())
        records = map(partial(_build_record, date=date), rows)
        for captures in write_members(records, folder, ".warc.gz"):
            yield pa.RecordBatch.from_pylist(captures, CAPTURE_SCHEMA)

    valid_pages = pages.where("page_id IS NOT NULL").selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS text"
    )
    pages_with_refs = _with_revisit_references(valid_pages, min_revisit_bytes)
    return materialise(
        pages_with_refs.mapInArrow(write_partition, from_arrow_schema(CAPTURE_SCHEMA))
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each distinct ``file``, ``offset`` and ``length``.

    The result follows ``RECORD_SCHEMA``. A revisit record has the payload's size and
    digest, but a null ``payload``. A corrupt record fails the job.
    """
    folder = files.qualify(captures.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = resolve_uri(folder)
        for batch in batches:
            for filename, members in zip(batch["file"], batch["members"]):
                offsets, lengths = (
                    field.to_numpy() for field in members.values.flatten()
                )
                with filesystem.open_input_file(f"{root}/{filename}") as archive:
                    buffer = archive.read_at(
                        offsets[-1] + lengths[-1] - offsets[0], offsets[0]
                    )
                records = [
                    _parse_record(
                        zlib.decompress(buffer[start : start + length], GZIP_FORMAT)
                    )
                    for start, length in zip(offsets - offsets[0], lengths)
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    byte_ranges = captures.selectExpr(
        "file", "offset", "length", f"offset div {READ_BYTES} AS stretch"
    )
    return (
        repartition_by_keys(byte_ranges, "file", "stretch")
        .groupBy("file", "stretch")
        .agg(expr("sort_array(collect_set(struct(offset, length))) AS members"))
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )
