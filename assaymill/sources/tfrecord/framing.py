"""Encode and decode TFRecord frames: length, length checksum, payload, payload checksum.

The length is eight bytes and each checksum is four, all little-endian.
"""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from assaymill.sources.tfrecord.buffers import (
    concatenate,
    get_data_buffer,
    encode_fixed_width,
    get_offsets,
)
from assaymill.sources.tfrecord.checksum import masked_crc32c, masked_crc32c_scalar

_HEADER_BYTES, _FOOTER_BYTES = 12, 4


class Frame(NamedTuple):
    """A record's byte offset, with either its payload or the reason it is corrupt."""

    offset: int
    payload: bytes = b""
    damage: str | None = None


def encode_frames(payloads: pa.LargeBinaryArray) -> pa.Buffer:
    """Encode payloads as a contiguous buffer of TFRecord frames."""
    lengths = encode_fixed_width(np.diff(get_offsets(payloads)), "<u8")
    length_crcs = encode_fixed_width(masked_crc32c(lengths), "<u4")
    payload_crcs = encode_fixed_width(masked_crc32c(payloads), "<u4")
    return get_data_buffer(concatenate(lengths, length_crcs, payloads, payload_crcs))


def _is_valid_header(header: bytes) -> bool:
    stored_crc = int.from_bytes(header[8:], "little")
    # Assume records are under 4 GB: this cheap check rejects most garbage before the CRC.
    return header[4:8] == bytes(4) and masked_crc32c_scalar(header[:8]) == stored_crc


def _scan_frames(stream: BinaryIO) -> Iterator[tuple[Frame, int]]:
    """Yield each frame with its stored payload checksum.

    After a corrupt length, scan byte by byte for the next valid header so that the
    rest of the file can still be read.
    """
    offset = 0
    while header := stream.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES:
            yield Frame(offset, damage="truncated"), 0
            return
        start = offset
        while not _is_valid_header(header):
            if offset == start:
                yield Frame(offset, damage="length_checksum"), 0
            header = header[1:] + stream.read(1)
            offset = offset + 1
            if len(header) < _HEADER_BYTES:
                return
        length = int.from_bytes(header[:8], "little")
        payload = stream.read(length)
        footer = stream.read(_FOOTER_BYTES)
        if len(footer) < _FOOTER_BYTES:
            yield Frame(offset, damage="truncated"), 0
            return
        yield Frame(offset, payload), int.from_bytes(footer, "little")
        offset += _HEADER_BYTES + length + _FOOTER_BYTES


def _verify_payload_checksums(batch: list[tuple[Frame, int]]) -> list[Frame]:
    payloads = pa.array([frame.payload for frame, _ in batch], pa.large_binary())
    return [
        (
            frame
            if frame.damage or stored_crc == actual_crc
            else Frame(frame.offset, damage="payload_checksum")
        )
        for (frame, stored_crc), actual_crc in zip(
            batch, masked_crc32c(payloads).tolist()
        )
    ]


def read_frames(stream: BinaryIO, batch_bytes: int = 8 << 20) -> Iterator[list[Frame]]:
    """Yield a file's frames in size-bounded batches, verifying both checksums."""
    batch: list[tuple[Frame, int]] = []
    for frame, stored_crc in _scan_frames(stream):
        if batch and frame.offset - batch[0][0].offset >= batch_bytes:
            yield _verify_payload_checksums(batch)
            batch = []
        batch.append((frame, stored_crc))
    if batch:
        yield _verify_payload_checksums(batch)
