"""Convert between Arrow columns and serialised ``Example`` messages.

An ``Example`` maps feature names to lists of bytes, 32-bit floats or 64-bit integers.
Scalars are encoded as single-element lists, and nulls by omitting the feature.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaymill.sources.tfrecord.buffers import (
    concatenate,
    cut,
    encode_fixed_width,
    get_offsets,
    offsets_from_lengths,
)

# Protobuf field numbers of the three list types in a Feature message.
_BYTES_LIST, _FLOAT_LIST, _INT64_LIST = 1, 2, 3


def _element_type(column_type: pa.DataType) -> pa.DataType:
    return column_type.value_type if pa.types.is_list(column_type) else column_type


def list_kind(field: pa.Field) -> int:
    """Return a column's ``Feature`` list kind, or raise ``TypeError`` if unsupported."""
    element_type = _element_type(field.type)
    if pa.types.is_integer(element_type):
        return _INT64_LIST
    if pa.types.is_floating(element_type):
        return _FLOAT_LIST
    if element_type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return _BYTES_LIST
    raise TypeError(f"an Example can't hold {field.name} of type {field.type}")


def _encode_varints(values: np.ndarray) -> pa.LargeBinaryArray:
    unsigned = values.astype(np.int64).view(np.uint64)
    width = max(1, -(-int(unsigned.max(initial=0)).bit_length() // 7))
    octets = np.empty((len(unsigned), width), np.uint8)
    used_mask = np.ones(octets.shape, bool)
    lengths = np.ones(len(unsigned), np.int64)
    for position in range(width):
        low_bits = unsigned.astype(np.uint8) & 0x7F
        unsigned = unsigned >> 7
        has_more = unsigned > 0
        octets[:, position] = low_bits | (has_more.view(np.uint8) << 7)
        used_mask[:, position + 1 : position + 2] = has_more[:, None]
        lengths += has_more
    return cut(octets[used_mask], offsets_from_lengths(lengths))


def _encode_length_delimited(
    field_number: int, payloads: pa.LargeBinaryArray
) -> pa.LargeBinaryArray:
    lengths = _encode_varints(np.diff(get_offsets(payloads)))
    return concatenate(bytes([field_number << 3 | 2]), lengths, payloads)


def _encode_map_entries(field: pa.Field, column: pa.Array) -> pa.LargeBinaryArray:
    """Encode one feature map entry per row, or empty bytes where the column is null."""
    if pa.types.is_list(field.type):
        values = column.flatten()
        counts = column.value_lengths().fill_null(0)
    else:
        values = column.drop_null()
        counts = column.is_valid().cast(pa.int8())
    if values.null_count:
        raise ValueError(f"an Example can't hold the nulls inside {field.name}")

    kind = list_kind(field)
    if kind == _BYTES_LIST:
        encoded = _encode_length_delimited(1, values.cast(pa.large_binary()))
    elif kind == _FLOAT_LIST:
        encoded = encode_fixed_width(values.to_numpy(), "<f4")
    else:
        encoded = _encode_varints(values.to_numpy())
    row_offsets = get_offsets(encoded)[offsets_from_lengths(counts.to_numpy())]
    lists = cut(encoded.buffers()[2], row_offsets)
    feature = _encode_length_delimited(
        kind, lists if kind == _BYTES_LIST else _encode_length_delimited(1, lists)
    )

    name = _encode_length_delimited(1, pa.array([field.name], pa.large_binary()))[
        0
    ].as_py()
    entries = _encode_length_delimited(
        1, concatenate(name, _encode_length_delimited(2, feature))
    )
    return pc.if_else(column.is_valid(), entries, b"") if column.null_count else entries


def encode(batch: pa.RecordBatch) -> pa.LargeBinaryArray:
    """Serialise each row as an ``Example`` message."""
    return _encode_length_delimited(
        1, concatenate(*map(_encode_map_entries, batch.schema, batch.columns))
    )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, start = message[offset], offset + 1
        if tag & 7 == 2:
            length, start = _read_varint(message, start)
            offset = start + length
        elif tag & 7 == 0:
            offset = _read_varint(message, start)[1]
        else:
            offset = start + 4
        if offset > len(message) or tag & 0x87 not in (0, 2, 5):
            raise ValueError("the record is not an Example message")
        yield tag >> 3, message[start:offset]


def _parse_features(payload: bytes) -> dict[bytes, dict[int, bytes]]:
    entries = (
        dict(_iter_fields(entry))
        for _, features in _iter_fields(payload)
        for _, entry in _iter_fields(features)
    )
    return {
        entry.get(1, b""): dict(_iter_fields(entry.get(2, b""))) for entry in entries
    }


def _read_varints(octets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = np.diff(ends, prepend=-1)
    values = octets[ends].astype(np.uint64)
    for i in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > i)
        values[pending] = values[pending] << 7 | octets[ends[pending] - i] & 0x7F
    return values.view(np.int64)


def _decode_flat_values(
    kind: int, lists: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Decode list messages into a flat value array and per-list offsets."""
    items = [[value for _, value in _iter_fields(message)] for message in lists]
    if kind == _BYTES_LIST:
        values = pa.array([value for row in items for value in row], pa.binary())
        return values, offsets_from_lengths([len(row) for row in items])
    # Packed and unpacked repeated fields are identical once their values are concatenated.
    rows = [b"".join(row) for row in items]
    data = b"".join(rows)
    byte_offsets = offsets_from_lengths([len(row) for row in rows])
    if kind == _FLOAT_LIST:
        return pa.array(np.frombuffer(data, "<f4")), byte_offsets // 4
    octets = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(octets < 0x80)
    return pa.array(_read_varints(octets, ends)), np.searchsorted(ends, byte_offsets)


def _decode_column(
    field: pa.Field, features: Sequence[dict[int, bytes] | None]
) -> pa.Array:
    kind = list_kind(field)
    if any(feature and kind not in feature for feature in features):
        raise ValueError(f"{field.name} is not stored as {field.type}")
    values, offsets = _decode_flat_values(
        kind, [(f or {}).get(kind, b"") for f in features]
    )
    values = values.cast(_element_type(field.type))
    if pa.types.is_list(field.type):
        null_mask = pa.array([feature is None for feature in features], pa.bool_())
        offsets = pa.array(offsets, pa.int32())
        return pa.ListArray.from_arrays(offsets, values, field.type, mask=null_mask)
    counts = np.diff(offsets)
    if (counts > 1).any():
        raise ValueError(f"{field.name} holds several values; declare it as an array")
    return values.take(pa.array(offsets[:-1], mask=counts == 0))


def decode(payloads: Sequence[bytes], fields: Sequence[pa.Field]) -> list[pa.Array]:
    """Decode only the requested fields from serialised ``Example`` messages."""
    examples = [_parse_features(payload) for payload in payloads]
    names = [field.name.encode() for field in fields]
    return [
        _decode_column(field, [example.get(name) for example in examples])
        for field, name in zip(fields, names)
    ]
