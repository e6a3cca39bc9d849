"""Vectorised slicing and concatenation of Arrow binary arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_offsets(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Return each string's start offset in the data buffer, plus the final end offset."""
    start = strings.offset
    return np.frombuffer(strings.buffers()[1], np.int64, len(strings) + 1, 8 * start)


def cut(data, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split a buffer into the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_fixed_width(values: np.ndarray, dtype: str) -> pa.LargeBinaryArray:
    """Encode each value as a fixed-width byte string using ``dtype``."""
    values = np.ascontiguousarray(values, dtype)
    return cut(values, np.arange(len(values) + 1) * values.itemsize)


def get_data_buffer(strings: pa.LargeBinaryArray) -> pa.Buffer:
    """Return the array's strings as one contiguous buffer."""
    offsets = get_offsets(strings)
    return strings.buffers()[2][offsets[0] : offsets[-1]]


def concatenate(*parts: pa.LargeBinaryArray | bytes) -> pa.LargeBinaryArray:
    """Concatenate binary arrays and constants element-wise."""
    arrow_parts = [
        pa.scalar(part, pa.large_binary()) if isinstance(part, bytes) else part
        for part in (*parts, b"")
    ]
    return pc.binary_join_element_wise(*arrow_parts)


def offsets_from_lengths(lengths) -> np.ndarray:
    """Convert element lengths to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
