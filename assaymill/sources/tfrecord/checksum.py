"""Vectorised CRC-32C for arrays of byte strings.

A CRC is linear, so the checksums of a string's blocks can be computed independently
and then combined. This replaces the usual per-byte loop with a few array operations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaymill.sources.tfrecord.buffers import concatenate, get_data_buffer

# The reflected Castagnoli polynomial and TFRecord's CRC masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 64


def _advance_bits(registers: np.ndarray, n_bits: int) -> np.ndarray:
    for _ in range(n_bits):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(_POLYNOMIAL))
    return registers


def _advance(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Advance the CRC registers by the number of zero bytes ``table`` was built for."""
    register_bytes = registers.astype("<u4", copy=False)[..., None].view(np.uint8)
    result = table[0].take(register_bytes[..., 0])
    for position in (1, 2, 3):
        result ^= table[position].take(register_bytes[..., position])
    return result


def _initial_state_prefix() -> bytes:
    """Return the four bytes that advance a zero register to the all-ones initial state."""
    register = 0xFFFFFFFF
    for _ in range(32):
        carry = register >> 31
        register = ((register ^ (_POLYNOMIAL * carry)) << 1) | carry
    return register.to_bytes(4, "little")


_OCTETS = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
_BYTE_TABLE = _advance_bits(_OCTETS[0], 8).tolist()
_WORD_TABLE = _advance_bits(_OCTETS, 32)
_BLOCK_TABLE = _advance_bits(_OCTETS, 8 * _BLOCK_BYTES)
# Leading zeros leave a zero register unchanged, so they can pad the first block.
_PADDINGS = [bytes(n) + _initial_state_prefix() for n in range(_BLOCK_BYTES)]


def crc32c(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Compute the CRC-32C of each string."""
    if not len(strings):
        return np.empty(0, np.uint32)
    lengths = pc.binary_length(strings).to_numpy() + 4
    paddings = pa.array(_PADDINGS, pa.large_binary()).take(-lengths % _BLOCK_BYTES)
    words = np.frombuffer(get_data_buffer(concatenate(paddings, strings)), "<u4")
    blocks = words.reshape(-1, _BLOCK_BYTES // 4)

    registers = np.zeros(len(blocks), np.uint32)
    for column in np.ascontiguousarray(blocks.T):
        registers = _advance(_WORD_TABLE, registers ^ column)

    # Advance each block's register to the end of its string in power-of-two steps.
    n_blocks = -(-lengths // _BLOCK_BYTES)
    end_offsets = np.cumsum(n_blocks)
    blocks_to_end = np.repeat(end_offsets, n_blocks) - np.arange(len(blocks)) - 1
    table = _BLOCK_TABLE
    while blocks_to_end.any():
        registers = np.where(blocks_to_end & 1, _advance(table, registers), registers)
        table = _advance(table, table)
        blocks_to_end = blocks_to_end >> 1
    return ~np.bitwise_xor.reduceat(registers, end_offsets - n_blocks)


def _mask(crc):
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def masked_crc32c(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Compute the masked CRC-32C of each string, as stored in TFRecord files."""
    return _mask(crc32c(strings))


def masked_crc32c_scalar(data: bytes) -> int:
    """Compute the masked CRC-32C of one short byte string, avoiding array overhead."""
    register = 0xFFFFFFFF
    for byte in data:
        register = _BYTE_TABLE[(register ^ byte) & 0xFF] ^ (register >> 8)
    return _mask(register ^ 0xFFFFFFFF)
