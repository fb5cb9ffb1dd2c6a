"""Compact encodings for the integer arrays that are stored and shuffled during tokenization."""

import numpy as np
import zstandard

from tapewatch.llm.arrays import lengths_to_offsets

_CONTINUATION_BIT = 0x80


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as varints (7 bits per byte, low bits first) and return the bytes and offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        data[positions] = values & (_CONTINUATION_BIT - 1)
        data[positions[remaining]] |= _CONTINUATION_BIT
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return data, offsets


def from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode bytes written by ``to_varints`` and return the integers and their byte offsets."""
    offsets = np.concatenate([[0], np.flatnonzero(data < _CONTINUATION_BIT) + 1])
    sizes = np.diff(offsets)
    payload = data & (_CONTINUATION_BIT - 1)
    values = payload[offsets[:-1]].astype(np.int64)
    for byte_index in range(1, sizes.max(initial=0)):
        remaining = np.flatnonzero(sizes > byte_index)
        values[remaining] |= (
            payload[offsets[remaining] + byte_index].astype(np.int64) << 7 * byte_index
        )
    return values, offsets


def pack_lists(list_ids: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Varint-encode and compress integer lists keyed by ``list_ids``, which must be ascending for delta encoding."""
    parts = np.concatenate(
        [[len(list_ids)], np.diff(list_ids, prepend=0), lengths, values], dtype=np.int64
    )
    return zstandard.compress(to_varints(parts)[0])


def unpack_lists(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = from_varints(np.frombuffer(zstandard.decompress(packed), np.uint8))[0]
    id_deltas, lengths, values = np.split(
        parts[1:].astype(np.int32), [parts[0], 2 * parts[0]]
    )
    return np.cumsum(id_deltas), lengths, values
