"""Varint encoding (seven bits per byte) for lists of small integers, to reduce shuffle size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twoarm.llm.arrays import lengths_to_offsets

# This bit marks a value's last byte.
_STOP_BIT = 128
_BYTE_LENGTH_THRESHOLDS = _STOP_BIT ** np.arange(1, 9)


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode each consecutive segment of non-negative integers as one byte string."""
    byte_counts = np.ones(len(values), np.uint8)
    for threshold in _BYTE_LENGTH_THRESHOLDS[
        _BYTE_LENGTH_THRESHOLDS <= values.max(initial=0)
    ]:
        byte_counts += values >= threshold
    offsets = lengths_to_offsets(byte_counts)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | _STOP_BIT
        pending = np.flatnonzero(values >= _STOP_BIT)
        positions = positions[pending]
        values = values[pending] >> 7
        data[positions] ^= _STOP_BIT
        positions += 1
    buffers = [
        None,
        *map(
            pa.py_buffer, (offsets[lengths_to_offsets(lengths)].astype(np.int32), data)
        ),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings into a flat array of values and the number of values per string."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    is_last = data >= _STOP_BIT
    ends = np.flatnonzero(is_last)
    values = (data[ends] ^ _STOP_BIT).astype(np.int64)
    # Decode each value backwards from its last byte until reaching another value's stop bit.
    pending = np.flatnonzero(~np.roll(is_last, 1)[ends])
    positions = ends[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions]
        positions -= 1
        remaining = np.flatnonzero(~is_last[positions])
        pending = pending[remaining]
        positions = positions[remaining]
    return values, np.diff(
        np.searchsorted(ends, lengths_to_offsets(np.asarray(pc.binary_length(encoded))))
    )


def encode_deltas(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each segment as varints. Segments must be ascending and non-empty."""
    deltas = np.diff(values, prepend=0)
    starts = lengths_to_offsets(lengths)[:-1]
    deltas[starts] = values[starts]
    return encode_varints(deltas, lengths)


def decode_deltas(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_deltas`` into values and segment lengths."""
    deltas, lengths = decode_varints(encoded)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths),
        lengths,
    )
