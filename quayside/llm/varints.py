"""LEB128 varint encoding for rows of non-negative integers, to reduce the shuffle size of lists of small values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quayside.llm.tasks import RaggedArray, to_ragged_bytes, lengths_to_offsets


def encode_varints(rows: RaggedArray) -> pa.Array:
    """Encode each row as one binary value: 7 bits per byte, with the high bit set on all but a varint's last byte."""
    values = rows.values.astype(np.int64, copy=False)
    byte_lengths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    value_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return RaggedArray(data, value_offsets[rows.offsets]).as_binary()


def decode_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode a column produced by ``encode_varints``."""
    data, row_offsets = to_ragged_bytes(column)
    value_offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = (data[value_offsets[:-1]] & 127).astype(np.int64)
    pending = np.flatnonzero(np.diff(value_offsets) > 1)
    byte_index = 1
    while len(pending):
        next_bytes = data[value_offsets[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return RaggedArray(values, np.searchsorted(value_offsets, row_offsets))


def encode_delta_varints(rows: RaggedArray) -> pa.Array:
    """Delta-encode each row, then apply ``encode_varints``. Rows must be non-empty and in ascending order."""
    deltas = np.diff(rows.values, prepend=0)
    deltas[rows.offsets[:-1]] = rows.values[rows.offsets[:-1]]
    return encode_varints(RaggedArray(deltas, rows.offsets))


def decode_delta_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode a column produced by ``encode_delta_varints``."""
    deltas = decode_varints(column)
    prefix_sums = lengths_to_offsets(deltas.values)
    return RaggedArray(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.lengths),
        deltas.offsets,
    )
