"""Shuffle billions of small integer records efficiently by packing them into one row per destination.

A Spark row costs about 50 bytes and a microsecond, far more than the trigram it would hold. Within a packet,
all values are varint-encoded (7 bits per byte) and the first column is also delta-encoded.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from strongroom.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    run_offsets,
)
from strongroom.llm.tasks import Columns

PACKET_SCHEMA = "destination int, payload binary"


def pack(destinations: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Encode one packet per destination. Small non-negative values and an ascending first column compress best."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    bounds = run_offsets(destinations[order])
    records = np.empty((len(order), len(columns)), np.int64)
    for column_idx, column in enumerate(columns):
        records[:, column_idx] = column[order]
    base_values = records[bounds[:-1], 0]
    records[1:, 0] = np.diff(records[:, 0])
    records[bounds[:-1], 0] = base_values
    data, offsets = _encode_varints(records.ravel().view(np.uint64))
    payloads = binary_array(data, offsets[bounds * len(columns)])
    return {"destination": destinations[order[bounds[:-1]]], "payload": payloads}


def unpack(packets: pa.RecordBatch, width: int) -> np.ndarray:
    """Decode all records in the packets into `width` columns."""
    data, offsets = bytes_and_offsets(packets["payload"])
    last_byte_indices = np.flatnonzero(data < 128)
    columns = (
        _decode_varints(data, last_byte_indices)
        .view(np.int64)
        .reshape(-1, width)
        .T.copy()
    )
    bounds = np.searchsorted(last_byte_indices, offsets) // width
    prefix_sums = lengths_to_offsets(columns[0])
    columns[0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return columns


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode big-endian varints with 7 bits per byte. The high bit is set on all but each value's last byte."""
    lengths = np.ones(len(values), np.uint8)
    active = np.flatnonzero(values > 127)
    remaining, leading_bytes = values[active] >> 7, []
    while len(active):
        leading_bytes.append((active, remaining.astype(np.uint8) | 128))
        lengths[active] = len(leading_bytes) + 1
        unfinished = np.flatnonzero(remaining > 127)
        active = active[unfinished]
        remaining = remaining[unfinished] >> 7
    offsets = lengths_to_offsets(lengths)
    last_byte_indices = offsets[1:] - 1
    data = np.empty(offsets[-1], np.uint8)
    data[last_byte_indices] = values.astype(np.uint8) & 127
    for offset_from_end, (value_indices, encoded_bytes) in enumerate(
        leading_bytes, start=1
    ):
        data[last_byte_indices[value_indices] - offset_from_end] = encoded_bytes
    return data, offsets


def _decode_varints(data: np.ndarray, last_byte_indices: np.ndarray) -> np.ndarray:
    values = data[last_byte_indices].astype(np.uint64)
    active = np.flatnonzero(data[last_byte_indices - 1] > 127)
    positions = last_byte_indices[active] - 1
    shift = 7
    while len(active):
        values[active] |= (data[positions] & 127).astype(np.uint64) << shift
        unfinished = np.flatnonzero(data[positions - 1] > 127)
        active = active[unfinished]
        positions = positions[unfinished] - 1
        shift = shift + 7
    return values
