"""NumPy helpers for runs of equal values and ragged arrays."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    bits = values.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of `width` values along the last axis, in the input's unsigned dtype."""
    if width == 1:
        return values
    n_windows = max(values.shape[-1] - width + 1, 0)
    prefix_hashes = rolling_hashes(values, width - 1 if width % 2 else width // 2)
    suffix_hashes, suffix_width = (
        (values, 1) if width % 2 else (prefix_hashes, width // 2)
    )
    multiplier = values.dtype.type(
        pow(0x9E3779B97F4A7C15, suffix_width, 1 << 8 * values.itemsize)
    )
    return (
        prefix_hashes[..., :n_windows] * multiplier
        + suffix_hashes[..., width - suffix_width :][..., :n_windows]
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at `offsets` (in elements, not bytes)."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
