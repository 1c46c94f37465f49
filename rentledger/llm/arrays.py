"""Helpers for ragged arrays, stored as a flat NumPy array plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's row index and position in that row, given ``counts[i]`` items in row i."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )


def from_binary(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ``dtype`` view of non-null string or binary values, and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * flat.itemsize).astype(np.int64, copy=False)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return values.flatten().to_numpy(), lengths_to_offsets(
        values.value_lengths().to_numpy()
    )


def to_list_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
