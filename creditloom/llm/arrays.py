"""NumPy helpers for hashing and for ragged arrays, stored as a flat array of values plus segment bounds."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the odd golden-ratio constant and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijection in which every output bit depends on every input bit."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and bounds of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with one row per segment."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.ravel())]
    )
