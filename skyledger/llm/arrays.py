"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers far apart.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows."""
    dtype = np.result_type(values.dtype, np.int64)
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums


def find_key_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(lookup_keys.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one entry per row, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty rows."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
