"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(values.size, bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=values.size)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(data.size, "<u8", padded, strides=1)


def mask_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep only the lowest `num_bytes` bytes of each value."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice. Slices can have any non-zero length."""
    words = sliding_uint64(data)
    hashes = mix64(
        mask_low_bytes(words[starts], lengths)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_slices = np.flatnonzero(lengths > 8)
    tail_word_counts = (lengths[long_slices] - 1) >> 3
    byte_offsets = concat_ranges(1, tail_word_counts) << 3
    slice_ids = np.repeat(long_slices, tail_word_counts)
    tail_words = mask_low_bytes(
        words[starts[slice_ids] + byte_offsets], lengths[slice_ids] - byte_offsets
    )
    np.add.at(
        hashes,
        slice_ids,
        mix64(tail_words - byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)


def slice_bytes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Extract byte slices, which may overlap, into a binary array."""
    content = data.tobytes()
    return pa.array(
        [content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
