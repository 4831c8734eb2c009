"""Utilities for hashing and ragged arrays (variable-length segments stored as a flat array plus offsets)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers for two independent polynomial hashes modulo 2 ** 64.
PRIMARY_HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_SPAN_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def runs(labels: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of equal non-zero values. Runs never cross a segment boundary."""
    is_boundary = np.ones(len(labels) + 1, bool)
    np.not_equal(labels[1:], labels[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    is_nonzero = labels.astype(bool, copy=False)
    return (
        np.flatnonzero(is_boundary[:-1] & is_nonzero),
        np.flatnonzero(is_boundary[1:] & is_nonzero) + 1,
    )


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any window ``[start, start + width)``."""
    deltas = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    deltas -= np.bincount(np.clip(starts + width, 0, size), minlength=size + 1)
    return np.cumsum(deltas[:-1]) > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is much faster here than the hashing in ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in a sorted array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


class RollingHash:
    """Computes the Karp-Rabin hash of any span of a 64-bit token sequence in constant time."""

    def __init__(self, tokens: np.ndarray, base: int = PRIMARY_HASH_BASE):
        self._prefixes = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), base, np.uint64)),
            out=self._prefixes[1:],
        )
        self._rewind = np.cumprod(
            np.full(len(tokens) + 1, pow(base, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._prefixes[starts + lengths] - self._prefixes[starts])
            * self._rewind[starts]
        )


class ByteReader:
    """Reads and hashes many spans of a byte array at once, eight bytes at a time."""

    def __init__(self, data: np.ndarray):
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eights = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each span as a little-endian integer."""
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = mix64(mix64(self.heads(starts, lengths)) + lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.heads(starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self._data[starts[span] : starts[span] + lengths[span]]
            )
        return hashes


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each segment as one value."""
    values = np.ascontiguousarray(values)
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * element_bytes),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array with one value per segment of UTF-8 bytes."""
    return to_binary_array(data, offsets).view(pa.string())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
