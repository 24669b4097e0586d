"""NumPy helpers for vectorized batch processing."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-mixed bits: the golden ratio constant and a SplitMix64 constant.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> Self:
        """View an Arrow array of strings (as bytes) or numeric lists as ragged rows. It must not contain nulls."""
        if isinstance(array, pa.ListArray | pa.LargeListArray):
            offsets = array.offsets.to_numpy().astype(np.int64)
            return cls(
                array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
            )
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_slices(
        cls, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Self:
        return cls(
            values[concat_ranges(starts, stops)], lengths_to_offsets(stops - starts)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each row using a 64-bit accumulator."""
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(
            self.values[mask], lengths_to_offsets(Ragged(mask, self.offsets).sums())
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def to_lists(self) -> pa.Array:
        return to_list_array(self.values, self.offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in a flat array to row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_runs(mask: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs where ``mask`` is true and the label is constant."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (labels[1:] == labels[:-1])
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of first appearance. Return each value's code and each code's first index."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def combine(hashes: np.ndarray, more: np.ndarray | int) -> np.ndarray:
    """Mix one additional value into each 64-bit hash. The result depends on the order in which values are added."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed += np.asarray(more).astype(np.uint64, copy=False)
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_columns(columns: Iterable[np.ndarray], row_count: int) -> np.ndarray:
    """Compute one 64-bit hash per row across the given columns."""
    hashes = np.full(row_count, _MIX_MULTIPLIER)
    for column in columns:
        hashes = combine(hashes, column)
    return hashes


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    return hash_columns(matrix.T, len(matrix))


def reduce_windows(values: np.ndarray, window_size: int, reducer=combine) -> np.ndarray:
    """Reduce each sliding window to one value by repeated doubling. The two spans in the last step may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = reducer(values[:-step], values[step:])
        span += step
    return values
