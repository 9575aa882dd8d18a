"""Flat NumPy representations of strings and lists for vectorised batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Slice size limits, which bound each task's memory use. A text over the byte limit gets its own slice.
SLICE_BYTES = 3 * 2**20
SLICE_ROWS = 2**12

# Odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix_hashes(
    hashes: np.ndarray, multiplier: np.uint64 = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Apply a non-linear permutation to 64-bit values. ``mix_hashes(a) + b`` hashes the ordered pair ``(a, b)``."""
    mixed = hashes * multiplier
    mixed ^= mixed >> np.uint64(29)
    return mixed


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | list) -> RaggedArray:
        """Build a ragged array of bytes from strings or binary values, which must not be null."""
        array = (
            pa.array(column, pa.large_binary()) if isinstance(column, list) else column
        ).cast(pa.large_binary())
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from numeric Arrow lists, treating null lists as empty."""
        lengths = pc.list_value_length(column).fill_null(0)
        return cls(
            np.asarray(pc.list_flatten(column)), lengths_to_offsets(np.asarray(lengths))
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        return RaggedArray.of_lists(self.to_lists().take(indices))

    def joined(self, boundaries: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive ``boundaries`` into one row."""
        return RaggedArray(self.values, self.offsets[boundaries])

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_items: int
) -> Iterator[slice]:
    """Yield slices limited to ``max_items`` items and ``max_size`` in total. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_items)
        yield slice(start, end)
        start = end


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield size-limited slices of the batches, each paired with the bytes of its ``text`` column."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            np.asarray(pc.binary_length(batch["text"])), SLICE_BYTES, SLICE_ROWS
        ):
            yield batch[row_slice], RaggedArray.of_bytes(batch["text"][row_slice])
