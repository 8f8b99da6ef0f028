"""Vectorized NumPy helpers for batches of texts, avoiding Python loops over words or tokens."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

PADDING = 256
"""The value used to pad a byte window past the end of its text."""


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous batches, each weighing at most ``limit`` before its last item."""
    batch_ids = lengths_to_offsets(weights)[:-1] // limit
    boundaries = [
        *np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 mixing function."""
    hashes = keys.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split values into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        """View a matrix as equal-length rows."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View an Arrow binary column as rows of ``dtype``; nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: pa.Array) -> RaggedArray:
        """View an Arrow column of numeric lists as rows; nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(
            column.flatten().to_numpy(zero_copy_only=False), lengths
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_bytes(self) -> list[bytes]:
        """Convert each row to a Python byte string."""
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of every value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index. Indices may repeat and need not be sorted."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return RaggedArray.from_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values in every row by a boolean mask."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        dict_encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.from_binary(dict_encoded.dictionary, self.values.dtype),
            dict_encoded.indices.to_numpy(),
        )

    def cut(self, split_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows before marked values. Return the segments and each row's offset into them."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.starts] = True
        offsets = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def chopped(self, size: int) -> RaggedArray:
        """Split each row into chunks of at most ``size`` values; empty rows produce no chunks."""
        counts = -(-self.lengths // size)
        starts = np.repeat(self.starts, counts) + size * concat_ranges(
            np.zeros_like(counts), counts
        )
        return RaggedArray(self.values, np.append(starts, self.offsets[-1]))

    def portions(self, limit: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield ``(row slice, view)`` for contiguous row batches of about ``limit`` values."""
        for rows in split_by_weight(self.lengths, limit):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def windows(self, width: int, stride: int) -> RaggedArray:
        """Return padded sliding byte windows, at least one per row; each value is a window."""
        counts = np.maximum(-((width - self.lengths) // stride), 0) + 1
        row_starts = RaggedArray.from_lengths(np.repeat(self.starts, counts), counts)
        window_starts = row_starts.values + row_starts.places() * stride
        padded = np.concatenate(
            [self.values, np.zeros(width, np.uint8)], dtype=np.int16
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)[window_starts]
        remaining = np.repeat(self.offsets[1:], counts) - window_starts
        incomplete = np.flatnonzero(remaining < width)
        windows[incomplete] = np.where(
            np.arange(width) < remaining[incomplete, None], windows[incomplete], PADDING
        )
        return RaggedArray(windows, row_starts.offsets)
