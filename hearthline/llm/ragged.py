"""Ragged arrays: variable-length rows stored in one flat array, for vectorised processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row i is `values[offsets[i]:offsets[i + 1]]`. Texts are stored as rows of UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array) -> "Ragged":
        """Build from an Arrow string or binary array. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array, null_value: float) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows; null elements become `null_value`."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().fill_null(null_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate rows `group_offsets[i]:group_offsets[i + 1]` into output row i."""
        return Ragged(self.values, self.offsets[group_offsets])

    def reduce(self, operation: np.ufunc, dtype: type) -> np.ndarray:
        """Reduce each row with `operation`, returning 0 for empty rows."""
        results = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        results[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return results

    def distinct_texts(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct strings and each row's index into them."""
        encoded = self.to_strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def to_strings(self) -> pa.Array:
        return self.to_binaries().view(pa.string())

    def to_binaries(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)
