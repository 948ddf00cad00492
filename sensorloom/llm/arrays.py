"""NumPy and Arrow helpers for ragged arrays stored as flat values and offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    if len(keys):
        boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
        yield from map(slice, [0, *boundaries], [*boundaries, len(keys)])


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed `target_size` by at most their last item."""
    return iter_runs(lengths_to_offsets(sizes)[:-1] // target_size)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column that contains no nulls."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix with one row per list, zero-padding shorter lists."""
    values, offsets = flatten_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class HashIndex:
    """Build side of a join on 64-bit hashes, designed for workloads where few probes match."""

    _FILTER_BITS = 22

    def __init__(self, hashes: np.ndarray):
        self._entries = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._entries]
        self._filter = np.zeros(1 << self._FILTER_BITS, bool)
        self._filter[self._slots(hashes)] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe-side and build-side indices of all matching pairs."""
        candidates, starts, counts = self._find(probes)
        return (
            np.repeat(candidates, counts),
            self._entries[concat_ranges(starts, counts)],
        )

    def join_in_portions(
        self, probes: np.ndarray, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `join` results in chunks of at most `chunk_size` pairs plus one probe's matches."""
        candidates, starts, counts = self._find(probes)
        for chunk in chunk_slices(counts, chunk_size):
            build_indices = self._entries[concat_ranges(starts[chunk], counts[chunk])]
            yield np.repeat(candidates[chunk], counts[chunk]), build_indices

    def _find(self, probes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the index, first match offset and match count of each probe passing the filter."""
        candidates = np.flatnonzero(self._filter[self._slots(probes)])
        starts = np.searchsorted(self._hashes, probes[candidates])
        return (
            candidates,
            starts,
            np.searchsorted(self._hashes, probes[candidates], "right") - starts,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._FILTER_BITS)).view(np.int64)
