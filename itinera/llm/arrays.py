"""NumPy helpers for ragged arrays: many short runs of values stored contiguously in one flat array."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes along the last axis."""
    window_count = max(hashes.shape[-1] - window_size + 1, 0)
    acc = hashes[..., :window_count].copy()
    for offset in range(1, window_size):
        acc *= GOLDEN_RATIO_64
        acc += hashes[..., offset : offset + window_count]
    return mix64(acc)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run. Sums of uint64 hashes wrap on overflow."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def as_sets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's distinct values in ascending order, and their offsets. Sorts each run of `values` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    distinct_mask = run_starts(values)
    distinct_mask[offsets[offsets < len(values)]] = True
    return values[distinct_mask], offsets_of(run_sums(distinct_mask, offsets))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`; an oversized item gets its own slice."""
    prefix_sums, start = offsets_of(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def records(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class HashSet:
    """A fixed, sorted set of 64-bit hashes. A prefilter on the low bits rejects most non-members before the search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._present = np.zeros(2 ** (len(self.hashes).bit_length() + 5), bool)
        self._present[self._cells(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that are in the set, and their corresponding indices within the set."""
        candidates = np.flatnonzero(self._present[self._cells(hashes)])
        member_indices = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self) - 1
        )
        is_match = self.hashes[member_indices] == hashes[candidates]
        return candidates[is_match], member_indices[is_match]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)
