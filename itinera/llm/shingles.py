"""Represent word shingle sets as rows of a sparse binary matrix and count their overlaps by matrix multiplication."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itinera.llm.arrays import (
    as_sets,
    bounded_slices,
    mix64,
    offsets_of,
    run_ids_from_lengths,
    ranges,
    run_sums,
    window_hashes,
)
from itinera.llm.documents import chunks
from itinera.llm.texts import NOT_SPACE, Texts

# Use dense multiplication for columns that contribute to more than this fraction of the product's cells.
DENSE_FRACTION = 1 / 256
ENTRIES_AT_ONCE = 2**20


@dataclass(frozen=True)
class Incidence:
    """Sparse binary matrix in CSR layout. `columns` holds the sorted 64-bit ids of each row's non-zero columns."""

    columns: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Incidence":
        sizes = self.sizes[rows]
        return Incidence(
            self.columns[ranges(self.offsets[rows], sizes)], offsets_of(sizes)
        )

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint per row. Identical rows have the same fingerprint."""
        sums = np.stack(
            [
                run_sums(self.columns, self.offsets),
                run_sums(mix64(self.columns), self.offsets),
            ],
            axis=1,
        )
        return pa.Array.from_buffers(
            pa.binary(16), len(self), [None, pa.py_buffer(sums)]
        ).cast(pa.binary())

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Multiply by the transpose of `other` to count the columns shared by each pair of rows."""
        column_ids, codes = np.unique(
            np.concatenate([self.columns, other.columns]), return_inverse=True
        )
        left_cols = codes[: len(self.columns)]
        right_cols = codes[len(self.columns) :]
        left_rows = run_ids_from_lengths(self.sizes)
        right_rows = run_ids_from_lengths(other.sizes)
        right_counts = np.bincount(right_cols, minlength=len(column_ids))
        product = np.zeros((len(self), len(other)), np.int64)
        is_dense = (
            np.bincount(left_cols, minlength=len(column_ids)) * right_counts
            > DENSE_FRACTION * product.size
        )

        right_rows_by_col = right_rows[np.argsort(right_cols)]
        col_offsets = offsets_of(right_counts)
        match_counts = np.where(is_dense, 0, right_counts)[left_cols]
        for chunk in bounded_slices(match_counts, ENTRIES_AT_ONCE):
            matched_rows = right_rows_by_col[
                ranges(col_offsets[left_cols[chunk]], match_counts[chunk])
            ]
            np.add.at(
                product.ravel(),
                np.repeat(left_rows[chunk], match_counts[chunk]) * len(other)
                + matched_rows,
                1,
            )

        dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        n_dense = int(is_dense.sum())
        step = max(ENTRIES_AT_ONCE // max(*product.shape, 1), 1)
        for start in range(0, n_dense, step):
            left = _build_dense_block(
                left_rows,
                dense_indices[left_cols] - start,
                len(self),
                min(step, n_dense - start),
            )
            right = _build_dense_block(
                right_rows,
                dense_indices[right_cols] - start,
                len(other),
                min(step, n_dense - start),
            )
            product += (left @ right.T).astype(np.int64)
        return product


def shingle_sets(strings: pa.Array, width: int) -> Incidence:
    """Return the distinct hashes of each text's `width`-word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Shorter texts yield one shingle; blank texts yield none.
    """
    columns = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for chunk in chunks(strings):
        words = Texts(chunk, lower=True).runs(NOT_SPACE)
        # Pad each text with trailing zeros so that a short text still fills one shingle.
        text_offsets = offsets_of(words.counts + width - 1)
        padded = np.zeros(text_offsets[-1], np.uint64)
        padded[ranges(text_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        hashes, offsets = as_sets(
            window_hashes(padded, width)[ranges(text_offsets[:-1], counts)],
            offsets_of(counts),
        )
        columns.append(hashes)
        sizes.append(np.diff(offsets))
    return Incidence(np.concatenate(columns), offsets_of(np.concatenate(sizes)))


def _build_dense_block(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    block = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    block[rows[in_bounds], columns[in_bounds]] = 1
    return block
