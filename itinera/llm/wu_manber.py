"""Multi-pattern search based on Wu and Manber (1994), with whole words as the alphabet.

A cursor hashes the block of words ending at its position. The shift table gives how far it can advance without missing
a match, so most words are never hashed. Where the shift is zero, the block's hash selects the bucket of patterns with
that suffix. The bucket is filtered by first word, and the remaining candidates are verified word by word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itinera.llm.arrays import bounded_slices, ranges, window_hashes
from itinera.llm.texts import Spans

BLOCK_WORDS = 3

# Number of words scanned by each cursor. All cursors in a batch advance in lockstep.
LANE_WORDS = 256
COMPARISONS_PER_BATCH = 2**16


class PatternTable:
    """Search tables for equal-length `patterns`, each a row of indices into `vocabulary` and its `word_hashes`."""

    def __init__(
        self, patterns: np.ndarray, vocabulary: pa.Array, word_hashes: np.ndarray
    ):
        self.patterns = patterns
        self.vocabulary = vocabulary
        self.length = patterns.shape[1]
        self.block = min(BLOCK_WORDS, (self.length + 1) // 2)
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            2 ** (len(patterns).bit_length() + 6),
            max_shift,
            np.min_scalar_type(max_shift),
        )
        for start in range(max_shift):
            block_hashes = window_hashes(
                word_hashes[patterns[:, start : start + self.block]], self.block
            )[:, 0]
            self.shifts[self._cells(block_hashes)] = max_shift - 1 - start
        keys = _bucket_keys(block_hashes, word_hashes[patterns[:, 0]])
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def search(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the pattern index of each match. Matches may overlap but never span texts."""
        ends, suffix_hashes = self._stops(words)
        starts = ends - (self.length - 1)
        in_same_text = words.owners[starts] == words.owners[ends]
        matches = [
            np.empty((2, 0), np.int64),
            *self._confirmed(words, starts[in_same_text], suffix_hashes[in_same_text]),
        ]
        return tuple(np.concatenate(matches, axis=1))

    def _stops(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions where the shift is zero, and the hashes of the blocks ending there."""
        cursors = np.arange(self.length - 1, len(words), LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, len(words))
        candidate_ends = [np.empty(0, np.int64)]
        suffix_hashes = [np.empty(0, np.uint64)]
        while len(cursors):
            word_hashes = words.hashes(
                (cursors[:, None] + np.arange(1 - self.block, 1)).ravel()
            )
            block_hashes = window_hashes(
                word_hashes.reshape(-1, self.block), self.block
            )[:, 0]
            shifts = self.shifts[self._cells(block_hashes)]
            candidate_ends.append(cursors[shifts == 0])
            suffix_hashes.append(block_hashes[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends), np.concatenate(suffix_hashes)

    def _confirmed(
        self, words: Spans, starts: np.ndarray, suffix_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        keys = _bucket_keys(suffix_hashes, words.hashes(starts))
        offsets = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - offsets
        for batch in bounded_slices(sizes, COMPARISONS_PER_BATCH):
            positions = np.repeat(starts[batch], sizes[batch])
            pattern_ids = self.by_key[ranges(offsets[batch], sizes[batch])]
            text_words = words.contents(
                (positions[:, None] + np.arange(self.length)).ravel()
            )
            is_equal = pc.equal(
                text_words, self.vocabulary.take(self.patterns[pattern_ids].ravel())
            )
            yield np.stack([positions, pattern_ids])[
                :, np.asarray(is_equal).reshape(-1, self.length).all(axis=1)
            ]

    def _cells(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes.view(np.int64) & (len(self.shifts) - 1)


def _bucket_keys(suffix_hashes: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    """Build keys that sort patterns by the hash of their last block, then by the hash of their first word."""
    return (suffix_hashes >> 32 << 32) | (prefix_hashes >> 32)
