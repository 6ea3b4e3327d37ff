"""Suffix array for finding all occurrences of a pattern as one contiguous range by binary search."""

import numpy as np


class SuffixArray:
    """Suffixes of `text`, an array of small positive integers, sorted by their first `depth` symbols.

    The symbol 0 is reserved for separators and trailing padding, and must not occur within a pattern.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = np.append(text, np.zeros(depth, text.dtype))
        # Prefix doubling. Pack key pairs while they fit in a machine word, and only then compress them to ranks.
        keys = (np.cumsum(np.bincount(self.text) > 0) - 1)[self.text]
        prefix_length = 1
        while prefix_length < depth:
            if keys.max() >= 2**31:
                keys = np.unique(keys, return_inverse=True)[1]
            packed_keys = keys * (keys.max() + 1)
            packed_keys[:-prefix_length] += keys[prefix_length:]
            keys = packed_keys
            prefix_length = 2 * prefix_length
        starts = np.flatnonzero(text)
        self.suffixes = starts[np.argsort(keys[starts])]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the matching range in `suffixes` for each non-empty, zero-padded pattern row.

        The search is vectorised across patterns and narrows each range one symbol at a time.
        """
        lows = np.zeros(len(patterns), np.int64)
        highs = np.full(len(patterns), len(self.suffixes))
        active = np.arange(len(patterns))
        for depth, symbols in enumerate(patterns.T):
            active = active[(symbols[active] > 0) & (lows[active] < highs[active])]
            lows[active] = self._first_from(
                symbols[active], depth, lows[active], highs[active]
            )
            highs[active] = self._first_from(
                symbols[active] + 1, depth, lows[active], highs[active]
            )
        return lows, highs - lows

    def _first_from(
        self, symbols: np.ndarray, depth: int, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound in each range: the first suffix whose symbol at `depth` is at least the given one."""
        active = np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) >> 1
            is_below = self.text[self.suffixes[mids] + depth] < symbols[active]
            lows[active[is_below]] = mids[is_below] + 1
            highs[active[~is_below]] = mids[~is_below]
            active = active[lows[active] < highs[active]]
        return lows
