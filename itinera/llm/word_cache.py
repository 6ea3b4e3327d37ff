"""A per-task cache that encodes each distinct word once, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# A cache that exceeds this size (or its own `max_bytes`, if set) evicts all words not in its latest batch.
MAX_CACHE_BYTES = 2**25


class WordCache:
    """Caches the output of `encode`: one list of 32-bit token ids per word."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int | None = None
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(
        self, data: bytes, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of the texts at `offsets` in `data`. `is_word_start` flags each word's first byte."""
        boundaries = np.append(is_word_start, True)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        ids = self._look_up(words)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, indices = dict_array.dictionary, dict_array.indices[num_cached:]
        if len(self._words) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[num_cached:])]
            )
        ids = self._ids.take(indices)
        if self._words.nbytes + self._ids.nbytes > (self._max_bytes or MAX_CACHE_BYTES):
            recent_indices = indices.unique()
            self._words, self._ids = self._words.take(recent_indices), self._ids.take(
                recent_indices
            )
        return ids


def concat_string_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `strings` and their offsets. Nulls are treated as empty strings."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
