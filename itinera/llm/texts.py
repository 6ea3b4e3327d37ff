"""Store a batch of texts in one contiguous UTF-8 buffer for vectorised word splitting and hashing with NumPy."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from itinera.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_of,
    run_ids_from_lengths,
    ranges,
    run_sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte to 1 if it matches `pattern`, otherwise 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_LINE_FEED = byte_class(rb"[^\n]")
# All non-ASCII characters count as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")


class Texts:
    """Concatenated texts, each followed by a line feed. Nulls are treated as empty; `lower` lowercases A-Z only."""

    def __init__(self, strings: pa.Array, lower: bool = False):
        parts = strings.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so an eight-byte read stays in bounds at any position in the last text.
        raw = b"\n".join([*parts, b"\n" * 8])
        self.raw = raw.lower() if lower else raw
        self.offsets = offsets_of(
            np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to `byte_class`."""
        return np.frombuffer(self.raw.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count each text's bytes in `byte_class`, which must exclude the line feed."""
        return run_sums(self.flags(byte_class), self.offsets)

    def runs(self, byte_class: bytes) -> "Spans":
        """Return the maximal runs of bytes in `byte_class`, which must exclude the line feed."""
        return Spans(
            self, np.flatnonzero(np.diff(self.flags(byte_class), prepend=False))
        )

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the buffer to character offsets within the corresponding texts."""
        continuations = np.flatnonzero(self.flags(_CONTINUATION))
        starts = self.offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


class Spans:
    """Sorted, non-empty byte ranges of a buffer, such as words or lines, given as alternating start and end offsets."""

    def __init__(self, texts: Texts, edges: np.ndarray):
        self.texts, self.edges = texts, edges
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return run_ids_from_lengths(self.counts)

    def contents(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the spans at `indices`, or of all spans by default."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.texts.raw)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), max(len(self.edges) - 1, 0), buffers
        )
        return spans_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the span contents. The codes are only comparable within this batch."""
        return self.contents().dictionary_encode().indices.to_numpy()

    def heads(self) -> np.ndarray:
        """Return the eight bytes at the start of each span as a little-endian uint64."""
        return self._eight_bytes()[self.starts]

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the selected spans. The hashes are stable across batches."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        lengths = ends - starts
        totals = mix64(self._up_to_eight(starts, ends)) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_tail_blocks)
        block_ids = ranges(1, n_tail_blocks)
        tail_blocks = (
            self._up_to_eight(starts[span_ids] + 8 * block_ids, ends[span_ids])
            + block_ids.view(np.uint64) * GOLDEN_RATIO_64
        )
        totals[long_spans] += run_sums(mix64(tail_blocks), offsets_of(n_tail_blocks))
        return mix64(totals)

    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(len(self.texts.raw) - 7, "<u8", self.texts.raw, strides=(1,))

    def _up_to_eight(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._eight_bytes()[starts] << (
            64 - 8 * np.minimum(ends - starts, 8)
        ).view(np.uint64)
