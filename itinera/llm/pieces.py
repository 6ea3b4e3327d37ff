"""Vectorised SentencePiece encoding and decoding that matches the vocabulary against a suffix array.

The words in a batch that are not yet in the task's cache are concatenated and indexed. One binary search per piece
finds all its occurrences, which form the edges of the segmentation lattice. Edges are sorted by position and relaxed
left to right across all words at once. At each position, a unigram model selects the edge with the best total score;
BPE selects the only edge that the merge order allows after the preceding piece. Both match SentencePiece's own ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from itinera.llm.arrays import range_coverage_mask, offsets_of, ranges
from itinera.llm.documents import chunks, with_results
from itinera.llm.piece_model import SPACE_MARK, PieceModel, read_model
from itinera.llm.suffix_array import SuffixArray
from itinera.llm.word_cache import WordCache, concat_string_bytes
from itinera.operators.blocks import Columns

# Sizes of a batch, the word cache and one suffix array. They trade memory for speed and do not affect the output ids.
ENCODE_BYTES = 2**21
CACHE_BYTES = 2**23
INDEX_BYTES = 2**19
LONG_WORD_BYTES = 2**11


@dataclass(frozen=True)
class _Edges:
    """Segmentation lattice edges: `pieces[i]` spans `starts[i]` to `ends[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class PieceCodec:
    """Encodes and decodes batches with one model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._cache = WordCache(self._encode_words, CACHE_BYTES)

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. A null yields an empty list."""
        raw, offsets = concat_string_bytes(self.model.normalise(strings))
        data = np.frombuffer(raw + bytes(2), np.uint8)
        marker = SPACE_MARK.encode()
        is_word_start = (
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        is_word_start[len(marker) :] &= ~is_word_start[: -len(marker)]
        return self._cache.encode_texts(
            raw, offsets, is_word_start & self.model.splits_at_spaces
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        model = self.model
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < model.size), ids, model.unknown_id)
        raw, offsets = concat_string_bytes(model.surfaces.take(ids))
        bounds = offsets[
            offsets_of(pc.list_value_length(lists).fill_null(0).to_numpy())
        ]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        if model.adds_space:
            first_nonempty = (
                np.searchsorted(offsets, starts[starts < ends], "right") - 1
            )
            starts[starts < ends] += model.opens_word[ids[first_nonempty]]
        # Split at control ids so that the bytes on either side are never decoded as one character.
        control_offsets = offsets[:-1][np.diff(offsets) == 0]
        row_slices = map(
            slice,
            np.searchsorted(control_offsets, starts),
            np.searchsorted(control_offsets, ends),
        )
        splits = (
            [start, *control_offsets[row_slice], end]
            for start, row_slice, end in zip(starts, row_slices, ends)
        )
        return pa.array(
            [
                "".join(_decode_utf8(raw[lo:hi]) for lo, hi in pairwise(row))
                for row in splits
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._segment_in_parts(chunk) for chunk in chunks(words, INDEX_BYTES)]
        )

    def _segment_in_parts(self, words: pa.Array) -> pa.ListArray:
        """Segment words, vectorising long ones by splitting at positions no edge spans, which every path must visit."""
        if pc.max(pc.binary_length(words)).as_py() <= LONG_WORD_BYTES:
            return self._segment(words)
        _, lengths, symbols = self._symbols(words)
        edges = self._edges(symbols)
        spanned = range_coverage_mask(edges.starts + 1, edges.ends, len(symbols))
        spanned[1:] |= (symbols[1:] == 1) & (symbols[:-1] == 1)
        raw = concat_string_bytes(words)[0]
        is_part_start = ~spanned[symbols > 0]
        splits = np.append(
            np.flatnonzero(np.frombuffer(raw, np.uint8) >> 6 != 2)[is_part_start],
            len(raw),
        )
        parts = pa.Array.from_buffers(
            pa.large_string(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(raw)],
        )
        ids = self._segment(parts)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets_of(is_part_start)[offsets_of(lengths)]), ids.values
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return code points, word lengths, and symbol ids with a 0 sentinel after each word. No piece contains 0."""
        code_points = np.frombuffer(
            concat_string_bytes(words)[0].decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        symbols = self.model.symbols.take(code_points, mode="clip")
        return code_points, lengths, np.insert(symbols, np.cumsum(lengths), 0)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        model, (code_points, lengths, symbols) = self.model, self._symbols(words)
        word_starts = offsets_of(lengths + 1)
        char_positions = ranges(0, lengths + 1)
        columns = self._lattice(
            symbols, char_positions.astype(np.min_scalar_type(lengths.max()))
        )
        best_ids = (
            self._relax_by_merges if model.merge_order else self._relax_by_scores
        )(columns, len(symbols))

        on_path = np.zeros(len(symbols), bool)
        cursors = word_starts[1:] - 1
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - model.lengths[best_ids[cursors]]
            cursors = cursors[char_positions[cursors] > 0]
        is_unknown = on_path & (best_ids == model.unknown_id)
        if not len(model.byte_ids):
            on_path[1:] &= ~(is_unknown[1:] & is_unknown[:-1])
            return pa.ListArray.from_arrays(
                offsets_of(on_path)[word_starts], best_ids[on_path]
            )

        oov_chars = np.insert(code_points, np.cumsum(lengths), 0)[
            np.flatnonzero(is_unknown) - 1
        ]
        counts = on_path.astype(np.int64)
        counts[is_unknown] = np.digitize(oov_chars, [0, 0x80, 0x800, 0x10000])
        ids = np.repeat(best_ids, counts)
        ids[ids == model.unknown_id] = model.byte_ids[
            np.frombuffer(oov_chars.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return pa.ListArray.from_arrays(offsets_of(counts)[word_starts], ids)

    def _edges(self, symbols: np.ndarray) -> _Edges:
        model = self.model
        index = SuffixArray(symbols, model.spellings.shape[1])
        first_matches, counts = index.search(model.spellings)
        oov_idx = np.flatnonzero(symbols == 1)
        starts = np.concatenate(
            [index.suffixes[ranges(first_matches, counts)], oov_idx]
        )
        pieces = np.repeat(
            np.append(model.normal_ids, np.int32(model.unknown_id)),
            np.append(counts, len(oov_idx)),
        )
        return _Edges(starts, starts + model.lengths[pieces], pieces)

    def _lattice(
        self, symbols: np.ndarray, char_positions: np.ndarray
    ) -> Iterator[_Edges]:
        """Yield edges grouped by end position within their word, in ascending order."""
        edges = self._edges(symbols)
        end_positions = char_positions[edges.ends]
        for column in np.split(
            np.argsort(end_positions, kind="stable"),
            np.cumsum(np.bincount(end_positions))[1:-1],
        ):
            yield _Edges(edges.starts[column], edges.ends[column], edges.pieces[column])

    def _relax_by_merges(self, columns: Iterator[_Edges], size: int) -> np.ndarray:
        """Return the last piece in the BPE encoding of the word prefix ending at each position."""
        best_ids = np.full(size, self.model.unknown_id, np.int32)
        for edges in columns:
            valid = self.model.merge_order.stay_apart(
                best_ids[edges.starts], edges.pieces
            )
            best_ids[edges.ends[valid]] = edges.pieces[valid]
        return best_ids

    def _relax_by_scores(self, columns: Iterator[_Edges], size: int) -> np.ndarray:
        """Return the last piece on the Viterbi path to each position, breaking ties by longest piece."""
        best_ids = np.full(size, self.model.unknown_id, np.int32)
        best_scores = np.zeros(size)
        best_starts = np.full(size, size)
        for edges in columns:
            candidate_scores = (
                best_scores[edges.starts] + self.model.scores[edges.pieces]
            )
            best_scores[edges.ends] = -np.inf
            np.maximum.at(best_scores, edges.ends, candidate_scores)
            is_best = candidate_scores == best_scores[edges.ends]
            np.minimum.at(best_starts, edges.ends[is_best], edges.starts[is_best])
            selected = edges.starts == best_starts[edges.ends]
            best_ids[edges.ends[selected]] = edges.pieces[selected]
        return best_ids


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add an `ids` column with each text's piece ids, without BOS or EOS. Null or empty text yields an empty list.

    With `verify`, also add `lossless`, which is true if decoding the ids reproduces the text. The round trip fails if
    normalisation changes the text, the model cannot encode a character, or the text contains `SPACE_MARK`. A long run
    where pieces span every position, such as one repeated letter, cannot be split and takes one step per character.
    """
    codec = PieceCodec(read_model(model_path))

    def encode(strings: pa.Array) -> Columns:
        ids = codec.encode(strings)
        if not verify:
            return {"ids": ids}
        decoded = pa.concat_arrays([codec.decode(chunk) for chunk in chunks(ids)])
        return {"ids": ids, "lossless": pc.equal(decoded, strings.fill_null(""))}

    added_schema = "ids array<int>, lossless boolean" if verify else "ids array<int>"
    return with_results(docs, encode, added_schema, chunk_bytes=ENCODE_BYTES)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add a `text` column decoded from `ids`. A null or empty list yields an empty string.

    Control ids are skipped, null and out-of-range ids decode as unknown, and each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = PieceCodec(read_model(model_path))
    return with_results(
        df, lambda lists: {"text": codec.decode(lists)}, "text string", source="ids"
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
        )
