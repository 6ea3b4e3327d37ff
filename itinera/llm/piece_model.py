"""Load a SentencePiece vocabulary into arrays and validate adjacent pieces against the BPE merge order."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from itinera.llm.arrays import GOLDEN_RATIO_64, HashSet, mix64

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# In a unigram model, an out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
_CACHE_BITS = 21


@dataclass(frozen=True)
class ModelFile:
    """A parsed model file. `normal` maps normal pieces to ids; pieces, scores and surface bytes are indexed by id."""

    content: bytes
    is_bpe: bool
    adds_space: bool
    normal: dict[str, int]
    unknown_id: int
    byte_ids: list[int]
    pieces: list[str]
    scores: list[float]
    surfaces: list[bytes]


def read_model(path: str) -> "PieceModel":
    """Load a BPE or unigram model. The SentencePiece library is only used to parse the file and normalise text."""
    content = Path(path).read_bytes()
    types = ModelProto.SentencePiece
    proto = ModelProto.FromString(content)
    trainer = proto.trainer_spec
    ids = defaultdict(dict)
    for piece_id, piece in enumerate(proto.pieces):
        ids[piece.type][piece.piece] = piece_id
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only BPE and unigram models that put spaces before words are supported"
        )
    if (
        ids[types.USER_DEFINED]
        or ids[types.UNUSED]
        or not set("".join(ids[types.NORMAL])) <= ids[types.NORMAL].keys()
    ):
        raise ValueError(
            "Models with user-defined or unused pieces, or without single characters, are not supported"
        )

    def get_surface_bytes(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == types.BYTE:
            return bytes.fromhex(piece.piece[3:-1])
        special_surfaces = {types.CONTROL: "", types.UNKNOWN: trainer.unk_surface}
        return special_surfaces.get(
            piece.type, piece.piece.replace(SPACE_MARK, " ")
        ).encode()

    model_file = ModelFile(
        content=content,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
        normal=ids[types.NORMAL],
        unknown_id=min(ids[types.UNKNOWN].values()),
        byte_ids=[piece_id for _, piece_id in sorted(ids[types.BYTE].items())],
        pieces=[piece.piece for piece in proto.pieces],
        scores=[piece.score for piece in proto.pieces],
        surfaces=[get_surface_bytes(piece) for piece in proto.pieces],
    )
    return PieceModel(model_file)


class PieceModel:
    """Lookup tables for encoding and decoding."""

    def __init__(self, file: ModelFile):
        self._content = file.content
        self.adds_space = file.adds_space
        vocab = file.normal
        self.size = len(file.pieces)
        self.unknown_id = file.unknown_id
        self.normal_ids = np.array(list(vocab.values()), np.int32)
        self.byte_ids = np.array(file.byte_ids, np.int32)
        self.scores = np.array(file.scores, np.float32)
        self.scores[self.unknown_id] = (
            self.scores[self.normal_ids].min() - UNKNOWN_PENALTY
        )
        self.merge_order = BpePairValidator(vocab, self.scores) if file.is_bpe else None
        self.splits_at_spaces = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab
        )
        self.opens_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in file.pieces]
        )
        self.surfaces = pa.array(file.surfaces, pa.large_binary())
        self.lengths = np.ones(self.size, np.int32)
        self.lengths[self.normal_ids] = [len(piece) for piece in vocab]

        # Map characters to symbol ids starting at 2 (1 is out-of-vocabulary) and encode the normal pieces with them.
        alphabet = {
            character: symbol
            for symbol, character in enumerate(sorted(set("".join(vocab))), 2)
        }
        self.symbols = np.ones(max(map(ord, alphabet)) + 2, np.int32)
        self.symbols[[ord(character) for character in alphabet]] = list(
            alphabet.values()
        )
        self.spellings = np.zeros(
            (len(vocab), max(map(len, vocab))), np.int32, order="F"
        )
        for row, piece in zip(self.spellings, vocab):
            row[: len(piece)] = [alphabet[character] for character in piece]

    def normalise(self, strings: pa.Array) -> pa.Array:
        """Apply the model's normalisation, which replaces spaces with `SPACE_MARK`. Nulls are treated as empty."""
        return pa.array(
            [self._normaliser.normalize(text or "") for text in strings.to_pylist()],
            pa.large_string(),
        )

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)


class BpePairValidator:
    """Checks whether BPE-encoding the concatenation of two pieces yields the same two pieces.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair passes this check (Berglund and
    van der Merwe, 2023). Each piece's merge history is stored: the merge scores, and the first and last part before
    each merge. The check replays both histories and looks for a higher-priority merge across the boundary. An id with
    no history, such as the unknown id, never merges.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        shape = (len(scores), max(map(len, ids)))
        self._size = len(scores)
        self._merge_scores = np.full(shape, -np.inf, np.float32)
        self._firsts = np.repeat(
            np.arange(self._size, dtype=np.int32), shape[1]
        ).reshape(shape)
        self._lasts, self._reachable = self._firsts.copy(), np.ones(self._size, bool)
        piece_scores = dict(zip(ids, scores[list(ids.values())].tolist()))
        merges = []
        for piece, piece_id in ids.items():
            self._record(piece, piece_id, ids, piece_scores)
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            merges += [
                (ids[a] * self._size + ids[b], piece_id)
                for a, b in splits
                if a in ids and b in ids
            ]
        pair_keys, merged_ids = np.array(merges, np.uint64).reshape(-1, 2).T
        self._joins = HashSet(mix64(pair_keys))
        self._join_scores = scores[merged_ids[np.argsort(mix64(pair_keys))]]

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the valid id pairs. Results are stored in a fixed-size cache as `2 * pair_key + valid`."""
        pair_keys = left_ids.astype(np.int64) * self._size + right_ids
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                2 * unique_keys + self._replay(*np.divmod(unique_keys, self._size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(2**_CACHE_BITS, -1)

    def _record(
        self,
        piece: str,
        piece_id: int,
        ids: dict[str, int],
        piece_scores: dict[str, float],
    ) -> None:
        parts = list(piece)
        for step in range(len(piece) - 1):
            pair_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            best = pair_scores.index(max(pair_scores))
            if pair_scores[best] == -np.inf:
                self._reachable[piece_id] = False
                return
            self._firsts[piece_id, step], self._lasts[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            self._merge_scores[piece_id, step] = pair_scores[best]
            parts[best : best + 2] = [parts[best] + parts[best + 1]]

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        valid = self._reachable[left_ids] & self._reachable[right_ids]
        pending = np.flatnonzero(valid)
        max_steps = self._merge_scores.shape[1]
        left_pos = left_ids[pending] * max_steps
        right_pos = right_ids[pending] * max_steps
        while len(pending):
            left_score = self._merge_scores.take(left_pos)
            right_score = self._merge_scores.take(right_pos)
            boundary_keys = self._lasts.take(left_pos).astype(
                np.int64
            ) * self._size + self._firsts.take(right_pos)
            hits, merge_idx = self._joins.find(mix64(boundary_keys.view(np.uint64)))
            boundary_score = self._join_scores[merge_idx]
            # Break score ties in favour of the leftmost merge.
            valid[
                pending[
                    hits[
                        (boundary_score > left_score[hits])
                        & (boundary_score >= right_score[hits])
                    ]
                ]
            ] = False
            active = valid[pending] & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            pending = pending[active]
            left_pos = (left_pos + advance_left)[active]
            right_pos = (right_pos + ~advance_left)[active]
        return valid
