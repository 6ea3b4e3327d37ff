"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from itinera.llm.documents import chunks
from itinera.llm.word_cache import WordCache, concat_string_bytes

# `tokenizers` uses about 100 bytes of memory per input byte.
BYTES_PER_CALL = 2**16

_ID_LIST_TYPE = pa.list_(pa.int32())
_LETTERS_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder that matches `tokenizers` with `add_special_tokens=False` and no truncation or padding.

    The vocabulary file is read once at construction and serialised with the tasks. With a plain byte-level vocabulary,
    tokens never cross word boundaries, so texts are split into words and each distinct word is encoded only once.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.id_count = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self._by_word = _is_plain_byte_level(json.loads(self._definition))

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        if not self._by_word:
            return self._encode_texts(strings)
        raw, offsets = concat_string_bytes(strings)
        return self._cache.encode_texts(raw, offsets, _find_safe_split_points(raw))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_texts(self, strings: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for chunk in chunks(strings, BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.fill_null("").to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.chunked_array(encoded_chunks, _ID_LIST_TYPE).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Alphabetic words need no further splitting, so they are passed directly to the BPE model."""
        is_alpha = pc.match_substring_regex(words, _LETTERS_PATTERN)
        raw, offsets = concat_string_bytes(words.filter(is_alpha))
        mapped_text = raw.decode("latin-1").translate(_byte_spellings())
        tokenize = self._tokenizer.model.tokenize
        ids = (
            [token.id for token in tokenize(mapped_text[start:end])]
            for start, end in pairwise(offsets.tolist())
        )
        all_ids = pa.concat_arrays(
            [
                pa.array(ids, _ID_LIST_TYPE),
                self._encode_texts(words.filter(pc.invert(is_alpha))),
            ]
        )
        return all_ids.take(
            np.argsort(np.argsort(~np.asarray(is_alpha), kind="stable"))
        )


def _find_safe_split_points(raw: bytes) -> np.ndarray:
    """Return a mask of bytes before which the byte-level pre-tokenizer always splits, regardless of wider context."""
    padded = np.frombuffer(b"  " + raw, np.uint8)
    current = padded[2:]
    prev = padded[1:-1]
    prev2 = padded[:-2]
    is_visible = (padded > 0x20) & (padded < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    space_after_word = ((current == 0x20) | (current == 0x0A)) & (
        is_visible[1:-1] | (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    punct_after_letter = (
        ((current == ord(".")) | (current == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    return (
        space_after_word
        | punct_after_letter
        | is_visible[:-2] & (prev == 0x0A) & is_visible[2:]
    )


def _byte_spellings() -> dict[int, int]:
    """Build the byte-to-Unicode map: printable bytes map to themselves, the rest to code points from U+0100 upward."""
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    return {byte: byte for byte in range(256)} | {
        byte: 256 + index for index, byte in enumerate(unprintable)
    }


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(re.fullmatch(r"<[\w|/-]+>", token["content"]) for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    )
