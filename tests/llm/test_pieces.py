import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from itinera.llm import queries
from itinera.llm.piece_model import read_model
from itinera.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from itinera.llm.suffix_array import SuffixArray
from itinera.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    collect_sorted,
    generate_text,
    stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aaeeinrst  .-=*0\n\tè汉𝔘🦩▁",
    "    ",
    "the",
    "ing",
    "----",
    "<s>",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def write_modified_model(model_path: str, output_dir: Path, change: str) -> str:
    """Write a model variant that uses the public vocabulary with random scores, and return its path."""
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    rng = random.Random(1)
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = (
                -rng.randrange(1, 30 if change == "tied merges" else 4096) / 256
            )
        elif piece.type == piece.BYTE and change == "no byte fallback":
            piece.type, proto.trainer_spec.byte_fallback = piece.CONTROL, False
    if change == "unigram":
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "altered.model")


def test_suffix_array_finds_all_occurrences():
    rng = np.random.default_rng(1)
    text = rng.choice([0, 1, 2, 3000], 4000, p=[0.02, 0.6, 0.3, 0.08])
    patterns = [
        rng.choice([1, 2, 3000], rng.integers(1, 21), p=[0.7, 0.28, 0.02]).tolist()
        for _ in range(150)
    ]
    index = SuffixArray(text, 20)
    symbols = text.tolist()
    starts, counts = index.search(
        np.array([pattern + [0] * (20 - len(pattern)) for pattern in patterns])
    )
    for pattern, start, count in zip(patterns, starts, counts):
        expected = [
            i for i in range(len(text)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.suffixes[start : start + count]) == expected


@pytest.mark.parametrize("change", [None, "tied merges", "no byte fallback", "unigram"])
def test_encoding_matches_sentencepiece(model_path, tmp_path, change):
    path = write_modified_model(model_path, tmp_path, change) if change else model_path
    codec = PieceCodec(read_model(path))
    reference = SentencePieceProcessor(model_file=path)
    unspaced_texts = generate_fuzz_texts(
        5, [fragment for fragment in EDGE_CASE_FRAGMENTS if fragment.strip(" ▁")], 4000
    )
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        generate_fuzz_texts(2000, EDGE_CASE_FRAGMENTS, 40),
        unspaced_texts,
    ):
        assert codec.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == reference.encode([text or "" for text in texts])


def test_long_text_without_spaces_is_chunked_without_changing_ids(
    model_path, monkeypatch
):
    text = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    codec = PieceCodec(read_model(model_path))
    max_offsets, original_lattice = [], codec._lattice
    monkeypatch.setattr(
        codec,
        "_lattice",
        lambda text, offsets: max_offsets.append(offsets.max())
        or original_lattice(text, offsets),
    )
    assert codec.encode(pa.array([text])).to_pylist() == SentencePieceProcessor(
        model_path
    ).encode([text])
    assert max(max_offsets) < 100


def test_decoding_handles_empty_input_and_preserves_conflicting_columns(
    spark, model_path
):
    ids_df = spark.createDataFrame([([],), (None,)], "ids array<int>")
    extra_columns = dict.fromkeys(
        sorted(set(CONFLICTING_COLUMN_NAMES) - {"ids"}), "mine"
    )
    conflicting_df = ids_df.withColumns(
        {name: F.lit(value) for name, value in {**extra_columns, "text": "old"}.items()}
    )
    assert (
        decode_pieces(conflicting_df, model_path).drop("ids").toArrow().to_pylist()
        == [{**extra_columns, "text": ""}] * 2
    )
    assert decode_pieces(ids_df.limit(0), model_path).collect() == []


def test_decoding_arbitrary_ids_matches_sentencepiece(model_path):
    codec = PieceCodec(read_model(model_path))
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        *reference.encode("  a 🦩é\n"),
        *reference.piece_to_id(["▁", "<0x20>", "<0xE2>", "<0x82>"]),
    ]
    sequences = [
        rng.choices([*edge_case_ids, rng.randrange(32_000)], k=rng.randrange(7))
        for _ in range(3000)
    ]
    assert codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in sequences
    ]
    empty_or_invalid = pa.array([None, [], [None], [-1], [10**6]], pa.list_(pa.int32()))
    assert codec.decode(empty_or_invalid).to_pylist() == [
        "",
        "",
        *[reference.decode([0])] * 3,
    ]


def test_encode_decode_round_trip(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(300_000, 1)]
    encoded_df = encode_pieces(documents(spark, texts), model_path, verify=True)
    actual = collect_sorted(
        decode_pieces(encoded_df.drop("text"), model_path).drop("ids")
    )
    assert [row["text"] for row in actual] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row["lossless"] for row in actual] == [
        "▁" not in (text or "") for text in texts
    ]


def test_query_matches_sentencepiece(spark, medium_folder, model_path):
    expected = SentencePieceProcessor(model_file=model_path).encode(
        [doc["text"] for doc in stored_rows(medium_folder)]
    )
    actual = collect_sorted(queries.piece_ids(spark, medium_folder))
    assert [row["ids"] for row in actual] == expected
    assert all(row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in actual)


def test_cache_overflow_does_not_change_ids(model_path, monkeypatch):
    monkeypatch.setattr("itinera.llm.pieces.CACHE_BYTES", 2000)
    codec = PieceCodec(read_model(model_path))
    reference = SentencePieceProcessor(model_file=model_path)
    for texts in (
        [generate_text(size, seed) for seed in range(3)]
        for size in (5, 300, 20, 600, 5)
    ):
        assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
