import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from itinera.llm import queries
from itinera.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from itinera.llm.token_store import TokenStore, write_token_store
from itinera.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    collect_sorted,
    generate_text,
    stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"ab Z é×ß ʼ汉😀1.,'!\n\n\t\r   \u0085 ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def library_ids(texts, name=queries.BYTE_VOCABULARY) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_despite_cache_overflow(monkeypatch, name):
    monkeypatch.setattr("itinera.llm.word_cache.MAX_CACHE_BYTES", 50_000)
    encoder = TextEncoder(resolve_tokenizer_path(name))
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        *(
            generate_fuzz_texts(1500, EDGE_CASE_FRAGMENTS, 25, seed)
            for seed in range(3)
        ),
        EDGE_CASE_TEXTS,
    ):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == library_ids(
            texts, name
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 8, 100, 70_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    slots = slot_indices(keys, find_pilots(keys)[bucket_indices(keys, size)], size)
    assert sorted(slots.tolist()) == list(range(size))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_ids_in_order_and_support_key_lookup(
    spark, tmp_path, end_id, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        *(generate_text(20, seed) for seed in range(60)),
    ]
    keys = (
        [-(2**63), *range(-30, 45 * 7, 7)][:50]
        + list(range(10**12, 10**12 + len(texts) - 51))
        + [2**63 - 1]
    )
    expected = [[*ids, end_id] for ids in library_ids(texts)]
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    write_token_store(
        documents(spark, texts, keys),
        str(tmp_path),
        tokenizer_path,
        end_id,
        shards=5,
        keys_per_part=2,
    )

    store = TokenStore.open(str(tmp_path))
    shards = sorted(Path(tmp_path, "shards").iterdir())
    assert len(shards) == 5 and (store.n_documents, store.id_type) == (
        len(texts),
        id_type,
    )
    assert np.concatenate(
        [np.fromfile(shard, id_type) for shard in shards]
    ).tolist() == sum(expected, [])
    assert [store.get(key).tolist() for key in keys] == expected
    assert not any(store.get(key) is not None for key in range(1000, 1500))
    fetched = collect_sorted(
        store.fetch(documents(spark, [""] * (len(keys) + 2), [*keys, 999, None]))
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in fetched] == expected
    assert [row["start"] for row in fetched] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()


def test_write_deduplicates_keys_and_fails_if_store_exists(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs = documents(
        spark, ["b", "a", "a", "a", "a", "no key", "c"], [1, 1, 1, 1, 1, None, 2]
    )
    write_args = str(tmp_path), resolve_tokenizer_path(queries.BYTE_VOCABULARY), 2
    store = write_token_store(docs, *write_args, shards=1)
    assert [store.get(key).tolist()[:-1] for key in (1, 2)] == library_ids(
        ["a", "c"]
    ) and store.n_tokens == 4
    with pytest.raises(FileExistsError):
        write_token_store(docs, *write_args)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.BYTE_VOCABULARY),
        2,
    )
    assert store.get(0) is None and store.fetch(documents(spark, ["a"])).count() == 0


def test_query_matches_reference_tokenizer(spark, small_folder):
    docs, start = stored_rows(small_folder), 0
    actual = collect_sorted(queries.token_shards(spark, small_folder))
    for row, doc, ids in zip(
        actual, docs, library_ids(doc["text"] for doc in docs), strict=True
    ):
        checksum = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert row == {
            "doc_id": doc["doc_id"],
            "start": start,
            "n_tokens": len(ids) + 1,
            "ids_crc32": checksum,
        }
        start += len(ids) + 1
