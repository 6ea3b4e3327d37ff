import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from itinera.llm import queries
from itinera.llm.decontamination import BenchmarkIndex, find_contamination
from itinera.llm.texts import Spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    collect_sorted,
    generate_text,
    stored_rows,
    words,
)


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination_search(
    texts, items, ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = plain_words(text)
        for i in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in ngram_index}
    for tokens in map(plain_words, texts):
        windows = ((i, i + n) for n in lengths for i in range(len(tokens) - n + 1))
        spans = [
            (start, end)
            for start, end in windows
            if tuple(tokens[start:end]) in ngram_index
        ]
        matched_ids = {
            item
            for start, end in spans
            for item in ngram_index[tuple(tokens[start:end])]
        } - {None}
        results.append(
            (
                len(tokens),
                len({i for span in spans for i in range(*span)}),
                sorted(map(str, matched_ids)),
            )
        )
    return results


def make_benchmark_df(spark, items):
    return documents(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    ).toDF("item_id", "text")


@pytest.mark.parametrize("bytes_per_pass", [10**6, 250])
def test_single_and_multi_pass_search_match_reference(
    spark, no_broadcast, bytes_per_pass
):
    fragments = ["a ", "B ", "c-", "é, ", "É "]
    items = [
        item
        for item in enumerate(generate_fuzz_texts(24, fragments, 16, seed=5))
        if len(plain_words(item[1])) > 2
    ]
    items += [(30, None), (31, "!"), (32, "Word"), (32, "word"), (None, "la la")]
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(150, fragments, 400)]
    result = collect_sorted(
        find_contamination(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            6,
            20,
            bytes_per_pass,
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in result
    ] == reference_contamination_search(texts, items, 6)
    assert [row["contaminated"] for row in result] == [
        0 < row["n_words"] <= 5 * row["n_hit"] for row in result
    ]


def test_passages_report_character_offsets_and_threshold_is_inclusive(spark):
    item = generate_text(13, 1)
    texts = [f"😀 {item.upper()}! {'x ' * padding}" for padding in (246, 247)] + [
        item[: item.rindex(" ")],
        item.split()[-1],
    ]
    result = collect_sorted(
        find_contamination(
            documents(spark, texts).orderBy("doc_id"),
            make_benchmark_df(spark, [(7, item)]),
        )
    )
    assert [row["contaminated"] for row in result] == [True, False, False, False]
    assert result[0]["passages"] == [
        {"first_word": 1, "end_word": 14, "start": 2, "end": 2 + len(item)}
    ]


def test_skips_most_words_in_long_uncontaminated_text(monkeypatch):
    index = BenchmarkIndex(
        pa.table({"item_id": ["1"], "text": [generate_text(500, 1)]}), 13
    )
    hash_counts, hash_fn = [], Spans.hashes
    monkeypatch.setattr(
        Spans,
        "hashes",
        lambda spans, indices: hash_counts.append(len(indices))
        or hash_fn(spans, indices),
    )
    text = " ".join([*words(100_000, 2), *words(500, 1)[40:60], *words(100_000, 3)])
    assert index.findings(pa.array([text]))["item_ids"].to_pylist() == [["1"]]
    assert sum(hash_counts) < 0.35 * 200_000


def test_resolves_hash_collisions_by_direct_comparison(monkeypatch):
    monkeypatch.setattr(
        Spans, "hashes", lambda spans, indices: np.zeros(len(indices), np.uint64)
    )
    index = BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c d", "a x c"]}), 3
    )
    assert index.findings(pa.array(["a b d", "z b c d", "a x c"]))[
        "item_ids"
    ].to_pylist() == [[], ["1"], ["2"]]


def test_empty_benchmark_produces_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
        )
        .where("n_hit > 0")
        .count()
        == 0
    )


def test_contamination_query_matches_reference(spark, medium_folder):
    items = [
        (row["item_id"], row["text"]) for row in stored_rows(medium_folder, "benchmark")
    ]
    expected = reference_contamination_search(
        [doc["text"] for doc in stored_rows(medium_folder)], items, 13
    )
    result = collect_sorted(queries.benchmark_contamination(spark, medium_folder))
    assert any(row["contaminated"] for row in result)
    for row, (n_words, n_hit, matched_ids) in zip(result, expected, strict=True):
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert list(row.values())[1:] == [
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        ]
