import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from itinera.llm import collocations, phrase_counts
from itinera.llm.collocations import find_collocations
from itinera.llm.phrase_counts import frequent_phrases
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    generate_text,
)
from tests.rows import make_df, tuples

# Synthetic text covering frequent, rare and nested phrases, and phrases split by punctuation.
TEXT_FRAGMENTS = [
    "New York ",
    "new york city ",
    "A\tb ",
    "é É ",
    "la la la ",
    "of the ",
    ", ",
    ".",
    "\n",
    "\x0c",
    "x",
    " ",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_fuzz_texts(300, TEXT_FRAGMENTS, 30),
    *(generate_text(60, seed, 300) for seed in range(200)),
    *["one rare saying of six words"] * 25,
]
LANGUAGES = [["en", "pt", None, "und", "en"][i % 5] for i in range(len(TEXTS))]


def corpus(spark, texts=TEXTS, languages=LANGUAGES):
    ids = pa.array([i if i % 9 else None for i in range(len(texts))], pa.int64())
    return make_df(
        spark,
        doc_id=ids,
        text=pa.array(texts, pa.string()),
        lang=pa.array(languages, pa.string()),
    )


def plain_counts() -> Counter:
    counts = Counter()
    for text, language in zip(TEXTS, LANGUAGES):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[language or "und", ()] += len(words)
            spans = (
                (i, i + size)
                for size in range(1, 6)
                for i in range(len(words) - size + 1)
            )
            counts.update(
                (language or "und", tuple(words[start:end])) for start, end in spans
            )
    return counts


@pytest.mark.parametrize(("shards", "cells"), [(1, 2**18), (4, 2**18), (2, 2**9)])
def test_counts_are_exact_across_shard_counts_and_with_hash_collisions(
    spark, monkeypatch, shards, cells
):
    for name, value in {
        "MAX_CELLS": cells,
        "BYTES_PER_BUCKET": 2**14,
        "OCCURRENCES_AT_ONCE": 500,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    counts = plain_counts().items()
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= 10 or not words
    ]
    assert tuples(frequent_phrases(corpus(spark).coalesce(2), 10, 5, shards)) == sorted(
        expected
    )


def test_interleaves_phrase_lengths_to_count_frequent_phrases_in_few_passes(
    spark, monkeypatch
):
    steps = []
    count_fn = phrase_counts._CountingContext.count
    monkeypatch.setattr(
        phrase_counts._CountingContext,
        "count",
        lambda *args: steps.append(args[2]) or count_fn(*args),
    )
    result = frequent_phrases(
        corpus(spark, ["a b c d e"] * 400, ["en"] * 400).coalesce(1), 10, 5, shards=4
    )
    assert result.where("words = 5").first()["count"] == 400 and steps == list(range(8))


def test_collocations_match_reference_with_conflicting_columns(spark, no_broadcast):
    counts = plain_counts()
    candidates = {
        key: count for key, count in counts.items() if count >= 10 and len(key[1]) > 1
    }
    expected = {}
    for (lang, words), freq in candidates.items():
        phrase, total = " ".join(words), counts[lang, ()]
        longer_phrases = (
            other
            for (other_lang, other), f in candidates.items()
            if other_lang == lang and len(other) > len(words) and f >= freq
        )
        if not any(f" {phrase} " in f" {' '.join(other)} " for other in longer_phrases):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * freq * total // (x * y), k, x, y) for k, x, y in splits
            )
            expected.setdefault(lang, []).append(
                (
                    -score,
                    -freq,
                    phrase.encode(),
                    (phrase, freq, left, right, total, score),
                )
            )
    ranked = [
        (lang, rank, *row[-1])
        for lang in sorted(expected)
        for rank, row in enumerate(sorted(expected[lang])[:60], 1)
    ]
    docs = (
        corpus(spark)
        .coalesce(2)
        .withColumns(
            dict.fromkeys(
                [*CONFLICTING_COLUMN_NAMES, "shard", "seed", "phrase"], F.lit("mine")
            )
        )
    )
    assert (
        tuples(find_collocations(docs, min_count=10, top=60)) == ranked
        and len(expected["en"]) > 60
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    total = 10**15 + 7
    left = 10**12 + 3
    right = 10**11 + 1
    freq = 10**10 + 9
    rows = [
        ("en", "", 0, total),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, freq),
    ]
    counts = spark.createDataFrame(
        rows, "lang string, phrase string, words int, count bigint"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts)
    assert tuples(find_collocations(counts)) == [
        (
            "en",
            1,
            "x y",
            freq,
            left,
            right,
            total,
            1000 * freq * total // (left * right),
        )
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "..."]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert (
        find_collocations(
            corpus(spark, texts, [None] * len(texts)), min_count=1
        ).collect()
        == []
    )
