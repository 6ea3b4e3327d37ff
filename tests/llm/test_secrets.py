"""Tests for secret detection. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from itinera.llm import queries
from itinera.llm.secrets import (
    ALPHABET,
    find_secrets,
    fit_character_model,
    labelled_samples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_fuzz_texts,
    collect_sorted,
    stored_rows,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRET_TOKENS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS internationalization
    usr/local/share/applications background-color-secondary calculate_monthly_interest_2024 parseUtf8StringBuffer
    XMLHttpRequestUpload Donaudampfschifffahrtsgesellschaft onBeforeUnloadListener quickBrownFoxJumpsOverLazyDog
""".split()


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, m, group, min_length)
        for kind, pattern, group, min_length in REFERENCE_RULES
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *m.span())
            for kind, m, group, min_length in matches
            if len(m[group]) >= min_length
        ),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def model(spark, small_folder):
    return fit_character_model(
        labelled_samples(queries.read_corpus_table(spark, small_folder))
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = [
        *"\"' :=é😀\nZ",
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "AKIA",
        "ABC123",
        "0123abcd" * 2,
        "x.y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(2500, fragments, 25),
        "f" * 300_000,
        "token" + " " * 300_000 + "= 12345678",
    ]
    actual = collect_sorted(find_secrets(documents(spark, texts), model))
    spans = [
        sorted(
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "random"
        )
        for row in actual
    ]
    assert spans == [sorted(plain_spans(text)) for text in texts]
    assert {kind for row in spans for kind, _, _ in row} == {"assign", "access", "hex"}


def test_model_distinguishes_unseen_random_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        letters[26:] + digits,
        letters[:26] + digits,
        letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        for alphabet in alphabets * 60
    ]
    actual = collect_sorted(
        find_secrets(
            documents(spark, [f"é ({token})." for token in NON_SECRET_TOKENS + keys]),
            model,
        )
    )
    flagged = [row["redacted"] == "é (<RANDOM>)." for row in actual]
    assert [
        token for token, is_flagged in zip(NON_SECRET_TOKENS, flagged) if is_flagged
    ] == []
    assert np.mean(flagged[len(NON_SECRET_TOKENS) :]) >= 0.97


def test_training_labels_determine_which_tokens_are_flagged(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("", False),
        ("é é", True),
        ("aaaa", None),
    ] * 50
    fitted_model = fit_character_model(
        spark.createDataFrame(rows, "text string, is_secret boolean")
    )
    actual = collect_sorted(
        find_secrets(documents(spark, ["xy" * 30, "ab" * 15, "aabb" * 7]), fitted_model)
    )
    assert [[span["kind"] for span in row["spans"]] for row in actual] == [
        [],
        ["random"],
        [],
    ]
    log_ratio = (
        15 * fitted_model.log_ratios[1] + 14 * fitted_model.log_ratios[len(ALPHABET)]
    )
    assert actual[1]["spans"][0]["score"] == pytest.approx(1 / (1 + np.exp(-log_ratio)))


def test_model_fitted_on_no_samples_has_zero_log_ratios(spark):
    assert np.allclose(
        fit_character_model(labelled_samples(documents(spark, [None, ""]))).log_ratios,
        0,
    )


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, medium_folder):
    result = queries.secret_spans(spark, medium_folder)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    for row, doc in zip(
        collect_sorted(result), stored_rows(medium_folder), strict=True
    ):
        serialised = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(doc["text"])
        )
        assert [row[f"n_{kind}"] for kind, *_ in REFERENCE_RULES] == [
            serialised.count(kind) for kind, *_ in REFERENCE_RULES
        ]
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("random")
            )
            == serialised
        )


def test_model_spans_match_reference_log_ratio_sum(spark, medium_folder):
    docs = queries.read_corpus_table(spark, medium_folder)
    fitted_model = fit_character_model(labelled_samples(docs))
    log_ratios = np.round(fitted_model.log_ratios, 4).reshape(len(ALPHABET), -1)

    def is_random(token: str) -> bool:
        codes = [ALPHABET.index(char) for char in token]
        return log_ratios[codes[:-1], codes[1:]].sum() >= 8

    token_matches = (
        re.finditer("[A-Za-z0-9+/=_-]{16,}", doc["text"])
        for doc in stored_rows(medium_folder)
    )
    expected = [
        [match.span() for match in matches if is_random(match[0])]
        for matches in token_matches
    ]
    actual = (row["spans"] for row in collect_sorted(find_secrets(docs, fitted_model)))
    assert [
        [(x["start"], x["end"]) for x in spans if x["kind"] == "random"]
        for spans in actual
    ] == expected
    assert any(expected)
