import re
import time
from collections import Counter

import pyarrow as pa
import pytest

from itinera.llm import queries
from itinera.llm.quality import (
    DEFAULT_RULES,
    Measures,
    Rule,
    apply_cascade,
    check_quality,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    collect_sorted,
    generate_text,
    stored_rows,
)


def plain_measures(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_TEXTS,
        *([text] for text in EDGE_CASE_TEXTS[:6]),
        generate_fuzz_texts(400, ["a ", "b ", "é ", "\n", "#", "a b "], 30),
    ],
)
def test_metrics_match_reference(texts):
    batch = Measures(pa.array(texts, pa.string()))
    expected = [plain_measures(text) for text in texts]
    for name in expected[0]:
        assert batch[name].tolist() == [row[name] for row in expected], name


def test_query_matches_reference_metrics_and_quality_labels(spark, medium_folder):
    actual = collect_sorted(queries.quality_verdicts(spark, medium_folder))
    labels = stored_rows(medium_folder, "labels")
    for row, doc in zip(actual, stored_rows(medium_folder), strict=True):
        assert plain_measures(doc["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    rows_by_id = {row["doc_id"]: row for row in actual}
    high_quality, low_quality = (
        [rows_by_id[label["doc_id"]] for label in labels if label["quality"] == value]
        for value in (1, 0)
    )
    assert all(row["kept"] or row["base_failed"] for row in high_quality)
    assert sum(row["kept"] for row in low_quality) <= 0.05 * len(low_quality)


def test_rules_are_ordered_by_marginal_rejections_per_second(spark):
    def slow_predicate(batch):
        deadline = time.thread_time() + 0.05
        while time.thread_time() < deadline:
            pass
        return batch["n_words"] <= 80

    rules = [
        Rule("idle", lambda batch: batch["n_words"] < 0),
        Rule("slow", slow_predicate),
        Rule("quick", lambda batch: batch["n_words"] <= 50),
    ]
    steps = plan_cascade(
        documents(spark, ["w " * count for count in range(1, 101)]), rules
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("quick", 0.5),
        ("slow", 0.6),
        ("idle", 0.0),
    ]
    assert steps[1].seconds > 5 * steps[0].seconds


def test_cascade_skips_rows_rejected_by_earlier_rules(spark):
    def asserting_predicate(batch):
        assert (batch["n_words"] > 1).all()
        return batch["n_words"] > 2

    rules = [
        Rule("short", lambda batch: batch["n_words"] <= 1),
        Rule("long", asserting_predicate),
    ]
    actual = collect_sorted(
        apply_cascade(documents(spark, [None, "a", "a b", "a b c"]).coalesce(1), rules)
    )
    assert [row["rejected_by"] for row in actual] == ["short", "short", None, "long"]


def test_filtering_is_independent_of_rule_order_and_sample(spark):
    clean = generate_text(200, 1)
    low_quality = [
        clean.upper(),
        clean.replace(" ", " | "),
        " ".join(map(str, range(99, 200))),
        clean.replace(" ", "", 188),
    ]
    docs = documents(
        spark,
        [clean, generate_text(200_000, 2, 10**6), *low_quality, *EDGE_CASE_TEXTS[:9]],
    )
    expected = [True, True] + [False] * 13
    assert [
        row["kept"] for row in collect_sorted(check_quality(docs, sample_size=3))
    ] == expected
    assert [
        row["kept"] for row in collect_sorted(apply_cascade(docs, DEFAULT_RULES[::-1]))
    ] == expected
