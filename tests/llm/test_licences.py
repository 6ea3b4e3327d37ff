import random
import textwrap
from itertools import combinations, pairwise
from unittest import mock

import pyarrow as pa
import pytest

from itinera.llm import queries
from itinera.llm.licence_templates import TEMPLATES
from itinera.llm.licences import LicenceIndex, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    generate_text,
    stored_rows,
)

LONGEST_TEMPLATES = dict(
    template[:2]
    for template in sorted(TEMPLATES, key=lambda template: len(template[1]))
)


def plain_matches(
    text: str, templates: list[tuple[str, str]], min_score: float
) -> list[tuple[str, float]]:
    """Find licence matches by scoring every word span against every template with the bigram Dice coefficient."""
    bigram_sets = sorted(
        ((name, set(pairwise(body.split()))) for name, body in templates),
        key=lambda t: (len(t[1]), t),
    )
    words, candidates, selected = text.split(), [], []
    for first, last in combinations(range(len(words)), 2):
        bigrams = list(pairwise(words[first : last + 1]))
        span_set = set(bigrams)
        scores = [
            2 * len(span_set & template_set) / (len(span_set) + len(template_set))
            for _, template_set in bigram_sets
        ]
        best = scores.index(max(scores))
        name, template_set = bigram_sets[best]
        if scores[best] >= min_score and all(
            bigram in template_set and bigrams.count(bigram) == 1
            for bigram in (bigrams[0], bigrams[-1])
        ):
            candidates.append(
                (-len(span_set & template_set), -scores[best], best, first, last, name)
            )
    for _, neg_score, _, first, last, name in sorted(candidates):
        if all(last < start or end < first for start, end, *_ in selected):
            span_set, unmatched = set(pairwise(words[first : last + 1])), set(
                range(len(words))
            )
            unmatched -= {
                i for start, end, *_ in selected for i in range(start, end + 1)
            }
            while (
                first - 1 in unmatched and (words[first - 1], words[first]) in span_set
            ):
                first -= 1
            while last + 1 in unmatched and (words[last], words[last + 1]) in span_set:
                last += 1
            selected.append((first, last, name, -neg_score))
    return [match[2:] for match in sorted(selected)]


@pytest.mark.parametrize("least", [0.3, 0.8, 1.0])
def test_size_filtering_preserves_all_matches(monkeypatch, least):
    monkeypatch.setattr("itinera.llm.licences.POSTINGS_AT_ONCE", 200)
    rng = random.Random(1)
    templates = [(f"L{n}", generate_text(1 + 2 * n, n, 40)) for n in range(40)]
    texts = [
        apply_random_edits(
            f"{rng.choice(templates)[1]} {generate_text(n % 5, n, 40)}".strip(),
            n % 2,
            n,
        )
        for n in range(500)
    ]
    result = (
        LicenceIndex(templates, least).matches(pa.array(texts))["matches"].to_pylist()
    )
    expected = [plain_matches(text, templates, least) for text in texts]
    assert [
        [(match["licence"], match["dice"]) for match in matches] for matches in result
    ] == expected
    assert any(result) and not all(result)


def test_detects_licences_in_comments_sentences_and_at_end_of_long_texts(spark):
    comment_body = textwrap.indent(
        textwrap.fill(" ".join(LONGEST_TEMPLATES["BSD-3-Clause"].split()), 60), " * "
    )
    cases = {
        f"/* Copyright 2020 Example\n *\n{comment_body}\n */\n{generate_text(900, 1)}": [
            "BSD-3-Clause"
        ],
        LONGEST_TEMPLATES["BSD-2-Clause"].replace(
            "THE COPYRIGHT HOLDER", "EXAMPLE INC"
        ): ["BSD-2-Clause"],
        f"{generate_text(50, 2)}\n{LONGEST_TEMPLATES['GPL-2.0']}\n{generate_text(50, 3)}\n{LONGEST_TEMPLATES['MIT']}": [
            "GPL-2.0",
            "MIT",
        ],
        f"© 2021 Ação. All rights reserved. {generate_text(40, 4)}": [
            "All-Rights-Reserved"
        ],
        f"{generate_text(300_000, 5)}\nRELEASED under the “MIT” licence!": ["MIT"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "The prisoner was released under the terms of a licence.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    result = collect_sorted(scan_licences(documents(spark, list(cases))))
    assert [row["licences"] for row in result] == list(cases.values())
    [match] = result[3]["matches"]
    assert result[3]["text"][match["start"] : match["end"]] == "All rights reserved"


def test_fully_matches_every_template_embedded_in_longer_sentence():
    texts = [
        f"{generate_text(150, 1)} {' '.join(text.split()).rstrip('.')} {generate_text(150, 2)}"
        for _, text, *_ in TEMPLATES
    ]
    index = LicenceIndex(TEMPLATES, 0.8)
    for (licence, *_), text, matches in zip(
        TEMPLATES, texts, index.matches(pa.array(texts))["matches"].to_pylist()
    ):
        end = len(text.removesuffix(generate_text(150, 2)).rstrip(" /"))
        assert matches == [
            {
                "licence": licence,
                "dice": 1.0,
                "start": len(generate_text(150, 1)) + 1,
                "end": end,
            }
        ]
    result = index.matches(
        pa.array(
            [
                "This project is licensed under the MIT License.",
                "All rights",
                "reserved",
            ]
        )
    )
    assert result["matches"].to_pylist() == [
        [{"licence": "MIT", "dice": 1.0, "start": 16, "end": 46}],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "notice",
    [
        *(
            f"SPDX-License-Identifier: {name}"
            for name in ("LicenseRef-Proprietary", "UNLICENSED", "SSPL-1.0")
        ),
        "SPDX-License-Identifier: EPL-2.0",
        "This work is licensed under the terms of a paid commercial agreement.",
        "Licensed under the Apache License, Version 1.1",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
        LONGEST_TEMPLATES["GPL-2.0"].replace("version 2", "version 1"),
    ],
    ids=lambda notice: notice[-24:],
)
def test_notice_with_unrecognised_name_or_version_is_unknown(notice):
    [matches] = (
        LicenceIndex(TEMPLATES, 0.8).matches(pa.array([notice]))["matches"].to_pylist()
    )
    assert [match["licence"] for match in matches] == ["unknown"]


def test_verbatim_licence_needs_only_one_similarity_lookup():
    index = LicenceIndex(TEMPLATES, 0.8)
    names = ["MIT", "BSD-3-Clause", "Apache-2.0"]
    with mock.patch.object(index, "_similar", wraps=index._similar) as similar_spy:
        result = index.matches(
            pa.array(
                [
                    f"{generate_text(20, 1)} {LONGEST_TEMPLATES[name]} {generate_text(20, 2)}"
                    for name in names
                ]
            )
        )
    assert [
        match["licence"] for [match] in result["matches"].to_pylist()
    ] == names and similar_spy.call_count == 3


def test_match_spans_long_run_of_repeated_word():
    # The inserted run of words is synthetic.
    text = (
        LONGEST_TEMPLATES["MIT"]
        .strip()
        .replace("The above", "la " * 5000 + "The above")
    )
    [[match]] = (
        LicenceIndex(TEMPLATES, 0.8)
        .matches(pa.array([f"{text} {generate_text(300, 1)}"]))["matches"]
        .to_pylist()
    )
    assert (match["licence"], match["start"], match["end"]) == ("MIT", 0, len(text) - 1)


def test_breaks_ties_by_identifier_and_ignores_invalid_templates():
    templates = [
        ("B", "use it freely"),
        ("A", "Use it, freely."),
        ("C", "use"),
        ("D", None),
        (None, "use it"),
    ]
    result = (
        LicenceIndex(templates, 0.8)
        .matches(pa.array(["use it freely", "use"]))["matches"]
        .to_pylist()
    )
    assert [[match["licence"] for match in matches] for matches in result] == [
        ["A"],
        [],
    ]
    assert LicenceIndex([], 0.8).matches(pa.array(["use it freely", None]))[
        "matches"
    ].to_pylist() == [[], []]


def test_licence_query_detects_notices_in_corpus(spark, medium_folder):
    keywords = {
        "All-Rights-Reserved": "reserved",
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "gnu general",
        "MIT": "mit license",
    }
    texts = [doc["text"].lower() for doc in stored_rows(medium_folder)]
    expected = [
        [licence for licence, keyword in keywords.items() if keyword in text]
        for text in texts
    ]
    result = collect_sorted(queries.licence_matches(spark, medium_folder))
    assert [row["licences"] for row in result] == expected and any(expected)
