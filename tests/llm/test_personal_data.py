"""All addresses and numbers here are made up, or are published examples."""

import hashlib
import re

from itinera.llm import queries
from itinera.llm.personal_data import (
    CORE_RECOGNISERS,
    EXTRA_RECOGNISERS,
    find_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_fuzz_texts,
    collect_sorted,
    stored_rows,
)


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str, shortest: int = 16, longest: int = 19) -> bool:
    backwards = digits(match)[::-1]
    total = sum(backwards[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in backwards[1::2]
    )
    return shortest <= len(backwards) <= longest and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = REFERENCE_RULES.items()
    return [
        (kind, *m.span())
        for kind, (rule, valid) in rules
        for m in re.finditer(rule, text or "")
        if valid(m[0])
    ]


def test_core_spans_equal_plain_regular_expressions(spark):
    pieces = [
        *"a_@..+- (1é😀\n",
        "a@b.c",
        "1.2.",
        "255.",
        "256",
        "0000",
        "4111 1111 1111 1111",
        "+1 555",
        "version ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(2500, pieces, 30),
        "a@b.co 😀 1.2.3.4, " * 700,
    ]
    found = collect_sorted(
        find_personal_data(documents(spark, texts), CORE_RECOGNISERS)
    )
    spans = [
        sorted((span["kind"], span["start"], span["end"]) for span in row["spans"])
        for row in found
    ]
    assert spans == [sorted(plain_spans(text)) for text in texts]
    assert {kind for row in spans for kind, _, _ in row} == set(REFERENCE_RULES)
    assert found[-1]["redacted"] == "<EMAIL> 😀 <IP>, " * 700
    assert [row["redacted"] for row in found[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS


def is_iban(match: str) -> bool:
    compact = match.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1
    )


def is_cpf(match: str) -> bool:
    own = digits(match)
    rests = (
        sum(digit * weight for digit, weight in zip(own, range(size + 1, 1, -1))) % 11
        for size in (9, 10)
    )
    return len(set(own)) > 1 and own[9:] == [
        11 - rest if rest > 1 else 0 for rest in rests
    ]


def test_further_spans_equal_plain_checksums_and_context(spark):
    checks = {
        "iban": is_iban,
        "cpf": is_cpf,
        "short_card": lambda match: is_card(match, 13, 15),
        "ssn": lambda match: all(map(int, match.split("-")))
        and not match.startswith("666"),
        "local_phone": bool,
    }

    def plain(text: str):
        for rule in EXTRA_RECOGNISERS:
            gaps = re.split(rule.pattern, text)
            for match, before, after in zip(
                re.finditer(rule.pattern, text), gaps, gaps[1:]
            ):
                nearby = set(re.findall(r"\w+", f"{before[-48:]} {after[:24]}".lower()))
                score = (
                    rule.score
                    + 0.35 * bool(nearby & set(rule.context))
                    - 0.2 * ("order" in nearby)
                )
                if checks[rule.kind](match[0]) and round(score, 2) >= 0.5:
                    yield *match.span(), rule.kind

    numbers = [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "529.982.247-25",
        "378282246310005",
    ]
    numbers += ["078-05-1120", "666-05-1120", "(61) 3333-4444"]
    pieces = [
        *numbers,
        *(number[:-1] + "1" for number in numbers),
        *[" ", "; "] * 9,
        "Card",
        "ssn",
        "tel",
        "order",
    ]
    texts = generate_fuzz_texts(600, pieces, 14)
    found = collect_sorted(
        find_personal_data(documents(spark, texts), EXTRA_RECOGNISERS)
    )
    spans = [
        sorted((span["start"], span["end"], span["kind"]) for span in row["spans"])
        for row in found
    ]
    assert spans == [sorted(plain(text)) for text in texts] and {
        x[2] for row in spans for x in row
    } == set(checks)


def test_checksums_and_context_decide_the_further_kinds(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32, or DE89370400440532013000.": "to <IBAN>, or <IBAN>.",
        "to GB82 WEST 1234 5698 7654 33": None,
        "529.982.247-25 but not 529.982.247-26 or 111.111.111-11": "<CPF> but not 529.982.247-26 or 111.111.111-11",
        "Amex 3782 822463 10005": "Amex <SHORT_CARD>",
        "Amex 3782 822463 10006": None,
        "parcel 3782 822463 10005": None,
        "123-45-6789 is my SSN": "<SSN> is my SSN",
        "part 123-45-6789": None,
        "Call (555) 010-4477": "Call <LOCAL_PHONE>",
        "Call about order 555-010-4477": None,
        "call +1 (555) 010-4477 or 1.2.3.4@example.org": "call <PHONE> or <IP>",
    }
    found = collect_sorted(find_personal_data(documents(spark, list(cases))))
    assert [row["redacted"] for row in found] == [
        after or before for before, after in cases.items()
    ]


def test_context_moves_the_score_both_ways(spark):
    found = collect_sorted(
        find_personal_data(
            documents(spark, ["version 1.2.3.4", "at 1.2.3.4", "SERVER 1.2.3.4"])
        )
    )
    assert [row["spans"][0]["score"] for row in found] == [0.5, 0.7, 1.0]


def test_very_long_runs_neither_overflow_the_stack_nor_take_quadratic_time(spark):
    runs = [
        "7" * 300_000,
        "4 " * 150_000,
        "a" * 300_000,
        "1." * 150_000,
        "a@" + "b." * 150_000,
        "+1" + "(" * 300_000,
    ]
    found = collect_sorted(
        find_personal_data(documents(spark, [f"{run}; x@example.org" for run in runs]))
    )
    assert [len(row["spans"]) for row in found] == [1, 1, 1, 37_501, 2, 1]


def test_the_query_equals_plain_regular_expressions_and_is_one_native_pass(
    spark, medium_folder
):
    result = queries.personal_data_spans(spark, medium_folder)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    for row, doc in zip(
        collect_sorted(result), stored_rows(medium_folder), strict=True
    ):
        spans = plain_spans(doc["text"])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            listed.count(kind) for kind in REFERENCE_RULES
        ]
        assert row["base_sha256"] == hashlib.sha256(
            listed.encode()
        ).hexdigest() and row["spans"].startswith(listed)
