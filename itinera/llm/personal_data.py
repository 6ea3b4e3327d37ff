"""Finding personal data with SQL alone: a pattern proposes, a checksum confirms, and nearby words adjust the score.

The patterns use possessive quantifiers and begin only where a run begins, so that no text makes Java's matcher recurse
deeply or take quadratic time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.matches import (
    EMPTY_SPANS_SQL,
    let,
    pattern_literal,
    redact_spans,
    find_regex_spans,
)

MIN_SCORE = 0.5

# Number of characters before and after a match to search for context words that raise or lower its score.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.2

# Words suggesting that a nearby number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

_DIGITS_SQL = "regexp_replace(found, '[^0-9]', '')"


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. `valid` is SQL on `found`, the match; `score` holds before context is weighed."""

    kind: str
    pattern: str
    valid: str
    score: float
    context: Sequence[str]

    def spans(self) -> str:
        """Build SQL for the spans of valid matches in `text`."""
        context_window = f"concat(right(before, {CONTEXT_BEFORE}), ' ', left(after, {CONTEXT_AFTER}))"
        adjustment = f"IF({_mentions(self.context)}, {SUPPORT}, 0) - IF({_mentions(_NEGATIVE_CONTEXT_WORDS)}, {DOUBT}, 0)"
        score = let("nearby", context_window, f"least({self.score} + {adjustment}, 1)")
        return find_regex_spans(
            self.kind, self.pattern, f"IF({self.valid}, {score}, NULL)"
        )


def _mentions(words: Sequence[str]) -> str:
    return (
        f"nearby RLIKE {pattern_literal(rf'(?iU)\b(?:{"|".join(words)})\b')}"
        if words
        else "false"
    )


def _digit_sum(digits: str, term: str) -> str:
    """Build SQL that sums `term` over a digit string. `term` can use `digit` and its zero-based index `place`."""
    terms = (
        f"transform(CAST(split({digits}, '') AS array<int>), (digit, place) -> {term})"
    )
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _passes_luhn(min_length: int, max_length: int) -> str:
    total = _digit_sum(
        "reverse(digits)", "IF(place % 2 = 0, digit, 2 * digit - IF(digit > 4, 9, 0))"
    )
    return let(
        "digits",
        _DIGITS_SQL,
        f"IF(length(digits) BETWEEN {min_length} AND {max_length}, {total} % 10 = 0, false)",
    )


def _passes_mod_97() -> str:
    """Build SQL that validates an IBAN checksum (ISO 7064).

    With the first four characters moved to the end and A-Z read as 10-35, the value modulo 97 must be 1.
    """
    step = "(rest, symbol) -> (rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    remainder = (
        f"aggregate(split(concat(substr(compact, 5), left(compact, 4)), ''), 0, {step})"
    )
    return let(
        "compact",
        "replace(found, ' ', '')",
        f"length(compact) BETWEEN 15 AND 34 AND {remainder} = 1",
    )


def _passes_mod_11() -> str:
    """Build SQL that validates the two check digits of a Brazilian CPF.

    Numbers with eleven identical digits are rejected: they pass the checksum but are never issued.
    """
    totals = {
        size: _digit_sum(f"left(digits, {size})", f"digit * ({size + 1} - place)")
        for size in (9, 10)
    }
    checks = (
        f"{total} * 10 % 11 % 10 = int(substr(digits, {size + 1}, 1))"
        for size, total in totals.items()
    )
    return let(
        "digits",
        _DIGITS_SQL,
        " AND ".join(["digits <> repeat(left(digits, 1), 11)", *checks]),
    )


# These base scores are high enough that negative context cannot push them below the default `MIN_SCORE`.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        ("contact", "e-?mail", "mailto", "write"),
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(found, '[.]'), part -> double(part) <= 255)",
        0.7,
        ("address", "client", "host", "ip", "server"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn(16, 19),
        0.75,
        ("card", "cartão", "credit", "debit", "mastercard", "visa"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 8 AND 15",
        0.7,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telefone", "telephone"),
    ),
)

# Recognisers with a base score below `MIN_SCORE` only report matches near one of their context words.
EXTRA_RECOGNISERS = (
    Recogniser(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        _passes_mod_97(),
        0.8,
        ("account", "bank", "iban", "transfer"),
    ),
    Recogniser(
        "cpf",
        r"[0-9](?<![\w.-].)[0-9]{2}(?:\.[0-9]{3}){2}-[0-9]{2}(?!\w)",
        _passes_mod_11(),
        0.75,
        ("cpf",),
    ),
    Recogniser(
        "short_card",
        r"[3-6](?<![\w+].)(?<![0-9][ -].)(?:[ -]?[0-9]){12,}+",
        _passes_luhn(13, 15),
        0.35,
        ("amex", "card", "cartão", "credit", "debit", "diners", "visa"),
    ),
    Recogniser(
        "ssn",
        r"[0-8](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "NOT found RLIKE '^000|^666|-00-|0000$'",
        0.35,
        ("social security", "ssn"),
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{1,4}\)?[ .-][0-9]{3,5}[ .-][0-9]{4}(?![\w-])",
        "true",
        0.3,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telefone", "telephone"),
    ),
)
RECOGNISERS = CORE_RECOGNISERS + EXTRA_RECOGNISERS


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans` (start, end, kind, score) sorted by position, and `redacted`, the text with `<KIND>` for each span.

    Matches of the same kind are leftmost and non-overlapping, and a match that fails validation is dropped without a
    retry. Spans of different kinds may overlap. Null or empty text has no spans and is returned unchanged.
    """
    all_spans = f"concat({', '.join([EMPTY_SPANS_SQL, *(recogniser.spans() for recogniser in recognisers)])})"
    spans = F.expr(
        f"sort_array(filter({all_spans}, span -> span['score'] >= {float(min_score)}D))"
    )
    return docs.withColumn("spans", spans).withColumn(
        "redacted", F.expr(redact_spans("spans"))
    )
