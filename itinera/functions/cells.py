"""Parse the string cells of an extract into typed values.

Each parser maps a column name, or any SQL expression, to a Spark SQL expression for `selectExpr` or `expr`, so a whole
extract is parsed in a single Spark call. A cell that is missing or does not fully match the expected format parses to
null and never raises an error. Values are not trimmed.
"""

import unicodedata
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

# Strings that represent null in the source files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# The "no information" placeholder is not a null token. Places and agencies capitalise it differently; matching is exact.
UNKNOWN_PLACE = "Sem Informação"
UNKNOWN_AGENCY = "Sem informação"

# Patterns for an agency code, an amount, an hour:minute time and a valid day/month/year calendar date.
CODE_PATTERN = r"-?\d{1,9}"
AMOUNT_PATTERN = r"-?\d{1,12}(?:[,.]\d\d?)?"
TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_DAY_MONTH_PATTERN = r"(?:0?[1-9]|1\d|2[0-8])/(?:0?[1-9]|1[0-2])|(?:29|30)/(?:0?[13-9]|1[0-2])|31/(?:0?[13578]|1[02])"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
DATE_PATTERN = rf"(?:{_DAY_MONTH_PATTERN})/(?!0000)\d{{4}}|29/0?2/(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"

AMOUNT_TYPE = "decimal(14,2)"


@dataclass(frozen=True)
class CellParser:
    """Parser for one cell type: `matches` builds the validation predicate and `convert` converts valid text.

    Keeping them separate lets a job filter with `matches` and then apply `convert`, evaluating each only once.
    """

    matches: Callable[[str], str]
    convert: Callable[[str], str]

    def __call__(self, cell: str) -> str:
        """Return SQL for the parsed value, which is null if the cell is invalid."""
        return f"IF({self.matches(cell)}, {self.convert(cell)}, NULL)"


def quoted(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Format `values` as comma-separated SQL string literals."""
    return ", ".join(map(quoted, values))


def is_present(cell: str) -> str:
    """Return a null-safe predicate that is false for null and for any of `NULL_TOKENS`."""
    return f"({_index_in(cell, NULL_TOKENS)} <=> 0)"


def parse_flag(cell: str, true_value: str) -> str:
    """Parse a boolean: true for exactly `true_value` and false for anything else, including null."""
    return f"({cell} <=> {quoted(true_value)})"


def place(role: str) -> str:
    """Build the (cidade, estado, pais) struct for a role such as `origem_ida`; null if city or country is missing.

    The state is optional because foreign locations have none.
    """
    city = f"cidade_{role}"
    state = f"uf_{role}"
    country = f"pais_{role}"
    place_struct = (
        f"named_struct('cidade', {city}, 'estado', {text(state)}, 'pais', {country})"
    )
    return f"IF({is_present(city)} AND {is_present(country)}, {place_struct}, NULL)"


def parse_timestamp(date_cell: str, time_cell: str) -> str:
    """Combine a valid date and time into a `timestamp_ntz`, ignoring the session time zone; null if either is missing."""
    timestamp = f"try_cast(concat({_to_iso_date(date_cell)}, ' ', {time_cell}) AS timestamp_ntz)"
    return f"IF({is_present(date_cell)} AND {is_present(time_cell)}, {timestamp}, NULL)"


def bounded_text_parser(max_length: int) -> CellParser:
    """Return a parser for text of at most `max_length` characters."""
    return CellParser(
        lambda cell: f"(octet_length({cell}) <= {max_length} OR length({cell}) <= {max_length})",
        str,
    )


def enum_parser(common_spellings: Mapping[str, str], ignoring: str = "") -> CellParser:
    """Return a parser for the enum whose members are the keys of `common_spellings`.

    Text matches a member if it equals it after upper-casing, stripping accents and the characters in `ignoring`, and
    replacing each space with `_`. The common spellings are only a fast path.
    """
    decomposed = {
        c: unicodedata.normalize("NFD", c)
        for c in map(chr, range(0xC0, 0x180))
        if c.isupper()
    }
    accented = {
        letter: parts for letter, parts in decomposed.items() if parts != letter
    }
    chars_to_drop = (
        "".join(sorted({parts[1] for parts in accented.values()})) + ignoring
    )
    translate_args = quoted_list(
        [
            " " + "".join(accented) + chars_to_drop,
            "_" + "".join(parts[0] for parts in accented.values()),
        ]
    )

    def member_index(cell: str) -> str:
        exact_index = _index_in(cell, common_spellings.values())
        return f"IF({exact_index} > 0, {exact_index}, {_index_in(f'translate(upper({cell}), {translate_args})', common_spellings)})"

    members = f"array({quoted_list(common_spellings)})"
    return CellParser(
        lambda cell: f"({member_index(cell)} > 0)",
        lambda cell: f"get({members}, {member_index(cell)} - 1)",
    )


def _index_in(cell: str, values: Iterable[str]) -> str:
    """Return SQL for the 1-based index of the cell in `values`, or 0 if it is not found.

    `IN` lists would make Spark's generated code for a whole extract too large for the JVM to compile.
    """
    return f"find_in_set({cell}, {quoted(','.join(values))})"


def _written_as(pattern: str) -> Callable[[str], str]:
    return lambda cell: rf"({cell} RLIKE r'^(?:{pattern})\z')"


def _to_iso_date(cell: str) -> str:
    month = f"substring_index(substring_index({cell}, '/', 2), '/', -1)"
    return f"concat(substring_index({cell}, '/', -1), '-', {month}, '-', substring_index({cell}, '/', 1))"


text = CellParser(is_present, str)
# The trip's natural key. Zero padding varies by file, so all-digit ids have leading zeros stripped but remain strings.
process_id = CellParser(
    is_present,
    lambda cell: rf"regexp_extract({cell}, r'(?s)^(?:0+(?=\d++\z))?+(.*)', 1)",
)
code = CellParser(_written_as(CODE_PATTERN), lambda cell: f"try_cast({cell} AS int)")
# Parses text such as `1234,56` into an exact decimal. Thousands separators are not accepted.
amount = CellParser(
    _written_as(AMOUNT_PATTERN),
    lambda cell: f"try_cast(replace({cell}, ',', '.') AS {AMOUNT_TYPE})",
)
date = CellParser(
    _written_as(DATE_PATTERN), lambda cell: f"try_cast({_to_iso_date(cell)} AS date)"
)
time_of_day = CellParser(_written_as(TIME_PATTERN), str)
