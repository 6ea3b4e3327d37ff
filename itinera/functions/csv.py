"""SQL expressions that parse the CSV dialect of the extracts.

Fields are delimited by `;` and records by LF or CRLF, except inside a field that starts with a quote, where a doubled
quote is an escaped quote. Spark's built-in parser cannot read a column that holds multiple records, cannot start in the
middle of a file that has quoted line breaks, and does not detect a file that was truncated inside quotes.
"""

# Quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^;\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'


def records(text: str) -> str:
    """Split `text` into an array of records, skipping empty lines."""
    return rf"array_remove(regexp_extract_all({text}, r'({_FIELD}(?:;{_FIELD})*+)(?:\r?\n|\z)', 1), '')"


def ends_inside_quotes(line: str, starts_inside_quotes: bool = False) -> str:
    """Return a predicate that is true if a quoted field is still open at the end of `line`."""
    first_field = (
        f'{_QUOTED_CONTENT}"{_UNQUOTED_CONTENT}'
        if starts_inside_quotes
        else _CLOSED_FIELD
    )
    return rf"(NOT {line} RLIKE r'^{first_field}(?:;{_CLOSED_FIELD})*+\z')"


def fields(record: str) -> str:
    """Split `record` into an array of unquoted, untrimmed fields; empty if it has an unterminated quote."""
    unescaped_content = (
        rf"""replace(regexp_extract(field, r'^"({_QUOTED_CONTENT})"', 1), '""', '"')"""
    )
    unquoted_suffix = rf"""regexp_replace(field, r'^"{_QUOTED_CONTENT}"', '')"""
    raw_fields = rf"regexp_extract_all(concat({record}, ';'), r'({_FIELD});', 1)"
    # The first two branches are fast paths for the common cases: no quotes, or every field quoted without escapes.
    return rf"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ';')
        WHEN {record} RLIKE r'^"[^"]*+"(?:;"[^"]*+")*+\z' THEN regexp_extract_all({record}, r'"([^"]*+)"', 1)
        WHEN {ends_inside_quotes(record)} THEN array()
        ELSE transform({raw_fields}, field -> concat({unescaped_content}, {unquoted_suffix})) END"""
