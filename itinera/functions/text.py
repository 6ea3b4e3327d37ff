"""Text normalisation and tokenization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for single-line markup tags; links, mentions and `&amp;`; whitespace-delimited words; and terms.
MARKUP = r"<[^>\n]*+>"
LINKS = r"&amp;|(?:https?://|@)[^ \t\n\r]*+"
WORD = r"[^ \t\n\r]++"
TERM = r"[\p{L}\p{N}_]{2,}+"

# Matches already cleaned text, which can be tokenized several times faster by splitting on spaces.
_PLAIN_TERMS_PATTERN = r"^[a-z]{2,}+(?: [a-z]{2,}+)*+\z"

# Latin-1 characters decompose into exactly one character, except the three fractions.
_ONE_TO_ONE_CHAR_RANGES = r"\x00-\xBB\xBF-\xFF"
_CODE_POINT_LIMIT = 0x20000


def drop_accents(text: Column) -> Column:
    """Apply NFKD normalisation and drop combining marks: `ç` becomes `c`, `º` becomes `o`, `ﬁ` becomes `fi`.

    Nearly all text is Latin-1 and needs only one `translate`. Only the rest is scanned for ligatures and combining marks.
    """
    single_char_map = {
        char: replacement
        for char, replacement in _decompositions().items()
        if len(replacement) == 1
    }
    multi_char_lookup = F.lit(
        "".join(
            f"\n{c}\t{replacement}"
            for c, replacement in _decompositions().items()
            if len(replacement) > 1
        )
    )

    def expand_segment(segment: Column) -> Column:
        lookup_key = F.concat(F.lit("\n"), segment, F.lit("\t"))
        expansion = F.substring_index(
            F.call_function(
                "substring_index", multi_char_lookup, lookup_key, F.lit(-1)
            ),
            "\n",
            1,
        )
        return F.when(expansion == "", segment).otherwise(expansion)

    segments = F.regexp_extract_all(
        text, F.lit(rf"[{_ONE_TO_ONE_CHAR_RANGES}]++|\P{{M}}"), 0
    )
    expanded_text = F.when(
        text.rlike(f"[^{_ONE_TO_ONE_CHAR_RANGES}]"),
        F.array_join(F.transform(segments, expand_segment), ""),
    ).otherwise(text)
    return F.translate(
        expanded_text, "".join(single_char_map), "".join(single_char_map.values())
    )


def fold_case_and_accents(text: Column) -> Column:
    """Strip accents, convert to lower case and replace `ß` with `ss`."""
    return F.replace(F.lower(drop_accents(text)), F.lit("ß"), F.lit("ss"))


def plain_words(text: Column, drop_links: bool = False) -> Column:
    """Fold case and accents, strip markup and return the runs of a-z in order. Any other character is a separator.

    Unless `drop_links` is set, the letters in links, mentions and entities are kept as words.
    """
    plain_text = F.regexp_replace(fold_case_and_accents(text), MARKUP, "")
    return F.regexp_extract_all(
        F.regexp_replace(plain_text, LINKS, " ") if drop_links else plain_text,
        F.lit("[a-z]++"),
        0,
    )


def split_words(text: str) -> Column:
    """Split on whitespace into non-empty tokens, without normalising them."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def terms(text: str) -> Column:
    """Extract lower-cased tokens of two or more letters, digits or underscores."""
    regex_terms = F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)
    return F.when(
        F.col(text).rlike(_PLAIN_TERMS_PATTERN), F.split(text, " ")
    ).otherwise(regex_terms)


@cache
def _decompositions() -> dict[str, str]:
    """Map each decomposable character to its NFKD form without combining marks."""
    return {
        char: "".join(
            c
            for c in unicodedata.normalize("NFKD", char)
            if unicodedata.category(c)[0] != "M"
        )
        for char in filter(
            unicodedata.decomposition, map(chr, range(_CODE_POINT_LIMIT))
        )
    }
