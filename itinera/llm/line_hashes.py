"""Normalised lines and their SimHash fingerprints, with SQL alone.

A fingerprint has `BLOCKS` blocks of 64 bits, and each bit is the majority of that bit in the hashes of its voters. If
all of a line's words voted on every bit, one changed word would flip bits in every block. The votes are sparse instead:
the range of hashes is cut into one arc per block, and a block's voters are the five words from the start of its arc. An
edit then leaves most blocks whole, however long the line is. In lines with few words, character trigrams vote.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.matches import let

SIMHASH_BLOCKS = 8

# Trigrams vote in lines below the first length and words from the second on, so that similar lines share one of the
# two bands. Trigrams also vote where words are longer than the third on average, as in scripts without spaces.
SPELT_BELOW, WORDED_FROM, LONG_WORD = 64, 54, 16

# Unrelated lines share many words of at most this many bytes, so such a word votes together with the next.
SHORT_WORD_LENGTH = 4

LINE_KEY_COLUMNS = ("doc_id", "version", "line_no")

# A run of anything but letters, marks and numbers. One quick test passes over letters and digits. The spelt-out number
# lies beyond 16 bits, which makes Java look behind by whole characters.
_WORD_SEPARATOR_PATTERN = (
    r"\P{LD}(?<![\p{M}\p{N}" + "\N{AEGEAN NUMBER ONE}" + r"])[^\p{L}\p{M}\p{N}]*"
)

# The space and the letters and digits of Latin-1. Java tests a class that is spelt out like this by one table lookup.
_PLAIN_CHARACTERS = " " + "".join(filter(str.isalnum, map(chr, range(256))))

_VOTE_NAMES = "abcde"
_HASH_RANGE_STARTS = [
    block * 2**64 // SIMHASH_BLOCKS - 2**63 for block in range(SIMHASH_BLOCKS)
]

# Votes are counted for this many blocks to a method, which keeps each small enough for the JIT compiler.
_BLOCKS_PER_BATCH = 2


def version_key() -> Column:
    """A document's id and, as `version`, a hash of its text, which tells apart different rows with the same id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def raw_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line_no, raw) for every line of a document with an id."""
    versions = docs.where("doc_id IS NOT NULL").select(
        "text", F.inline(F.array(version_key()))
    )
    return versions.selectExpr(
        "doc_id", "version", r"posexplode(split(text, '\n')) AS (line_no, raw)"
    )


def normalise_lines(lines: DataFrame) -> DataFrame:
    """The `raw` lines that have a word, with their lower-cased words between single spaces as `plain`.

    Much prose is plain once its stops and commas are gone, and is spared the costly general pattern.
    """
    bare = lines.selectExpr(
        "*",
        _evaluate_once(
            "replace(replace(concat(' ', lower(raw), ' '), '. ', ' '), ', ', ' ') AS bare"
        ),
    )
    is_plain = f"bare RLIKE r'^[{_PLAIN_CHARACTERS}]*\\z' AND NOT contains(bare, '  ')"
    plain = f"trim(IF({is_plain}, bare, regexp_replace(bare, r'{_WORD_SEPARATOR_PATTERN}', ' '))) AS plain"
    return (
        bare.selectExpr("*", _evaluate_once(plain))
        .where("plain <> ''")
        .drop("raw", "bare")
    )


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line_no, line, length, band, simhash) for every line with a word, once for each of its bands.

    `line` is a 64-bit hash of the normalised line, `length` its number of characters, and `band` counts from 0.
    """
    trigrams = (
        f"regexp_extract_all(substr(concat(' ', plain, ' '), {start}), '...', 0)"
        for start in (1, 2, 3)
    )
    by_trigrams = (
        f"transform(concat({', '.join(trigrams)}), trigram -> xxhash64(trigram))"
    )
    vote = f"(word, after) -> IF(octet_length(word) > {SHORT_WORD_LENGTH}, xxhash64(word), xxhash64(word, after))"
    by_words = f"zip_with(words, slice(words, 2, size(words)), {vote})"
    also_spelt = f"length < {SPELT_BELOW} OR length div {LONG_WORD} > size(words)"
    # As a column, the words would be copied into a row and each taken out of it again.
    worded = let(
        "words",
        "split(plain, ' ')",
        f"IF({also_spelt}, array({by_trigrams}, {by_words}), array({by_words}))",
    )
    bands = f"posexplode(IF(length < {WORDED_FROM}, array({by_trigrams}), {worded})) AS (band, votes)"
    lines = normalise_lines(raw_lines(docs)).selectExpr(
        "*", "xxhash64(plain) AS line", "length(plain) AS length"
    )
    voting = lines.selectExpr(*LINE_KEY_COLUMNS, "line", "length", bands)
    return _with_simhash(
        voting.withColumn("votes", F.sort_array(F.array_distinct("votes")))
    )


def _with_simhash(rows: DataFrame) -> DataFrame:
    """Replace the ascending `votes` by the blocks of `simhash`. After the largest hash comes the smallest again."""
    kept = rows.drop("votes").columns
    count = len(_VOTE_NAMES)
    ring = f"concat(votes, flatten(array_repeat(slice(votes, 1, {count}), {count}))) AS ring"
    marked = f"sort_array(concat(votes, array({', '.join(f'{start}L' for start in _HASH_RANGE_STARTS)}))) AS marked"
    rows = rows.selectExpr(*kept, _evaluate_once(f"{ring}, {marked}"))
    for blocks in batched(range(SIMHASH_BLOCKS), _BLOCKS_PER_BATCH):
        firsts = [
            f"int(array_position(marked, {_HASH_RANGE_STARTS[n]}L)) - {n + 1} AS first_{n}"
            for n in blocks
        ]
        voters = [
            f"nvl(get(ring, first_{n} + {at}), 0L) AS {x}_{n}"
            for n in blocks
            for at, x in enumerate(_VOTE_NAMES)
        ]
        counted = ", ".join(
            f"{_majority_of_five(*(f'{x}_{n}' for x in _VOTE_NAMES))} AS block_{n}"
            for n in blocks
        )
        rows = (
            rows.selectExpr("*", *firsts)
            .selectExpr("*", *voters)
            .selectExpr(*rows.columns, _evaluate_once(counted))
        )
    return rows.selectExpr(
        *kept,
        f"array({', '.join(f'block_{n}' for n in range(SIMHASH_BLOCKS))}) AS simhash",
    )


def _majority_of_five(a: str, b: str, c: str, d: str, e: str) -> str:
    """SQL for all 64 bits at once: two full adders leave two carries and a sum, of which two must be set."""

    def of_three(x: str, y: str, z: str) -> str:
        return f"(({x} & {y}) | ({z} & ({x} | {y})))"

    return of_three(
        of_three(a, b, c),
        of_three(d, e, f"({a} ^ {b} ^ {c})"),
        f"({a} ^ {b} ^ {c} ^ {d} ^ {e})",
    )


def _evaluate_once(columns: str) -> str:
    """These columns from a generator, which unlike a projection is not repeated for each filter that reads them."""
    return f"inline(array(struct({columns})))"
