"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "word",
    "word",
    "WORD ",
    "two words",
    "  leading and   repeated  spaces \n\n and a trailing one ",
    "a\x00b \x00 \x7f \x1c c\x85d e f   g﻿",
    "Ünïcödé İstanbul ß ǅ naïve é́ 😀😀 𝔘𝔫𝔦 汉字没有空格 ▁mark",
    "line\r\nline\r\nline\nline\n\n \nline",
    "it's 'quoted', isn't it? <|endoftext|> a  <|endoftext|>b </s> #2.",
    "x" * 3000,
    "la " * 2000,
]

# Names the operators use for output columns, intermediate columns and SQL variables.
CONFLICTING_COLUMN_NAMES = """
    a after before block codes component_id contaminated digits ends found gaps gone hits id ids item_ids kept key
    length licences line lines lossless low matches n_hit n_removed n_tokens n_words p part passages place redacted
    score seen size span spans start toxic version words
""".split()


def words(count: int, seed: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "".join("bdfgklmnrs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(n))
        for n in word_ids
    ]


def generate_text(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    return " ".join(words(num_words, seed, vocab_size))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice(
            [[], [f"e{rng.randrange(999)}"], [tokens[i], f"e{rng.randrange(999)}"]]
        )
    return " ".join(tokens)


def generate_fuzz_texts(
    count: int, fragments: Sequence[str], fragment_limit: int, seed: int = 1
) -> list[str]:
    """Generate texts by concatenating randomly sampled fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions. IDs default to each text's index."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    ).repartition(3)


def collect_sorted(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
