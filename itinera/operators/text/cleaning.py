"""Tokenisation, stop word removal and lemmatisation of urgent trip justifications."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions import cells
from itinera.functions.text import plain_words
from itinera.operators.joins import JoinSpec, lookup, lookup_all
from itinera.operators.sizing import estimated_bytes, repartition_if_small
from itinera.operators.travel.records import IS_URGENT

# Stop lists up to this size are inlined in the query plan; larger ones use an anti join.
MAX_INLINE_STOPWORDS = 10_000

# Values treated as empty text; some exports write nulls as `nan`.
EMPTY_TEXT_VALUES = ("", "nan")

# Maps the first letter of a part-of-speech tag to its word class. Anything else defaults to noun.
WORD_CLASSES = {"J": "adjective", "V": "verb", "R": "adverb"}


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables: `tags` has one (token, tag) per token, `lemmas` one (token, word_class, lemma) per token/class."""

    tags: DataFrame
    lemmas: DataFrame


def urgent_words(trip_extract: DataFrame, drop_links: bool = False) -> DataFrame:
    """Return (row_id, orgao_id, words) for each urgent row, valid or not; `words` is null without a justification."""
    words = plain_words(F.expr(cells.text("justificativa_urgencia")), drop_links)
    agency_id = F.expr(cells.code("orgao_solicitante"))
    urgent_df = trip_extract.where(IS_URGENT)
    urgent_df = (
        urgent_df
        if urgent_df.isStreaming
        else repartition_if_small(urgent_df, "row_id")
    )
    return urgent_df.select("row_id", agency_id.alias("orgao_id"), words.alias("words"))


def explode_tokens(documents: DataFrame, key: str) -> DataFrame:
    """Explode `words` into (key, word_no, token) rows, with a 1-based `word_no`."""
    # With plain `posexplode`, Spark infers a filter for empty arrays and ends up evaluating `words` three times.
    exploded_df = documents.selectExpr(
        key, "posexplode_outer(words) AS (position, token)"
    ).dropna(subset="token")
    return exploded_df.selectExpr(key, "position + 1 AS word_no", "token")


def without_stopwords(
    documents: DataFrame, key: str, stopwords_df: DataFrame
) -> DataFrame:
    """Remove stop words from `words`, preserving order and duplicates. No documents are dropped."""
    literals = [
        cells.quoted(row.word)
        for row in stopwords_df.limit(MAX_INLINE_STOPWORDS + 1).collect()
    ]
    if not literals:
        return documents
    if len(literals) <= MAX_INLINE_STOPWORDS:
        return documents.withColumn(
            "words",
            F.expr(f"filter(words, word -> word NOT IN ({', '.join(literals)}))"),
        )
    filtered_df = lookup(
        explode_tokens(documents, key),
        stopwords_df.toDF("token"),
        "token",
        spread=key,
        how="left_anti",
    )
    joined_df = documents.join(
        _collect_ordered_tokens(filtered_df, key, "token", "kept"), key, "left"
    )
    return joined_df.withColumn(
        "words", F.expr("IF(words IS NULL, NULL, coalesce(kept, array()))")
    ).drop("kept")


def with_lemmas(tokens: DataFrame, key: str, lexicon: Lexicon) -> DataFrame:
    """Add each token's `word_class` and its `lemma` for that class, falling back to the token itself."""
    when_clauses = " ".join(
        f"WHEN '{prefix}' THEN '{word_class}'"
        for prefix, word_class in WORD_CLASSES.items()
    )
    classes_df = lexicon.tags.selectExpr(
        "token", f"CASE left(tag, 1) {when_clauses} ELSE 'noun' END AS word_class"
    )
    untagged_df = lexicon.lemmas.where("word_class = 'noun'").join(
        classes_df, "token", "left_anti"
    )
    lookup_df = classes_df.join(
        lexicon.lemmas, ["token", "word_class"], "left"
    ).unionByName(untagged_df)
    size_bytes = estimated_bytes(lexicon.tags) + estimated_bytes(lexicon.lemmas)
    joined_df = lookup_all(
        tokens, [JoinSpec(lookup_df, ["token"], size=size_bytes)], [key, "word_no"]
    ).fillna({"word_class": "noun"})
    return joined_df.selectExpr(
        *tokens.columns, "word_class", "coalesce(lemma, token) AS lemma"
    )


def build_corpus(
    documents: DataFrame,
    key: str,
    stopwords_df: DataFrame,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Return (key, text) after stop word removal and optional lemmatisation, dropping documents left empty."""
    cleaned_df = without_stopwords(documents, key, stopwords_df)
    if lexicon:
        cleaned_df = _collect_ordered_tokens(
            with_lemmas(explode_tokens(cleaned_df, key), key, lexicon),
            key,
            "lemma",
            "words",
        )
    # Use `explode` instead of a filter: predicate pushdown would evaluate the cleaning expressions twice.
    non_empty_text_expr = f"array_except(array(array_join(words, ' ')), array({cells.quoted_list(EMPTY_TEXT_VALUES)}, NULL))"
    return cleaned_df.selectExpr(key, f"explode({non_empty_text_expr}) AS text")


def drop_empty_documents(documents: DataFrame) -> DataFrame:
    """Drop documents whose `text` is null, empty or `nan`."""
    return documents.where(f"text NOT IN ({cells.quoted_list(EMPTY_TEXT_VALUES)})")


def _collect_ordered_tokens(
    tokens: DataFrame, key: str, token_col: str, name: str
) -> DataFrame:
    """Collect each document's tokens into an array ordered by `word_no`. Group size is bounded by document length."""
    return tokens.groupBy(key).agg(
        F.expr(
            f"sort_array(collect_list(struct(word_no, {token_col}))).{token_col} AS {name}"
        )
    )
