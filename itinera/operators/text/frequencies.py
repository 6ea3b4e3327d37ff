"""Word and phrase frequencies. Map-side partial aggregation prevents boilerplate text from causing skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.text import split_words
from itinera.operators.ranking import top_k, top_k_per_group
from itinera.operators.text.cleaning import explode_tokens

TOP_WORDS, TOP_PHRASES, CLOUD_WORDS = 20, 10, 800


def top_words(documents: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return (rank, word, occurrences) for the `k` most frequent words in `text`, breaking ties by word."""
    counts_df = (
        documents.select(F.explode(split_words("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    return top_k(
        counts_df.toDF("word", "occurrences"), [F.desc("occurrences"), "word"], k
    )


def top_phrases(documents: DataFrame, k: int = TOP_PHRASES) -> DataFrame:
    """Return (rank, phrase, occurrences) for the `k` most frequent full texts, breaking ties by phrase."""
    return top_k(
        documents.groupBy("text").count().toDF("phrase", "occurrences"),
        [F.desc("occurrences"), "phrase"],
        k,
    )


def word_cloud(ranked_df: DataFrame) -> DataFrame:
    """Return (word, occurrences, weight) from `top_words` output, with weights relative to the most frequent word."""
    max_occurrences = F.first("occurrences").over(Window.orderBy("rank"))
    return ranked_df.select(
        "word", "occurrences", (F.col("occurrences") / max_occurrences).alias("weight")
    )


def top_words_per_group(documents: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return (group_col, rank, word, occurrences) for the `k` most frequent `words` in each group."""
    counts_df = (
        explode_tokens(documents, group_col)
        .groupBy(group_col, "token")
        .count()
        .toDF(group_col, "word", "occurrences")
    )
    ranked_df = top_k_per_group(
        counts_df, group_col, [F.desc("occurrences"), "word"], k
    )
    return ranked_df.select(group_col, "rank", "word", "occurrences")


def word_counts(documents: DataFrame) -> DataFrame:
    """Return (word, occurrences, texts) for all `words`; `texts` is the document frequency. Supports streaming."""
    # Prepend each document's distinct words to its full word list, so a single aggregation yields both counts.
    words_df = documents.selectExpr("words", "array_distinct(words) AS once")
    exploded_df = words_df.selectExpr(
        "size(once) AS firsts", "posexplode(concat(once, words)) AS (position, word)"
    )
    agg_exprs = (
        "count_if(position >= firsts) AS occurrences",
        "count_if(position < firsts) AS texts",
    )
    return exploded_df.groupBy("word").agg(*map(F.expr, agg_exprs))


def dominant_phrases(documents: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return (phrase, estimate, n_documents) for texts that make up at least 1 / `inverse_support` of the documents.

    The long tail of rare texts is never shuffled. The first pass builds a frequent-items sketch of about
    `inverse_support` text hashes, which has no false negatives. The second counts only those candidates, so the
    estimates are exact.
    """
    num_docs = documents.count()
    candidates = (
        documents.select(F.xxhash64("text").alias("hash"))
        .freqItems(["hash"], 1 / (inverse_support + 2))
        .first()[0]
    )
    is_candidate = (
        f"xxhash64(text) IN ({', '.join(f'{value}L' for value in candidates)})"
        if candidates
        else "false"
    )
    counts_df = (
        documents.where(is_candidate)
        .groupBy("text")
        .count()
        .where(f"count * {inverse_support} >= {num_docs}L")
    )
    return counts_df.selectExpr(
        "text AS phrase", "count AS estimate", f"{num_docs}L AS n_documents"
    )
