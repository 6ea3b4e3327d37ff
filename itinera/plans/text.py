"""Text cleaning and frequency analysis for the justifications of urgent trips."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.text import split_words
from itinera.jobs.mining import CORPUS_FILE, publish_corpus, urgent_corpus
from itinera.layouts import TRIP
from itinera.operators.sampling import exact_samples
from itinera.operators.text import cleaning, frequencies
from itinera.operators.text.stopwords import listed_stopwords, merge_stop_lists
from itinera.operators.text.tfidf import to_documents
from itinera.sources.csv_files import read_corpus_texts, write_corpus
from itinera.sources.folder import read_table
from itinera.sources.warehouse import Warehouse

SAMPLE_SIZES = (100, 10_000, 40_000, 120_000)


def read_lexicon(spark: SparkSession, folder: str) -> cleaning.Lexicon:
    """Read the part-of-speech tag and lemma lookup tables from `folder`."""
    return cleaning.Lexicon(
        read_table(spark, folder, "tag_lexicon"),
        read_table(spark, folder, "lemma_lexicon"),
    )


def mine_urgent_justifications(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the cleaned, lemmatised corpus file with its word and phrase counts, and return the corpus."""
    trips = read_table(spark, folder, TRIP.table)
    stop_lists = read_table(spark, folder, "stop_lists")
    return publish_corpus(
        urgent_corpus(trips, stop_lists, read_lexicon(spark, folder)),
        Warehouse(spark, target),
    )


def clean_justifications(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the justifications of urgent trips to lower-case words. URLs are tokenised rather than removed."""
    tokenised = cleaning.urgent_words(read_table(spark, folder, TRIP.table))
    return tokenised.select("row_id", F.array_join("words", " ").alias("text"))


def clean_justifications_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise justifications, removing URLs, mentions, HTML entities and stop words (matched in normalised form)."""
    tokenised = cleaning.urgent_words(
        read_table(spark, folder, TRIP.table), drop_links=True
    )
    stopwords = merge_stop_lists(
        read_table(spark, folder, "stop_lists"), fold_domain=True
    )
    content_words = cleaning.without_stopwords(tokenised, "row_id", stopwords)
    return content_words.select("row_id", F.array_join("words", " ").alias("text"))


def build_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all stop lists into one sorted list, flagging entries that can never match a token."""
    return listed_stopwords(merge_stop_lists(read_table(spark, folder, "stop_lists")))


def tag_and_lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token in the corpus with its part of speech and lemma."""
    tokens = cleaning.explode_tokens(
        _corpus(spark, folder).withColumn("words", split_words("text")), "doc_id"
    )
    return cleaning.with_lemmas(tokens, "doc_id", read_lexicon(spark, folder))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words in the corpus."""
    return frequencies.top_words(_corpus(spark, folder))


def phrase_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent full justification texts in the corpus."""
    return frequencies.top_phrases(_corpus(spark, folder))


def word_cloud_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 800 most frequent words with their relative weights for the word cloud."""
    return frequencies.word_cloud(
        frequencies.top_words(_corpus(spark, folder), frequencies.CLOUD_WORDS)
    )


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the justifications that each account for at least 0.5% of the corpus."""
    return frequencies.dominant_phrases(_corpus(spark, folder))


def top_words_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words in each requesting agency's urgency justifications, excluding stop words."""
    tokenised = cleaning.urgent_words(read_table(spark, folder, TRIP.table)).where(
        "orgao_id IS NOT NULL"
    )
    content_words = cleaning.without_stopwords(
        tokenised, "row_id", merge_stop_lists(read_table(spark, folder, "stop_lists"))
    )
    return frequencies.top_words_per_group(content_words, "orgao_id")


def sample_corpus(
    spark: SparkSession, folder: str, sizes: Sequence[int] = SAMPLE_SIZES
) -> DataFrame:
    """Draw reproducible random samples of exactly the given sizes from the corpus."""
    return exact_samples(
        to_documents(read_table(spark, folder, "phrase_corpus")), "doc_id", sizes
    )


def corpus_file_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the corpus to CSV, read it back, and count the occurrences of each text."""
    with Warehouse(spark, target).change() as transaction:
        transaction.export(
            CORPUS_FILE,
            partial(write_corpus, read_table(spark, folder, "phrase_corpus")),
        )
    return (
        read_corpus_texts(spark, transaction.paths(CORPUS_FILE)[0])
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_empty_documents(read_table(spark, folder, "phrase_corpus"))
