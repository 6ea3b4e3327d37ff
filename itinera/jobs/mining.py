"""Text mining of urgent trip justifications: build the cleaned corpus and its word and phrase frequencies."""

from functools import partial

from pyspark.sql import DataFrame

from itinera.operators.text import frequencies
from itinera.operators.text.cleaning import Lexicon, build_corpus, urgent_words
from itinera.operators.text.stopwords import merge_stop_lists
from itinera.session import run_concurrently
from itinera.sources.csv_files import write_corpus
from itinera.sources.scratch import checkpointed
from itinera.sources.warehouse import Transaction, Warehouse

CORPUS_TABLE = "corpus"
CORPUS_FILE = "corpus_csv"


def urgent_corpus(
    trip_extract_df: DataFrame,
    stop_lists_df: DataFrame,
    lexicon: Lexicon | None = None,
    thorough: bool = False,
) -> DataFrame:
    """Return (row_id, text) for urgent rows that are non-empty after cleaning, stop word removal and lemmatisation.

    `thorough` also removes links, mentions and entities, and matches domain stop words across spelling variants.
    """
    stopwords = merge_stop_lists(stop_lists_df, fold_domain=thorough)
    return build_corpus(
        urgent_words(trip_extract_df, drop_links=thorough), "row_id", stopwords, lexicon
    )


def publish_corpus(corpus: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the corpus table, its CSV export, and the word, phrase and word-cloud tables in one commit."""
    with warehouse.change() as change:
        change.replace(CORPUS_TABLE, corpus)
        stored_df = change.read(CORPUS_TABLE)
        write_tasks = [
            partial(change.export, CORPUS_FILE, partial(write_corpus, stored_df)),
            partial(change.replace, "top_phrases", frequencies.top_phrases(stored_df)),
            partial(_write_word_counts, stored_df, change),
        ]
        run_concurrently(warehouse.spark, write_tasks)
    return stored_df


def _write_word_counts(corpus: DataFrame, change: Transaction) -> None:
    ranked_words_df = checkpointed(
        frequencies.top_words(corpus, frequencies.CLOUD_WORDS)
    )
    change.replace("word_cloud", frequencies.word_cloud(ranked_words_df))
    change.replace(
        "top_words", ranked_words_df.where(f"rank <= {frequencies.TOP_WORDS}")
    )
