"""Streaming jobs for trip justifications and their vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from itinera.operators.text.cleaning import urgent_words
from itinera.operators.text.frequencies import word_counts
from itinera.operators.vectors.centres import assign_nearest_centre
from itinera.session import run_concurrently
from itinera.sources.partitioning import range_partitioning
from itinera.sources.scratch import cached
from itinera.sources.warehouse import Transaction
from itinera.streaming.sink import Sink, add_to_totals

WORD_COUNTS = "urgent_word_counts"
THEME_ASSIGNMENTS = "theme_assignments"
THEME_TOTALS = "theme_totals"


def count_urgent_words(
    trip_extract: DataFrame, stopwords: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain (word, occurrences, texts) counts for the cleaned justifications of urgent trips, excluding stop words."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        # Filter after aggregating, when each stop word is a single row rather than a hot join key.
        txn.upsert(WORD_COUNTS, batch_df.join(stopwords, "word", "left_anti"), ["word"])

    return sink.start(
        WORD_COUNTS, word_counts(urgent_words(trip_extract)), write_batch, "update"
    )


def assign_themes(points: DataFrame, centres: DataFrame, sink: Sink) -> StreamingQuery:
    """Assign each (doc_id, vector, theme) row to the `cluster` of its nearest fixed centre and maintain cluster totals.

    The totals are `points`, `total_distance` and `agreeing` (the number of points whose cluster matches their `theme`).
    A rising mean distance or falling agreement indicates that the centres are stale.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with cached(
            assign_nearest_centre(batch_df, centres).select(
                "doc_id", "theme", "cluster", "distance"
            )
        ) as assignments:
            increments = assignments.selectExpr(
                "cluster",
                "1L AS points",
                "distance AS total_distance",
                "bigint(theme <=> cluster) AS agreeing",
            )
            writes = [
                lambda: txn.append(
                    THEME_ASSIGNMENTS, assignments, range_partitioning("doc_id")
                ),
                lambda: add_to_totals(txn, THEME_TOTALS, increments, ["cluster"]),
            ]
            run_concurrently(txn.spark, writes)

    return sink.start(THEME_ASSIGNMENTS, points, write_batch)
