"""Test the random sampling queries."""

from collections import Counter

import pyarrow.parquet as pq
from itinera.plans.text import SAMPLE_SIZES, sample_corpus
from tests.brute_force import NULL_VALUES
from tests.rows import tuples


def test_corpus_samples_have_exact_sizes_and_are_deterministic(spark, medium_folder):
    rows = pq.read_table(f"{medium_folder}/phrase_corpus.parquet").to_pylist()
    corpus = {
        (row["doc_id"], row["text"])
        for row in rows
        if row["text"] is not None and row["text"] not in NULL_VALUES
    }
    sampled_rows = tuples(sample_corpus(spark, medium_folder))
    assert Counter(size for size, _, _ in set(sampled_rows)) == {
        size: min(size, len(corpus)) for size in SAMPLE_SIZES
    }
    assert {row[1:] for row in sampled_rows} <= corpus and sampled_rows == tuples(
        sample_corpus(spark, medium_folder)
    )
