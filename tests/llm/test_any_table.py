"""Contract tests for how all operators handle empty tables, nulls, duplicate rows and extra columns."""

import pytest
from pyspark.sql import functions as F

from itinera.llm.decontamination import find_contamination
from itinera.llm.jaccard import similarity_groups
from itinera.llm.licences import scan_licences
from itinera.llm.line_dedup import drop_repeated_lines
from itinera.llm.personal_data import find_personal_data
from itinera.llm.pieces import encode_pieces
from itinera.llm.quality import check_quality
from itinera.llm.queries import BYTE_VOCABULARY, PIECE_MODEL
from itinera.llm.secrets import find_secrets, fit_character_model, labelled_samples
from itinera.llm.token_store import write_token_store
from itinera.llm.tokens import resolve_tokenizer_path
from itinera.llm.toxicity import fit_toxicity, score_toxicity
from itinera.sources.scratch import new_scratch_path
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_text


def stored_and_fetched(docs):
    store_path = new_scratch_path(docs.sparkSession, "tokens")
    return write_token_store(
        docs, store_path, resolve_tokenizer_path(BYTE_VOCABULARY), 2
    ).fetch(docs)


# Each entry is (operator, columns it adds, whether it preserves the other input columns).
OPERATORS = {
    "quality": (check_quality, "kept rejected_by", True),
    "tokens": (stored_and_fetched, "start n_tokens ids", False),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.withColumn("item_id", F.col("doc_id"))
        ),
        "n_words passages item_ids n_hit contaminated",
        True,
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_toxicity(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
        ),
        "score",
        True,
    ),
    "pieces": (
        lambda docs: encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)),
        "ids",
        True,
    ),
    "jaccard": (similarity_groups, "n_shingles component_id n_links", False),
    "licences": (scan_licences, "matches licences", True),
    "personal data": (find_personal_data, "spans redacted", True),
    "lines": (drop_repeated_lines, "n_removed", True),
    "secrets": (
        lambda docs: find_secrets(docs, fit_character_model(labelled_samples(docs))),
        "spans redacted",
        True,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_all_output_columns(spark, name):
    operator, added_cols, _ = OPERATORS[name]
    result = operator(documents(spark, []))
    assert result.collect() == [] and set(added_cols.split()) <= set(result.columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, name):
    operator, added_cols, preserves_cols = OPERATORS[name]
    # The email address and the token are fake.
    text = f"{generate_text(30, 1)} x@example.org token=Zq8vX2kP0mW7rT4y\nAll rights reserved"
    docs = documents(
        spark,
        [text, text, None, "", generate_text(9, 2), None],
        [1, 1, 2, 3, None, None],
    )
    result = operator(
        docs.withColumns(
            {
                column: F.expr("IF(doc_id = 1, 'mine', NULL)")
                for column in CONFLICTING_COLUMN_NAMES
            }
        )
    )
    rows = result.toArrow().sort_by("doc_id").to_pylist()
    assert len(set(result.columns)) == len(result.columns) and len(rows) == (
        4 if name == "tokens" else 6
    )
    assert rows[0] == rows[1] and all(
        rows[0][column] != "mine" for column in added_cols.split()
    )
    unchanged_cols = {column for column, value in rows[0].items() if value == "mine"}
    assert unchanged_cols == (
        set(CONFLICTING_COLUMN_NAMES) - set(added_cols.split())
        if preserves_cols
        else set()
    )
