"""DuckDB reference SQL for the `features` queries."""

from itinera.plans.common_sql import null_if_missing


def _term_counts(table: str, column: str) -> str:
    return rf"""SELECT doc_id, term, count(*) AS term_count FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower({column}), '[\pL\pN_]{{2,}}')) AS term
        FROM {table} WHERE {null_if_missing(column)} IS NOT NULL) GROUP BY ALL"""


_TFIDF_FIT_CTES = f"""
WITH corpus AS (SELECT count({null_if_missing("text")}) AS n FROM phrase_corpus),
counts AS ({_term_counts("phrase_corpus", "text")}),
terms AS (
    SELECT term, count(*) AS df, sum(term_count)::BIGINT AS occurrences, (SELECT n FROM corpus) AS n
    FROM counts GROUP BY term),
fit AS (SELECT *, ln((1 + n) / (1 + df)) + 1 AS factor FROM terms WHERE 100 * df >= n AND 10 * df <= 9 * n)"""
_TFIDF_WEIGHT_EXPR = "term_count * factor / sqrt(sum(pow(term_count * factor, 2)) OVER (PARTITION BY doc_id)) AS weight"

VOCABULARY_SQL = f"""{_TFIDF_FIT_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, df, occurrences FROM fit"""

CLUSTER_COUNT_RANGE_SQL = f"""{_TFIDF_FIT_CTES}
SELECT *, n_documents * n_terms // nullif(non_zeros, 0) AS t, t // 2 AS min_k, 3 * t AS max_k FROM (
    SELECT (SELECT n FROM corpus) AS n_documents, count(*) AS n_terms, coalesce(sum(df), 0)::BIGINT AS non_zeros
    FROM fit)"""

TFIDF_SQL = f"{_TFIDF_FIT_CTES} SELECT doc_id, term, term_count, {_TFIDF_WEIGHT_EXPR} FROM counts JOIN fit USING (term)"

NEW_DOCUMENT_WEIGHTS_SQL = f"""{_TFIDF_FIT_CTES}
SELECT doc_id, term, {_TFIDF_WEIGHT_EXPR} FROM ({_term_counts("phrase_vectors", "phrase")}) JOIN fit USING (term)"""
