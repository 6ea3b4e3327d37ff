"""DuckDB reference SQL for the queries in `text`."""

from itinera.plans.common_sql import (
    CONTENT_WORDS,
    URGENT_TEXTS,
    null_if_missing,
    stopwords,
)

_CORPUS_CTE = "corpus AS (SELECT * FROM phrase_corpus WHERE text NOT IN ('', 'nan'))"
_TOKENS_CTES = rf"""{_CORPUS_CTE},
tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r]+') AS words FROM corpus))"""


def _lemmas(words: str) -> str:
    return f"""classed AS (
        SELECT w.*, CASE tag[1] WHEN 'J' THEN 'adjective' WHEN 'V' THEN 'verb' WHEN 'R' THEN 'adverb' ELSE 'noun' END
            AS word_class
        FROM {words} w LEFT JOIN tag_lexicon ON token = word),
    lemmas AS (
        SELECT c.*, coalesce(lemma, word) AS lemma
        FROM classed c LEFT JOIN lemma_lexicon l ON l.token = c.word AND l.word_class = c.word_class)"""


URGENT_CORPUS_SQL = f"""
WITH {CONTENT_WORDS}, {_lemmas("content_words")}
SELECT row_id, string_agg(lemma, ' ' ORDER BY word_no) AS text
FROM lemmas GROUP BY row_id HAVING text NOT IN ('', 'nan')"""

NORMALIZED_JUSTIFICATIONS_SQL = f"""
WITH {URGENT_TEXTS} SELECT row_id, trim(regexp_replace(bare, '[^a-z]+', ' ', 'g')) AS text FROM urgent"""

CONTENT_JUSTIFICATIONS_SQL = rf"""
WITH {URGENT_TEXTS}, {stopwords("false")},
unlinked AS (SELECT row_id, regexp_replace(bare, '&amp;|(https?://|@)[^ \t\n\r]*', ' ', 'g') AS rest FROM urgent),
all_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT row_id, regexp_extract_all(rest, '[a-z]+') AS words FROM unlinked)),
kept AS (
    SELECT row_id, string_agg(word, ' ' ORDER BY word_no) AS joined
    FROM all_words ANTI JOIN stopwords USING (word) GROUP BY row_id)
SELECT row_id, if(bare IS NULL, NULL, coalesce(joined, '')) AS text FROM urgent LEFT JOIN kept USING (row_id)"""

STOPWORDS_SQL = f"""
WITH {stopwords("list_name = 'dominio'")}
SELECT word, row_number() OVER (ORDER BY word)::INTEGER AS rank, regexp_full_match(word, '[a-z]+') AS can_match
FROM stopwords"""

LEMMAS_SQL = f"""
WITH {_TOKENS_CTES}, {_lemmas("tokens")}
SELECT doc_id, word_no::INTEGER AS word_no, word AS token, word_class, lemma FROM lemmas"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS rank, word, count(*) AS occurrences
FROM tokens GROUP BY word QUALIFY rank <= 20"""

TOP_PHRASES_SQL = f"""
WITH {_CORPUS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, text)::INTEGER AS rank, text AS phrase, count(*) AS occurrences
FROM corpus GROUP BY text QUALIFY rank <= 10"""

WORD_CLOUD_SQL = f"""
WITH {_TOKENS_CTES}
SELECT word, count(*) AS occurrences, count(*) / max(count(*)) OVER () AS weight
FROM tokens GROUP BY word ORDER BY occurrences DESC, word LIMIT 800"""

DOMINANT_PHRASES_SQL = f"""
WITH {_CORPUS_CTE}
SELECT text AS phrase, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS n_documents
FROM corpus GROUP BY text QUALIFY 200 * estimate >= n_documents"""

AGENCY_WORDS_SQL = f"""
WITH {CONTENT_WORDS}
SELECT orgao_id, row_number() OVER (PARTITION BY orgao_id ORDER BY count(*) DESC, word)::INTEGER AS rank, word,
    count(*) AS occurrences
FROM content_words WHERE orgao_id IS NOT NULL GROUP BY orgao_id, word QUALIFY rank <= 10"""

DUPLICATE_TEXTS_SQL = rf"""
SELECT regexp_replace(text, '[^\x00-\xFF]', '?', 'g') AS text, count(*) AS copies
FROM phrase_corpus WHERE {null_if_missing("text")} IS NOT NULL GROUP BY 1"""
