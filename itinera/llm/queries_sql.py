"""Independent DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 4 * n_symbols <= n_words AND 5 * len(regexp_extract_all(whole, '[A-Z]')) <= 2 * word_chars
        AND 2 * len(regexp_extract_all(whole, '[0-9]')) <= word_chars AS kept
FROM parsed LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE parsed AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM parsed),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER next, lead(word, 2) OVER next) AS shingle
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reach GROUP BY doc_id"""

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f FROM (
        SELECT lang, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
            AS phrase
        FROM pieces, range(1, 6) sizes(size))
    GROUP BY lang, phrase HAVING f >= 100),
cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * c.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    WHERE NOT EXISTS (
        SELECT 1 FROM counts longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.f >= c.f
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts QUALIFY rank <= 2000"""
