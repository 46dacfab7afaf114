"""Simple DuckDB reference implementations of the SQL-expressible `queries`, used by the tests."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
holders AS (
    SELECT
        *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to
FROM holders
"""

TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS weights
    FROM embeddings
    WHERE len(weights) = len(embedding)
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.weights, found.weights)] || [0])
            AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

# The output columns of `run_quality_rules` that do not require calibration.
BASE_COUNTS_SQL = r"""
WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF line ~ '.*[^\x20\x09-\x0D].*'] AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
    FROM places
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) FROM repeated),
repeats AS (SELECT doc_id, count(*) AS covered_words FROM covered GROUP BY doc_id)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""
