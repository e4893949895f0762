"""Reference DuckDB SQL queries that define the expected output of some of the built-in jobs."""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
products AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM products
QUALIFY rank <= 5
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words
    QUALIFY place + 34 <= n_words
),
repeats AS (
    SELECT doc_id, place, true AS starts_repeat FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1
),
judged AS (
    SELECT doc_id, place, word,
        count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS is_removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM normalized
WINDOW equals AS (PARTITION BY text)
"""

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+'
)) AS word
FROM documents
"""

# Reads `occurrences`. Words are neighbors if deleting a character from one, or at the same position in both, makes them equal.
SPELLING_VARIANTS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
),
gaps AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
),
pairs AS (
    SELECT one.word, other.word AS near FROM gaps one JOIN gaps other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
),
neighbours AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS near_n
    FROM pairs JOIN words ON words.word = near
    GROUP BY pairs.word
),
formed AS (
    SELECT word, CASE WHEN near_n >= 5 * n THEN near END AS form, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN near_n >= 5 * n THEN near_n END AS form_n
    FROM words LEFT JOIN neighbours USING (word)
),
rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON rooted.word = form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

SPELLING_GROUPS_SQL = f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) SELECT * FROM ({SPELLING_VARIANTS_SQL})"
