"""Brute-force DuckDB SQL reference implementations of some of the queries."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, md5(string_agg(word, ' ') OVER ahead) AS wording
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, whole AND min(doc_id) OVER (PARTITION BY wording) < doc_id AS repeats FROM windows
),
kept AS (
    SELECT doc_id, place, word
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
),
rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""

TOP_INNER_PRODUCTS = """
WITH weighted AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        list_inner_product(asked.weights, found.weights)::BIGINT AS score
    FROM weighted AS asked JOIN weighted AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10
"""
