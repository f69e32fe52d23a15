"""Brute-force DuckDB reference queries for corpus jobs. Suitable for small tables only."""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_dot_product(q.v, c.v)
            / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM pairs QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
