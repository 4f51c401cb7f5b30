"""Brute-force DuckDB reference queries for the corpus reports that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), postings AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM postings p WHERE p.doc_id = r.doc_id) AS n_shingles,
       component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL) r
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(reached) AS component_id FROM reach GROUP BY ALL)
"""
