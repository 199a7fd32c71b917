"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

They compute the results by brute force, independently of the algorithms used in the Spark code.
"""

EXACT_COPY_GROUPS = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, text_sha256
    FROM (
        SELECT doc_id, sha256(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS text_sha256
        FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256)"""

EMBEDDING_COMPONENTS = """
    WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.row_no, a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.row_no <> b.row_no
        WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0)
              >= 0.9::DOUBLE),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
    SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
    FROM embeddings
    JOIN (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
    LEFT JOIN (SELECT DISTINCT vec_id, count(*) AS n_links FROM links GROUP BY vec_id, row_no)
    USING (vec_id)"""
