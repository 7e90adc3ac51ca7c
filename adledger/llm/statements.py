"""Reference DuckDB SQL defining the expected results of some queries. Not designed to scale."""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE
word_lists AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]) AS shingle
    FROM word_lists
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS common
        FROM shingles ours JOIN shingles theirs ON ours.shingle IS NOT DISTINCT FROM theirs.shingle
        GROUP BY ALL
    )
    JOIN sizes ours ON ours.doc_id = a
    JOIN sizes theirs ON theirs.doc_id = b
    WHERE 100 * common >= 90 * (ours.size + theirs.size - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM (
    SELECT
        asked.vec_id AS query_id, other.vec_id,
        list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""
