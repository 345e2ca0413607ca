"""DuckDB statements for those corpus queries whose whole result SQL can state. The tests compare the two."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id AND len(c.vector) = len(q.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(split) AS line, (generate_subscripts(split, 1) - 1)::INT AS number
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS split FROM documents)
    )
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS removed FROM lines
)
SELECT doc_id, count(*) FILTER (removed) AS n_removed,
       coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines,
       CASE WHEN count(number) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') END
           AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
