"""What a plan returns, stated once more as plain DuckDB SQL. It is written for clarity; the tests compare the two."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))])
               AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM split
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id)
GROUP BY ALL
"""
