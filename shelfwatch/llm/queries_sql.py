"""DuckDB reference SQL for the corpus queries that SQL can express. Compares all pairs that share a shingle."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(w) - 1, 2)), lambda n: concat_ws(' ', w[n], w[n + 1], w[n + 2])))
            AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""
