WITH RECURSIVE lowered AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(words[place:place + 3], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 3, 1))
        ]) AS shingle
    FROM lowered
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents
    LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (
    FROM shingles JOIN sizes USING (doc_id)
),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized AS a
    JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
