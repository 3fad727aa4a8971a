-- uses: document_words
WITH RECURSIVE sources AS (
    SELECT
        source,
        sum(len(words))::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM document_words
    GROUP BY source
),
-- Each pass reshares what the sources that are full at the level so far cannot take.
levels (level) AS (
    SELECT -1::DOUBLE
    UNION
    SELECT (
        SELECT
            sum(source_size - if(3 * source_size < level * weight, 3 * source_size, 0))
            / sum(if(3 * source_size < level * weight, 0, weight))
        FROM sources
    )
    FROM levels
)
SELECT
    doc_id,
    len(words) AS size,
    source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM document_words
JOIN sources ON sources.source IS NOT DISTINCT FROM document_words.source
