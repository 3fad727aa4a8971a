WITH phrases (label, phrase) AS (
    VALUES
        ('gpl', ['gnu', 'general', 'public', 'license']),
        ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']),
        ('mit', ['mit', 'license'])
),
lowered AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
places AS (
    SELECT
        doc_id,
        label,
        unnest([
            place FOR place IN range(len(words)) IF words[place + 1:place + len(phrase)] = phrase
        ]) AS place
    FROM lowered
    JOIN phrases ON list_contains(words, phrase[1])
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM lowered
LEFT JOIN places USING (doc_id)
GROUP BY doc_id
