WITH rules (verdict, rule_host, rule_path) AS (
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
readings AS (
    SELECT page_id, host, path, true AS as_written FROM urls
    UNION ALL
    SELECT
        page_id,
        regexp_replace(regexp_replace(host, '^.*@', '', 's'), '\.?(:\d*)?$', ''),
        if(path = '', '/', path),
        false
    FROM urls
),
winners AS (
    SELECT page_id, as_written, verdict, rule_host || rule_path AS basis
    FROM readings
    JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY as_written DESC, length(basis) DESC, verdict DESC
    ) = 1
)
SELECT
    page_id,
    host,
    path,
    if(as_written, basis, NULL) AS rule,
    coalesce(verdict, 'allow') AS verdict,
    basis
FROM urls
LEFT JOIN winners USING (page_id)
