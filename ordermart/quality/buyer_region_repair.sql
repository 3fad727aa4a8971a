-- uses: category_near_misses
WITH spelled AS (
    SELECT market_users.*, usual_value, coalesce(usual_value, nullif(region, '')) AS named
    FROM market_users
    LEFT JOIN category_near_misses ON column_name = 'region' AND value = region
),
majorities AS (
    SELECT zip_code_prefix, named AS majority
    FROM spelled
    WHERE named IS NOT NULL AND regexp_full_match(zip_code_prefix, '[0-9]{5}')
    GROUP BY zip_code_prefix, named
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY zip_code_prefix)
)
SELECT
    buyer_id,
    spelled.region AS old_region,
    coalesce(named, majority) AS region,
    CASE
        WHEN usual_value IS NOT NULL THEN 'respelled'
        WHEN spelled.region <> '' THEN 'kept'
        WHEN majority IS NOT NULL THEN 'inferred'
        ELSE 'unknown'
    END AS repair
FROM spelled
LEFT JOIN majorities USING (zip_code_prefix)
