-- uses: exported_mart
SELECT * FROM exported_mart ORDER BY user_id NULLS LAST, region LIMIT 10
