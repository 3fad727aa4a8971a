-- uses: placed_orders
SELECT region, count(*) AS cnt
FROM placed_orders
WHERE has_buyer
GROUP BY region
ORDER BY cnt DESC, region NULLS LAST
LIMIT 3
