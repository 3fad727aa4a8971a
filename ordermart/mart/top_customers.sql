-- uses: customer_feature_mart
SELECT *
FROM customer_feature_mart
WHERE total_orders >= 3
ORDER BY avg_order_cost DESC, user_id NULLS LAST, region
LIMIT 15
