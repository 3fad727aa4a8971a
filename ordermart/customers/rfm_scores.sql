-- uses: customer_feature_mart
SELECT
    user_id,
    region,
    (1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_order_costs) - 1) // count(*) OVER ())::INT
        AS monetary_score,
    concat(recency_score, frequency_score, monetary_score) AS rfm_code
FROM customer_feature_mart
WHERE user_id IS NOT NULL AND last_order_ts IS NOT NULL
