-- uses: customer_feature_mart
WITH ranked AS (
    SELECT
        user_id,
        region,
        total_order_costs,
        rank() OVER richest AS spend_rank,
        sum(total_order_costs) OVER richest AS down_to_here,
        sum(total_order_costs) OVER (PARTITION BY region, total_order_costs) AS of_equals,
        sum(total_order_costs) OVER (PARTITION BY region) AS revenue
    FROM customer_feature_mart
    WHERE user_id IS NOT NULL AND total_order_costs > 0
    WINDOW richest AS (PARTITION BY region ORDER BY total_order_costs DESC)
)
SELECT
    user_id,
    region,
    total_order_costs,
    spend_rank,
    down_to_here / revenue AS cumulative_share,
    CASE
        WHEN (down_to_here - of_equals) * 100 < revenue * 80 THEN 'A'
        WHEN (down_to_here - of_equals) * 100 < revenue * 95 THEN 'B'
        ELSE 'C'
    END AS value_class
FROM ranked
