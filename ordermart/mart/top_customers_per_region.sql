-- uses: customer_mart_all_regions
SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY avg_order_cost DESC, user_id)::INT AS place,
    user_id,
    total_orders,
    avg_order_cost,
    used_installments,
    avg_order_cost / nullif(avg(avg_order_cost) OVER (PARTITION BY region), 0) AS times_region_mean
FROM customer_mart_all_regions
WHERE user_id IS NOT NULL AND total_orders >= 3
QUALIFY place <= 15
