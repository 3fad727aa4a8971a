-- uses: segmented_mart
SELECT
    segment,
    count(user_id) AS total_users,
    avg(total_orders) AS avg_orders,
    avg(cost_per_order) AS avg_costs
FROM segmented_mart
GROUP BY ALL
