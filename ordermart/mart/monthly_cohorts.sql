-- uses: segmented_mart
SELECT
    month(first_order_ts)::INT AS month,
    count(DISTINCT user_id) AS total_users,
    sum(total_orders)::BIGINT AS total_orders,
    avg(cost_per_order) AS avg_costs,
    avg(avg_order_rating) AS avg_rating,
    sum(used_money_transfer) / nullif(total_users, 0) AS money_transfer_ratio,
    avg(lifetime_seconds) AS avg_lifetime_seconds
FROM segmented_mart
WHERE year(first_order_ts) = 2023
GROUP BY 1
