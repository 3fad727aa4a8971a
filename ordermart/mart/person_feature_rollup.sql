-- uses: customer_feature_mart
SELECT
    user_id,
    count(*) AS regions,
    first(region ORDER BY m.total_orders DESC, region) AS main_region,
    min(first_order_ts) AS first_order_ts,
    max(last_order_ts) AS last_order_ts,
    sum(m.total_orders)::BIGINT AS total_orders,
    sum(num_canceled_orders)::BIGINT AS num_canceled_orders,
    sum(m.total_order_costs) AS total_order_costs,
    sum(m.total_order_costs)::DOUBLE / sum(m.total_orders) AS cost_per_order,
    max(used_money_transfer) AS used_money_transfer,
    max(used_installments) AS used_installments
FROM customer_feature_mart AS m
WHERE user_id IS NOT NULL
GROUP BY user_id
