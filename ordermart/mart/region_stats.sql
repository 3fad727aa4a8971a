-- uses: segmented_mart
SELECT
    region,
    count(DISTINCT user_id) AS total_users,
    sum(m.total_orders)::BIGINT AS total_orders,
    avg(cost_per_order) AS avg_costs_per_order,
    sum(num_installment_orders) / sum(m.total_orders) AS installments_ratio,
    sum(num_orders_with_promo) / sum(m.total_orders) AS promo_ratio,
    sum(used_cancel) / nullif(total_users, 0) AS cancel_ratio
FROM segmented_mart AS m
GROUP BY region
