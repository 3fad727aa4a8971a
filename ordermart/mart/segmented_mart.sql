-- The mart with each row's segment and cost per order.
-- uses: customer_feature_mart
SELECT
    *,
    CASE
        WHEN total_orders <= 1 THEN '1 заказ'
        WHEN total_orders <= 5 THEN '2-5 заказов'
        WHEN total_orders <= 10 THEN '6-10 заказов'
        ELSE '11 и более заказов'
    END AS segment,
    total_order_costs::DOUBLE / total_orders AS cost_per_order
FROM customer_feature_mart
