-- uses: placed_orders, top_regions, delivered_order_cost
SELECT
    date_trunc('month', order_purchase_ts)::DATE AS purchase_month,
    CASE
        WHEN NOT has_buyer THEN 'no_buyer'
        WHEN (region IN (SELECT region FROM top_regions)) IS NOT TRUE THEN 'other_region'
        WHEN (order_status IN ('Доставлено', 'Отменено')) IS NOT TRUE THEN 'other_status'
        WHEN (order_id IN (SELECT order_id FROM order_payments)) IS NOT TRUE THEN 'unpaid'
        ELSE 'counted'
    END AS outcome,
    count(*) AS orders,
    coalesce(sum(total_price), 0) AS delivered_value
FROM placed_orders
LEFT JOIN delivered_order_cost USING (order_id)
GROUP BY 1, 2
