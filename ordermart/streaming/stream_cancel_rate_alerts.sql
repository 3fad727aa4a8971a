-- uses: placed_orders
SELECT
    region,
    order_purchase_ts::DATE - days_in AS window_start,
    count(*) AS orders,
    count(*) FILTER (order_status = 'Отменено') AS canceled_orders,
    canceled_orders / orders AS cancel_rate
FROM (SELECT *, unnest(range(7))::INT AS days_in FROM placed_orders)
WHERE region IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY 1, 2
HAVING canceled_orders >= 2 AND 100 * canceled_orders > 15 * orders
