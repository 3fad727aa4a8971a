-- uses: placed_orders
SELECT
    region,
    order_purchase_ts::DATE AS purchase_date,
    count(*) AS orders,
    count(*) FILTER (order_status = 'Доставлено') AS delivered_orders,
    count(*) FILTER (order_status = 'Отменено') AS canceled_orders
FROM placed_orders
WHERE order_purchase_ts IS NOT NULL
GROUP BY 1, 2
