-- The distinct products of each delivered order.
SELECT DISTINCT order_id, product_id
FROM order_items
JOIN market_orders USING (order_id)
WHERE order_status = 'Доставлено' AND product_id IS NOT NULL
