SELECT order_id, (sum(price) + sum(delivery_cost))::DECIMAL(18, 2) AS total_price
FROM order_items
WHERE order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'Доставлено')
GROUP BY order_id
