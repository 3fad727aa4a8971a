-- uses: placed_orders
SELECT user_id, region, count(*) AS num_canceled_orders
FROM placed_orders
WHERE has_buyer AND order_status = 'Отменено'
GROUP BY ALL
