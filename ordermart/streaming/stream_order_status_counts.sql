-- uses: order_changes_merge
SELECT region, order_status, count(*) AS orders
FROM order_changes_merge
LEFT JOIN market_users USING (buyer_id)
GROUP BY ALL
