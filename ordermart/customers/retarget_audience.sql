-- uses: placed_orders, order_rating
WITH dearest AS (
    SELECT order_id, first(product_id ORDER BY price DESC, product_id) AS product_id
    FROM order_items
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY order_id
)
SELECT
    user_id,
    region,
    order_id,
    (DATE '2025-01-01' - order_delivered_ts::DATE)::INT AS days_since_delivery,
    product_id
FROM (FROM placed_orders QUALIFY count(user_id) OVER (PARTITION BY user_id) = 1)
LEFT JOIN order_rating USING (order_id)
LEFT JOIN dearest USING (order_id)
WHERE order_status = 'Доставлено'
    AND days_since_delivery BETWEEN 30 AND 180
    AND (avg_review_score >= 4 OR avg_review_score IS NULL)
