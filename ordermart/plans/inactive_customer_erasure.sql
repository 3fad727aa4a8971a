-- uses: placed_orders, customer_feature_mart
WITH inactive AS (
    SELECT user_id
    FROM placed_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(*) = count(*) FILTER (
        order_status IN ('Доставлено', 'Отменено') AND order_purchase_ts < DATE '2023-01-01'
    )
),
owners (table_name, user_id) AS (
    SELECT 'market_users', user_id FROM market_users
    UNION ALL
    SELECT 'market_orders', user_id FROM market_orders LEFT JOIN market_users USING (buyer_id)
    UNION ALL
    SELECT 'order_items', user_id FROM order_items LEFT JOIN placed_orders USING (order_id)
    UNION ALL
    SELECT 'order_payments', user_id FROM order_payments LEFT JOIN placed_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews', user_id FROM order_reviews LEFT JOIN placed_orders USING (order_id)
    UNION ALL
    SELECT 'customer_feature_mart', user_id FROM customer_feature_mart
),
names (table_name) AS (
    VALUES ('market_users'), ('market_orders'), ('order_items'), ('order_payments'),
        ('order_reviews'), ('customer_feature_mart')
)
SELECT
    names.table_name,
    count(owners.table_name) AS rows_before,
    count(inactive.user_id) AS rows_erased,
    rows_before - rows_erased AS rows_after,
    count(DISTINCT inactive.user_id) AS people_erased
FROM names
LEFT JOIN owners ON owners.table_name = names.table_name
LEFT JOIN inactive ON inactive.user_id = owners.user_id
GROUP BY names.table_name
