-- uses: placed_orders
WITH paused AS (
    SELECT
        *,
        order_purchase_ts - INTERVAL 30 MINUTE
            > lag(order_purchase_ts) OVER (PARTITION BY user_id ORDER BY order_purchase_ts) AS anew
    FROM placed_orders
    WHERE user_id IS NOT NULL AND order_purchase_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (anew) OVER (PARTITION BY user_id ORDER BY order_purchase_ts) AS visit
    FROM paused
)
SELECT
    user_id,
    min(order_purchase_ts) AS session_start,
    max(order_purchase_ts) AS session_end,
    count(*) AS orders,
    count(*) FILTER (order_status = 'Отменено') AS canceled_orders
FROM numbered
GROUP BY user_id, visit
