-- uses: placed_orders
WITH followed AS (
    SELECT
        lost.order_id,
        lost.user_id,
        won.order_id AS next_order_id,
        (epoch_us(won.order_purchase_ts) - epoch_us(lost.order_purchase_ts)) / 3600e6
            AS hours_to_next
    FROM placed_orders AS lost
    LEFT JOIN placed_orders AS won
        ON won.user_id = lost.user_id
        AND won.order_status = 'Доставлено'
        AND won.order_purchase_ts > lost.order_purchase_ts
        AND won.order_purchase_ts <= lost.order_purchase_ts + INTERVAL 30 DAY
    WHERE lost.order_status = 'Отменено'
        AND lost.user_id IS NOT NULL
        AND lost.order_purchase_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lost.order_id ORDER BY won.order_purchase_ts, won.order_id
    ) = 1
),
contents AS (
    SELECT order_id, list(DISTINCT product_id) AS products
    FROM order_items
    WHERE product_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    followed.*,
    if(next_order_id IS NULL, NULL, coalesce(list_has_any(a.products, b.products), false))
        AS same_product
FROM followed
LEFT JOIN contents AS a ON a.order_id = followed.order_id
LEFT JOIN contents AS b ON b.order_id = next_order_id
