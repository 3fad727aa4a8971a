-- uses: placed_orders
WITH facts AS (
    SELECT
        *,
        list_filter(
            [order_purchase_ts, order_approved_at, order_delivered_carrier_ts, order_delivered_ts],
            lambda stage: stage IS NOT NULL
        ) AS stages,
        order_status = 'Доставлено' AS delivered,
        coalesce(order_id IN (SELECT order_id FROM order_items), false) AS has_items,
        coalesce(order_id IN (SELECT order_id FROM order_payments), false) AS has_payment,
        order_id IN (
            SELECT order_id
            FROM order_items
            WHERE coalesce(price, -1) < 0 OR coalesce(delivery_cost, -1) < 0
        ) AS has_bad_amount
    FROM placed_orders
),
checked AS (
    SELECT
        order_id,
        concat_ws(
            ',',
            if(user_id IS NULL OR region IS NULL, 'no_customer', NULL),
            if(order_status IS NULL, 'no_status', NULL),
            if(order_purchase_ts IS NULL, 'no_purchase_time', NULL),
            if(stages <> list_sort(stages), 'time_order', NULL),
            if(delivered AND NOT has_items, 'no_items', NULL),
            if(delivered AND NOT has_payment, 'no_payment', NULL),
            if(has_bad_amount, 'bad_amount', NULL)
        ) AS broken
    FROM facts
)
SELECT order_id, broken = '' AS accepted, nullif(broken, '') AS reasons FROM checked
