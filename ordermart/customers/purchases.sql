-- Paid, closed orders of known people that have a purchase time, numbered per person.
-- uses: placed_orders
SELECT
    order_id,
    user_id,
    region,
    order_purchase_ts AS bought,
    row_number() OVER history AS order_no,
    lead(order_purchase_ts) OVER history AS next_bought,
    max(order_purchase_ts) OVER () AS latest
FROM placed_orders
SEMI JOIN order_payments USING (order_id)
WHERE order_status IN ('Доставлено', 'Отменено')
    AND order_purchase_ts IS NOT NULL
    AND user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY order_purchase_ts, order_id)
