WITH runs AS (
    SELECT order_id, coalesce(payment_type, '?') AS kind, row_number() OVER in_order AS step
    FROM order_payments
    WINDOW in_order AS (
        PARTITION BY order_id ORDER BY payment_sequential NULLS LAST, payment_type NULLS LAST
    )
    QUALIFY kind IS DISTINCT FROM lag(coalesce(payment_type, '?')) OVER in_order
),
paths AS (
    SELECT order_id, string_agg(kind, ' > ' ORDER BY step) AS payment_path FROM runs GROUP BY 1
)
SELECT
    payment_path,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (
        order_id IN (SELECT order_id FROM order_payments WHERE payment_installments > 1)
    ) AS installment_orders,
    count(*) FILTER (order_status = 'Отменено') AS canceled_orders
FROM paths
JOIN market_orders USING (order_id)
GROUP BY payment_path
