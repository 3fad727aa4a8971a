SELECT
    order_id,
    first(payment_type ORDER BY payment_sequential NULLS LAST, payment_type NULLS LAST)
        AS first_payment_type,
    coalesce(bool_or(payment_type = 'промокод'), false)::INT AS used_promo_in_order,
    coalesce(bool_or(payment_installments > 1), false)::INT AS used_installments_in_order
FROM order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
