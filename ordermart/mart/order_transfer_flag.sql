-- uses: placed_orders, order_payment_profile
SELECT
    order_id,
    user_id,
    region,
    (first_payment_type IS NOT DISTINCT FROM 'денежный перевод')::INT AS money_flag
FROM placed_orders
JOIN order_payment_profile USING (order_id)
WHERE has_buyer
