-- uses: order_payment_profile
SELECT order_id, first_payment_type FROM order_payment_profile
