-- uses: order_payment_profile
SELECT order_id, used_installments_in_order FROM order_payment_profile
