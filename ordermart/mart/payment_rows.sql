SELECT order_id, payment_sequential, payment_type, payment_installments FROM order_payments
