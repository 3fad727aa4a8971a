-- uses: order_payment_profile
SELECT profile.*, count(*) AS payments
FROM order_payment_profile AS profile
JOIN (SELECT DISTINCT * FROM order_payments) USING (order_id)
GROUP BY ALL
