-- uses: order_payment_profile, delivered_order_cost, order_rating
SELECT profile.*, total_price, avg_review_score
FROM order_payment_profile AS profile
LEFT JOIN delivered_order_cost USING (order_id)
LEFT JOIN order_rating USING (order_id)
