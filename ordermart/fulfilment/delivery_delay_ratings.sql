-- uses: placed_orders, order_rating
SELECT
    region,
    CASE
        WHEN delay <= 0 THEN 'on_time'
        WHEN delay <= 3 THEN 'late_1_3'
        WHEN delay <= 7 THEN 'late_4_7'
        WHEN delay > 7 THEN 'late_8_plus'
        ELSE 'unknown'
    END AS delay_band,
    count(*) AS orders,
    count(avg_review_score) AS rated_orders,
    avg(avg_review_score) AS avg_rating,
    avg((avg_review_score <= 2)::INT) AS low_rating_share
FROM (SELECT *, order_delivered_ts::DATE - order_estimated_delivery_dt AS delay FROM placed_orders)
LEFT JOIN order_rating USING (order_id)
WHERE order_status = 'Доставлено'
GROUP BY 1, 2
