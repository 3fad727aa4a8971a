SELECT
    o.order_id,
    order_delivered_ts::DATE AS delivered_date,
    count(r.order_id) AS reviews,
    min(review_creation_date - order_delivered_ts::DATE)::INT AS days_to_first_review
FROM market_orders AS o
LEFT JOIN order_reviews AS r
    ON r.order_id = o.order_id
    AND review_creation_date - order_delivered_ts::DATE BETWEEN 0 AND 30
WHERE order_status = 'Доставлено' AND order_delivered_ts IS NOT NULL
GROUP BY 1, 2
