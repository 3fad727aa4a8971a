WITH repaired AS (
    SELECT order_id, if(review_score > 5, review_score // 10, review_score) AS score
    FROM order_reviews
    WHERE order_id IN (
        SELECT order_id FROM market_orders WHERE order_status IN ('Доставлено', 'Отменено')
    )
)
SELECT
    order_id,
    sum(score)::BIGINT AS total_score,
    count(score) AS count_review,
    avg(score) AS avg_review_score
FROM repaired
GROUP BY order_id
