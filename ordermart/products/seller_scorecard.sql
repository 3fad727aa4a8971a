-- uses: placed_orders, order_rating
WITH sales AS (
    SELECT seller_id, order_id, order_status, user_id, sum(price) AS goods
    FROM order_items
    JOIN placed_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
),
answers AS (
    SELECT seller_id, avg(review_answer_timestamp::DATE - review_creation_date) AS days
    FROM sales
    JOIN order_reviews USING (order_id)
    WHERE review_answer_timestamp::DATE >= review_creation_date
    GROUP BY seller_id
)
SELECT
    seller_id,
    count(*) AS orders,
    count(*) FILTER (order_status = 'Отменено') AS canceled_orders,
    count(DISTINCT user_id) AS customers,
    coalesce(sum(goods) FILTER (order_status = 'Доставлено'), 0) AS revenue,
    avg(avg_review_score) AS avg_rating,
    any_value(days) AS avg_days_to_answer
FROM sales
LEFT JOIN order_rating USING (order_id)
LEFT JOIN answers USING (seller_id)
GROUP BY seller_id
