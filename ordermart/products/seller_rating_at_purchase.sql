WITH sales AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL),
scores AS (
    SELECT
        seller_id,
        review_creation_date AS written,
        if(review_score > 5, review_score // 10, review_score) AS score
    FROM sales
    JOIN order_reviews USING (order_id)
)
SELECT order_id, sales.seller_id, count(score) AS prior_reviews, avg(score) AS prior_rating
FROM sales
JOIN market_orders USING (order_id)
LEFT JOIN scores ON scores.seller_id = sales.seller_id AND written < order_purchase_ts::DATE
WHERE order_purchase_ts IS NOT NULL
GROUP BY ALL
