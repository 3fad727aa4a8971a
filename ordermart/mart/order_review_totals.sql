-- uses: order_rating
SELECT order_id, total_score, count_review FROM order_rating
