SELECT
    review_id,
    order_id,
    if(r.review_score > 5, r.review_score // 10, r.review_score) AS review_score,
    coalesce(r.review_score > 5, false) AS was_repaired,
    review_creation_date,
    review_answer_timestamp
FROM order_reviews AS r
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY
        review_creation_date DESC NULLS LAST,
        review_answer_timestamp DESC NULLS LAST,
        r.review_score DESC NULLS LAST
) = 1
