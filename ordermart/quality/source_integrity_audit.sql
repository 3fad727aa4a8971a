WITH known AS (SELECT order_id FROM market_orders),
counts AS (
    SELECT
        'order_items' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER ((order_id IN (FROM known)) IS NOT TRUE) AS unknown_order,
        count(*) - count(DISTINCT order_items) AS repeated_row,
        count(*) FILTER (price IS NULL OR price <= 0) AS bad_price
    FROM order_items
    UNION ALL BY NAME
    SELECT
        'order_reviews' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER ((order_id IN (FROM known)) IS NOT TRUE) AS unknown_order,
        count(*) - count(DISTINCT order_reviews) AS repeated_row,
        count(*) FILTER (review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) AS bad_score
    FROM order_reviews
    UNION ALL BY NAME
    SELECT
        'order_payments' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER ((order_id IN (FROM known)) IS NOT TRUE) AS unknown_order,
        count(*) - count(DISTINCT numbered) AS repeated_row,
        count(*) FILTER (coalesce(payment_installments, 0) < 1) AS bad_installments,
        count(*) FILTER (alike > 1 AND order_id IS NOT NULL AND payment_sequential IS NOT NULL)
            AS tied_sequence
    FROM (
        SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) AS alike
        FROM order_payments
    ) AS numbered
    UNION ALL BY NAME
    SELECT
        'market_orders' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER ((buyer_id IN (SELECT buyer_id FROM market_users)) IS NOT TRUE)
            AS unknown_buyer,
        count(*) FILTER (alike > 1) AS shared_buyer,
        count(*) FILTER ((order_id IN (SELECT order_id FROM order_items)) IS NOT TRUE) AS no_items,
        count(*) FILTER ((order_id IN (SELECT order_id FROM order_payments)) IS NOT TRUE)
            AS no_payment
    FROM (SELECT *, count(buyer_id) OVER (PARTITION BY buyer_id) AS alike FROM market_orders)
    UNION ALL BY NAME
    SELECT
        'market_users' AS table_name,
        count(*) AS total_rows,
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (region IS NULL) AS null_region,
        count(*) FILTER ((buyer_id IN (SELECT buyer_id FROM market_orders)) IS NOT TRUE) AS no_order
    FROM market_users
)
SELECT table_name, rule, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME rule VALUE bad_rows)
