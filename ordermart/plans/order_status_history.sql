WITH entries AS (
    SELECT order_id, order_status, false AS is_deleted FROM market_orders
    UNION BY NAME
    SELECT
        order_id,
        if(is_deleted, NULL, order_status) AS order_status,
        is_deleted,
        change_id,
        changed_at
    FROM order_changes
),
starts AS (
    SELECT *
    FROM entries
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_order
        OR order_status IS DISTINCT FROM lag(order_status) OVER in_order
)
SELECT
    order_id,
    (row_number() OVER in_order)::INT AS version,
    order_status,
    is_deleted,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    lead(order_id) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
